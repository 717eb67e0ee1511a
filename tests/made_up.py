"""A small synthetic market dataset for tests, with far more edge cases than real downloads have."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from factorloom.sources import catalog

SYMBOLS = [f"{i:06d}.XA" for i in range(1, 11)]

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(schema, rows):
    """Build an Arrow table from rows and a Spark DDL schema, parsing ISO strings in date columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = []
    for index, field in enumerate(arrow_schema):
        values = [row[index] for row in rows]
        if field.type == pa.date32():
            values = [
                date.fromisoformat(v) if isinstance(v, str) else v for v in values
            ]
        columns.append(pa.array(values, field.type))
    return pa.table(columns, schema=arrow_schema)


def write_tables(tables, output_dir):
    """Write each table to `<name>.parquet`, the layout jobs expect, and return the directory path."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _shuffle_with_duplicates(table, rows, rng):
    """Shuffle the rows, assign sequence numbers, duplicate 5% of them and return an Arrow table."""
    rng.shuffle(rows)
    for index, row in enumerate(rows):
        row["seq"] = index - 50
        # One symbol has no downloads after June.
        last_month = 6 if row.get("ts_code") == SYMBOLS[0] else 12
        row.setdefault("fetched_at", datetime(2023, rng.randint(1, last_month), 1))
    rows += rng.sample(rows, len(rows) // 20)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def _inject_dirty_value(value, rng):
    return rng.choices([round(value, 2), None, 0.0], [88, 11, 1])[0]


def _is_trading(symbol, day):
    """Return whether the symbol trades that day, simulating a late listing, a delisting and two suspensions."""
    return not (
        (symbol == SYMBOLS[1] and day < date(2021, 6, 1))
        or (symbol == SYMBOLS[2] and date(2019, 3, 10) < day < date(2021, 9, 1))
        or (symbol == SYMBOLS[3] and day > date(2022, 5, 15))
        or (symbol == SYMBOLS[4] and date(2022, 2, 10) < day < date(2022, 7, 1))
    )


def _generate_daily_rows(table, days, rng):
    rows = []
    for symbol in SYMBOLS:
        if table is catalog.MONEY_FLOW and symbol == SYMBOLS[5]:
            continue
        base_value = rng.uniform(5, 50)
        for day in days:
            base_value *= rng.uniform(0.96, 1.04)
            for _ in range(
                rng.choices([0, 1, 3], [6, 84, 10])[0]
                if _is_trading(symbol, day)
                else 0
            ):
                values = {
                    f: _inject_dirty_value(base_value * rng.uniform(0.97, 1.03), rng)
                    for f in table.fields
                }
                rows.append(
                    {"ts_code": symbol, "trade_date": f"{day:%Y%m%d}", **values}
                )
    return rows


def _generate_index_rows(days, rng):
    rows = [
        {"index_code": index_code, "con_code": symbol, "trade_date": f"{day:%Y%m%d}"}
        | {"weight": _inject_dirty_value(rng.uniform(1, 20), rng)}
        for index_code, constituents in (
            ("MAIN.IX", [*SYMBOLS[:8], "999999.XZ"]),
            ("main.ix", SYMBOLS[7:]),
        )
        for day in days[120::9]
        for symbol in rng.choices(constituents, k=len(constituents))
    ]
    late_constituent_row = {
        "index_code": "MAIN.IX",
        "con_code": SYMBOLS[8],
        "fetched_at": datetime(2023, 7, 1),
    }
    inactive_index_row = {
        "index_code": "OLD.IX",
        "con_code": SYMBOLS[0],
        "trade_date": "20180131",
    }
    return [
        *rows,
        {**late_constituent_row, "trade_date": f"{days[-30]:%Y%m%d}"},
        inactive_index_row,
    ]


def _generate_weight_rows(days, rng):
    rows = []
    candidate_symbols = [*SYMBOLS, SYMBOLS[0].lower(), f" {SYMBOLS[0]}"]
    for portfolio_id, step in (
        ("daily", 1),
        ("Daily", 4),
        ("daily ", 13),
        ('a,"b"/é\n', 99),
        ("", 7),
    ):
        for day in [*days[190::step], None, date(2022, 1, 1)]:
            for symbol in rng.choices(candidate_symbols, k=6):
                weight = rng.choice(
                    [None, float("nan"), 0.0, -0.1, *8 * [rng.uniform(0, 0.4)]]
                )
                rows.append(
                    {
                        "portfolio_id": portfolio_id,
                        "trade_date": day,
                        "ts_code": symbol,
                        "weight": weight,
                    }
                )
    unknown_symbol_row = {
        "portfolio_id": "Daily",
        "trade_date": days[251],
        "ts_code": "?",
        "weight": 1.0,
    }
    return [
        *rows,
        unknown_symbol_row,
        {"portfolio_id": "undated", "ts_code": SYMBOLS[0], "weight": 1.0},
    ]
