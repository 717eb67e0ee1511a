"""Input table schemas and schema-validated Parquet reads."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.expressions import require_columns, with_columns
from factorloom.functions.numbers import nan_to_null
from factorloom.operators.rows import parse_dates


@dataclass(frozen=True, eq=False)
class Table:
    """Input table definition: identifier columns, numeric ``fields`` and ingestion metadata columns.

    ``seq`` is the ingestion sequence number: higher is later, and rows with equal ``seq`` are duplicates. No
    other key is unique. Vendor tables also have ``fetched_at`` and store dates as yyyyMMdd strings.
    """

    name: str
    identifiers: Mapping[str, str]
    date_column: str
    fields: tuple[str, ...]
    from_vendor: bool = True

    @property
    def types(self) -> dict[str, str]:
        """The source data type of each required column."""
        vendor_types = {"fetched_at": "timestamp_ntz"} if self.from_vendor else {}
        numeric_types = dict.fromkeys(self.fields, "double")
        return {**self.identifiers, **numeric_types, "seq": "bigint", **vendor_types}

    @property
    def text_dates(self) -> list[str]:
        """The date columns that the vendor delivers as yyyyMMdd strings."""
        return [
            name
            for name in self.identifiers
            if self.from_vendor and name.endswith("_date")
        ]

    def path(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or directory."""
        return f"{data_dir}/{self.name}.parquet"


def _daily_table(name: str, *fields: str) -> Table:
    return Table(
        name, {"ts_code": "string", "trade_date": "string"}, "trade_date", fields
    )


def _statement_table(name: str, *fields: str) -> Table:
    identifiers = {"ts_code": "string", "ann_date": "string", "end_date": "string"}
    return Table(name, identifiers, "end_date", fields)


VALUATION_RATIOS = ("pe", "pe_ttm", "pb", "ps_ttm", "dv_ratio")

DAILY_BARS = _daily_table("daily_bars", "open", "high", "low", "close", "vol")
PRICE_LIMITS = _daily_table("price_limits", "up_limit", "down_limit")
ADJ_FACTORS = _daily_table("adj_factors", "adj_factor")
DAILY_BASIC = _daily_table("daily_basic", "close", *VALUATION_RATIOS)
MONEY_FLOW = _daily_table("money_flow", "net_mf_vol", "net_mf_amount")

FIN_INDICATORS = _statement_table(
    "fin_indicators",
    "netprofit_yoy",
    "basic_eps_yoy",
    "roe",
    "roa",
    "current_ratio",
    "grossprofit_margin",
    "netprofit_margin",
    "debt_to_assets",
    "debt_to_eqt",
)
INCOME_STATEMENTS = _statement_table(
    "income_statements", "revenue", "operate_profit", "n_income"
)
BALANCE_SHEETS = _statement_table(
    "balance_sheets", "total_assets", "total_liab", "total_cur_assets", "total_cur_liab"
)
CASH_FLOWS = _statement_table("cash_flows", "n_cashflow_act", "n_cashflow_inv_act")

INDEX_WEIGHTS = Table(
    "index_weights",
    {"index_code": "string", "con_code": "string", "trade_date": "string"},
    "trade_date",
    ("weight",),
)
MODEL_SCORES = Table(
    "model_scores",
    {
        "run_id": "string",
        "model_name": "string",
        "ts_code": "string",
        "month_end": "date",
    },
    "month_end",
    ("score",),
    from_vendor=False,
)
REBALANCE_WEIGHTS = Table(
    "rebalance_weights",
    {"portfolio_id": "string", "trade_date": "date", "ts_code": "string"},
    "trade_date",
    ("weight",),
    from_vendor=False,
)

MARKET_TABLES = (DAILY_BARS, PRICE_LIMITS, ADJ_FACTORS, DAILY_BASIC, MONEY_FLOW)
STATEMENT_TABLES = (FIN_INDICATORS, INCOME_STATEMENTS, BALANCE_SHEETS, CASH_FLOWS)

# Order matters: if two extracts share a field name, the earlier one takes precedence.
EXTRACTS = (*MARKET_TABLES, *STATEMENT_TABLES)


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read a table, validate it against its declared schema and parse its dates.

    Undeclared columns pass through. ``start`` and ``end`` are inclusive. They are compared with
    the dates in their stored format, so the filters can be pushed down to the scan.
    """
    df = spark.read.parquet(table.path(data_dir))
    validate_schema(df, table)
    date_literal_format = "'%Y%m%d'" if table.from_vendor else "DATE'%Y-%m-%d'"
    if start:
        df = df.filter(f"{table.date_column} >= {start.strftime(date_literal_format)}")
    if end:
        df = df.filter(f"{table.date_column} <= {end.strftime(date_literal_format)}")
    return decode(df, table)


def validate_schema(df: DataFrame, table: Table) -> None:
    """Raise an error if a declared column is missing or has the wrong type."""
    require_columns(df, table.types, table.name)
    actual_types = dict(df.dtypes)
    for column, expected_type in table.types.items():
        # Whether a Parquet timestamp is read with a time zone depends on the session, not on the data.
        if actual_types[column].removesuffix("_ntz") != expected_type.removesuffix(
            "_ntz"
        ):
            raise ValueError(
                f"{table.name}.{column} must be {expected_type}, not {actual_types[column]}"
            )


def decode(df: DataFrame, table: Table) -> DataFrame:
    """Parse date strings in vendor tables, or convert NaN to null in researcher tables."""
    if table.from_vendor:
        return parse_dates(df, *table.text_dates)
    return with_columns(df, **{field: nan_to_null(field) for field in table.fields})
