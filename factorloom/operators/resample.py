"""Resampling of daily and quarterly tables to calendar month-ends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.columns import MONTH_KEY
from factorloom.functions.aggregates import last_non_null, month_order_key
from factorloom.functions.dates import month_end_after, calendar_months_between
from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.rows import union_panels

MONTHS = TimeSeriesWindow("month_end")

# A symbol's last report stays valid until the next one would be due.
REPORT_EXTRA_MONTHS = 2


def last_values_per_month(
    rows: DataFrame, fields: Sequence[str], date_column: str
) -> DataFrame:
    """Return each field's last non-null value per symbol and month. Months without rows are omitted."""
    keyed_df = rows.selectExpr(
        "ts_code",
        f"last_day({date_column}) AS month_end",
        f"{month_order_key(date_column)} AS _order",
        *fields,
    )
    return keyed_df.groupBy(*MONTH_KEY).agg(
        *alias_exprs(**{f: last_non_null(f, "_order") for f in fields})
    )


def forward_fill(
    rows: DataFrame, fields: Sequence[str], window: TimeSeriesWindow = MONTHS
) -> DataFrame:
    """Carry each field's last non-null value forward without limit. Leading nulls are preserved."""
    return with_columns(rows, **{f: f"last({f}, true) {window.so_far}" for f in fields})


def extend_months(monthly_df: DataFrame, extra_months: int = 0) -> DataFrame:
    """Fill missing months with the symbol's previous row, and extend its last row by ``extra_months``."""
    months_to_next = calendar_months_between("month_end", "_next")
    intervals_df = with_columns(monthly_df, _next=f"lead(month_end) {MONTHS.ordered}")
    exploded_df = with_columns(
        intervals_df,
        _step=f"explode(sequence(0, coalesce({months_to_next} - 1, {extra_months})))",
    )
    extended_df = with_columns(
        exploded_df, month_end=month_end_after("month_end", "_step")
    )
    return extended_df.drop("_next", "_step")


def daily_to_monthly(
    rows: DataFrame, fields: Sequence[str], date_column: str = "trade_date"
) -> DataFrame:
    """Return each field's last known value at every month-end from a symbol's first month to its last.

    These are month-end snapshots, not monthly OHLC bars. Months without data are forward-filled.
    """
    return extend_months(
        forward_fill(last_values_per_month(rows, fields, date_column), fields)
    )


def quarterly_to_monthly(
    rows: DataFrame,
    fields: Sequence[str],
    date_column: str = "end_date",
    extra_months: int = REPORT_EXTRA_MONTHS,
) -> DataFrame:
    """Upsample statements to months. A report applies from its period end, even if not yet published."""
    reports_df = forward_fill(last_values_per_month(rows, fields, date_column), fields)
    return extend_months(reports_df, extra_months)


def point_in_time_values(
    statements_df: DataFrame, fields: Sequence[str], known_on_expr: str
) -> DataFrame:
    """Return the values public as of each announcement, as ``known_on``, ``period_end`` and the fields.

    ``known_on_expr`` is a SQL expression over ``ann_date``. The latest period takes precedence, so a
    restatement applies from its publication date but never overwrites a later period's value.
    """
    version_template = "struct(end_date, ann_date, seq, {} AS value)"
    latest_exprs = {
        f: f"max(IF({f} IS NULL, NULL, {version_template.format(f)}))" for f in fields
    }
    announcements_df = (
        statements_df.filter("ann_date IS NOT NULL")
        .groupBy("ts_code", *alias_exprs(known_on=known_on_expr))
        .agg(*alias_exprs(period_end="max(end_date)", **latest_exprs))
    )
    cumulative_window = TimeSeriesWindow("known_on").so_far
    return with_columns(
        announcements_df,
        period_end=f"max(period_end) {cumulative_window}",
        **{field: f"(max({field}) {cumulative_window}).value" for field in fields},
    )


def announced_to_monthly(
    statements_df: DataFrame,
    fields: Sequence[str],
    extra_months: int = REPORT_EXTRA_MONTHS,
) -> DataFrame:
    """Upsample statements to months by publication date to avoid look-ahead bias."""
    point_in_time_df = point_in_time_values(statements_df, fields, "last_day(ann_date)")
    return extend_months(
        point_in_time_df.withColumnRenamed("known_on", "month_end"), extra_months
    )


def join_monthly_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """Inner-join monthly tables on symbol and month, keeping the first of any duplicate columns."""
    joined_df, *other_dfs = dfs
    for df in other_dfs:
        existing_columns = set(joined_df.columns).difference(MONTH_KEY)
        joined_df = joined_df.join(df.drop(*existing_columns), list(MONTH_KEY))
    return joined_df


@dataclass(frozen=True)
class ResampleSource:
    """Raw rows to resample, and the number of months to carry their last values forward."""

    rows: DataFrame
    fields: Sequence[str]
    date_column: str = "trade_date"
    extra_months: int = 0


def _aggregate_source_monthly(
    source: ResampleSource, fields: Sequence[str]
) -> DataFrame:
    """Return the source's last values per month, or just each symbol's first and last month if ``fields`` is empty."""
    if fields:
        return last_values_per_month(source.rows, fields, source.date_column)
    bounds_expr = f"explode(array(last_day(min({source.date_column})), last_day(max({source.date_column}))))"
    return source.rows.groupBy("ts_code").agg(*alias_exprs(month_end=bounds_expr))


def resample_together(sources: Sequence[ResampleSource]) -> DataFrame:
    """Resample several tables and keep the months common to all of them, without a join.

    Equivalent to ``join_monthly_sources`` over the separately resampled tables. A resampled table
    has no gaps, so the common months run from the latest start to the earliest end. All tables can
    therefore share one forward fill and one shuffle by symbol, which downstream windows reuse.
    """
    fields: list[str] = []
    monthly_dfs, end_month_exprs = [], []
    for index, source in enumerate(sources):
        new_fields = [field for field in source.fields if field not in fields]
        fields.extend(new_fields)
        monthly_dfs.append(
            _aggregate_source_monthly(source, new_fields).selectExpr(
                "*", f"{1 << index}L AS _sources"
            )
        )
        source_month_expr = f"IF(bit_get(_sources, {index}) = 1, month_end, NULL)"
        end_month_exprs.append(
            month_end_after(
                f"max({source_month_expr}) {MONTHS.whole}", source.extra_months
            )
        )

    merged_df = (
        union_panels(*monthly_dfs)
        .repartition("ts_code")
        .groupBy(*MONTH_KEY)
        .agg(
            *alias_exprs(
                _sources="bit_or(_sources)",
                **{field: f"max({field})" for field in fields},
            )
        )
    )
    with_bounds_df = with_columns(
        merged_df,
        _started=f"bit_count(bit_or(_sources) {MONTHS.so_far}) = {len(sources)}",
        _stop=f"array_min(array({', '.join(end_month_exprs)}))",
    )
    extra_months = max(source.extra_months for source in sources)
    filled_df = extend_months(forward_fill(with_bounds_df, fields), extra_months)
    return filled_df.filter("_started AND month_end <= _stop").drop(
        "_sources", "_started", "_stop"
    )
