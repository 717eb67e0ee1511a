"""Index membership operators: build a study's symbol universe and track membership over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.calendar import Calendar
from factorloom.operators.skew import KeySet, salted_join


def index_members(index_weights: DataFrame, index_code: str) -> DataFrame:
    """Return the constituents of one index as ``ts_code`` and ``snapshot`` columns."""
    members_df = index_weights.filter(F.col("index_code") == index_code)
    return members_df.selectExpr("con_code AS ts_code", "trade_date AS snapshot")


def index_universe(index_weights: DataFrame, index_code: str) -> DataFrame:
    """Return the distinct symbols that appear in any of the given snapshots of an index.

    This includes symbols before they joined and after they left, which adds look-ahead bias to a backtest.
    ``filter_by_index_membership`` removes that bias.
    """
    return index_members(index_weights, index_code).select("ts_code").distinct()


def restrict_to_universe(df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Filter rows to the symbols in the universe, preserving duplicates.

    The join strategy depends on the universe's actual size, not an estimate. If it is small enough to broadcast
    (over a million symbols fit), the rows are filtered without a shuffle. Otherwise a salted join is used.
    """
    return KeySet.of(universe_df, "ts_code").keep(df)


def index_membership_spans(index_weights: DataFrame) -> DataFrame:
    """Return each symbol's spans of consecutive index snapshots. ``valid_to`` is exclusive, or null if open-ended."""
    members_df = index_weights.selectExpr(
        "index_code", "con_code AS ts_code", "trade_date"
    ).distinct()
    index_window = TimeSeriesWindow("trade_date", ["index_code"])
    snapshots_df = with_columns(
        index_weights.select("index_code", "trade_date").distinct(),
        number=f"row_number() {index_window.ordered}",
        next_date=f"lead(trade_date) {index_window.ordered}",
    )
    numbered_df = salted_join(
        members_df, snapshots_df, ["index_code", "trade_date"], spread_by=["ts_code"]
    )

    # Gaps and islands: the snapshot number minus the member's row number is constant within a span.
    member_window = TimeSeriesWindow("trade_date", ["index_code", "ts_code"])
    islands_df = with_columns(
        numbered_df, run=f"number - row_number() {member_window.ordered}"
    )
    spans_df = islands_df.groupBy("index_code", "ts_code", "run").agg(
        *alias_exprs(
            valid_from="min(trade_date)",
            valid_to="max_by(next_date, trade_date)",
            n_snapshots="count(*)",
        )
    )
    return spans_df.drop("run")


def filter_by_index_membership(
    panel_df: DataFrame, index_weights: DataFrame, index_code: str
) -> DataFrame:
    """Keep the panel rows whose symbol is in the latest index snapshot as of ``month_end``."""
    members_df = index_members(index_weights, index_code)
    as_of_df = with_columns(
        panel_df, snapshot=Calendar.of(members_df, "snapshot").on_or_before("month_end")
    )
    return as_of_df.join(
        members_df.distinct(), ["ts_code", "snapshot"], "left_semi"
    ).drop("snapshot")
