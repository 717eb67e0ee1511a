"""Rebalance schedules and target positions derived from a rebalance table.

A rebalance table has the columns ``portfolio_id``, ``trade_date``, ``ts_code`` and ``weight``. Any
row dated on a backtest day is a signal to rebalance the whole portfolio at the next day's open.
Duplicate symbols on a date are resolved by keeping the first row ordered by the ``priority`` column.
Internally, ``day`` is the calendar index of the day on which a signal takes effect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.backtest.market import Market, can_broadcast
from factorloom.functions.expressions import alias_exprs, require_columns, with_columns
from factorloom.functions.numbers import double, nan_to_null
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.calendar import Calendar
from factorloom.operators.rows import filter_date_range
from factorloom.operators.skew import KeySet
from factorloom.operators.versions import keep_earliest_versions
from factorloom.settings import DEFAULT_TERMS
from factorloom.sources.scratch import materialize

REBALANCE_COLUMNS = ("portfolio_id", "trade_date", "ts_code", "weight")
REBALANCE_KEY = ("portfolio_id", "day")
PORTFOLIO_DAYS = TimeSeriesWindow("day", ["portfolio_id"])

# A portfolio can hold every symbol in the market, so it is sharded by symbol.
SYMBOLS_PER_SHARD = 200

# Enough to distribute one portfolio across any cluster. Beyond this limit, the shard size grows instead.
MAX_SHARDS = 20_000

# Only the largest portfolios are sharded, which bounds the broadcast table of shard counts.
# Every other portfolio holds less than 0.01% of the listings.
MAX_SHARDED_PORTFOLIOS = 10_000

# Size estimates for the ``join_rebalances_by_day`` broadcast: a day and up to three numbers per rebalance,
# stored in arrays keyed by portfolio id.
_BYTES_PER_REBALANCE = 32
_BYTES_PER_PORTFOLIO = 192


def build_listings(weights: DataFrame, calendar: Calendar, priority: str) -> DataFrame:
    """Deduplicate the weights to one row per rebalance and symbol. Missing weights default to 0.

    A portfolio's rows that never take effect collapse into one row with a null ``day``, so no portfolio is dropped.
    """
    require_columns(weights, [priority], "The rebalance table")
    weight_expr = f"coalesce({nan_to_null(f'min_by(weight, {priority})')}, 0D)"
    indexed = with_columns(
        _attach_day_index(weights, calendar), ts_code="IF(day IS NULL, NULL, ts_code)"
    )
    return indexed.groupBy(*REBALANCE_KEY, "ts_code").agg(
        *alias_exprs(weight=weight_expr)
    )


def _attach_day_index(weights: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the effective ``day``, which is null unless the row is dated on a backtest day other than the last."""
    require_columns(weights, REBALANCE_COLUMNS, "The rebalance table")
    return with_columns(
        weights, day=f"nullif({calendar.number('trade_date')} + 1, {len(calendar)})"
    )


def rebalances_fit_broadcast(stored_listings: DataFrame) -> bool:
    """Return whether a lookup table with a few values per rebalance is small enough to broadcast."""
    size_expr = f"{_BYTES_PER_PORTFOLIO} + octet_length(portfolio_id) + {_BYTES_PER_REBALANCE} * count(DISTINCT day)"
    portfolio_sizes = stored_listings.groupBy("portfolio_id").agg(
        *alias_exprs(n_bytes=size_expr)
    )
    return can_broadcast(portfolio_sizes.selectExpr("sum(n_bytes)").first()[0] or 0)


def build_listing_periods(
    stored_listings: DataFrame, calendar: Calendar, broadcast: bool = False
) -> DataFrame:
    """Return the listings that take effect, with ``n_shards``, ``shard`` and the next rebalance day, ``next_day``.

    For a portfolio's last rebalance, ``next_day`` is the length of the calendar.
    """
    listings = stored_listings.filter("day IS NOT NULL")
    rebalances = listings.groupBy(*REBALANCE_KEY).agg(*alias_exprs(width="count(*)"))
    portfolios = rebalances.groupBy("portfolio_id").agg(
        *alias_exprs(
            n_shards=f"int(least(ceil(max(width) / {SYMBOLS_PER_SHARD}), {MAX_SHARDS}))",
            n_rows="sum(width)",
        )
    )
    shard_counts = (
        portfolios.filter("n_shards > 1")
        .orderBy(F.desc("n_rows"), "portfolio_id")
        .limit(MAX_SHARDED_PORTFOLIOS)
    )

    def with_shard_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(shard_counts.drop("n_rows")), "portfolio_id", "left"
        ).fillna({"n_shards": 1})

    periods = with_columns(
        rebalances, next_day=f"lead(day, 1, {len(calendar)}) {PORTFOLIO_DAYS.ordered}"
    )
    sharded = with_columns(
        with_shard_count(listings), shard="pmod(hash(ts_code), n_shards)"
    )
    return join_rebalances_by_day(
        sharded, with_shard_count(periods), "next_day", broadcast=broadcast
    )


def join_rebalances_by_day(
    df: DataFrame, rebalances: DataFrame, *columns: str, broadcast: bool = False
) -> DataFrame:
    """Left join ``columns`` from ``rebalances`` onto a sharded DataFrame by portfolio and ``day``.

    With ``broadcast``, each portfolio's rebalances are broadcast as arrays, which avoids shuffling ``df``.
    Otherwise each rebalance is replicated once per shard of its portfolio to avoid skewed join keys.
    """
    if broadcast:
        entries_expr = f"collect_list(struct(day, {', '.join(columns)}))"
        portfolios = rebalances.groupBy("portfolio_id").agg(
            *alias_exprs(entries=entries_expr)
        )
        lookup = portfolios.select(
            "portfolio_id",
            *alias_exprs(_days="entries.day", **{c: f"entries.{c}" for c in columns}),
        )
        joined = with_columns(
            df.join(F.broadcast(lookup), "portfolio_id", "left"),
            _at="array_position(_days, day)",
        )
        return with_columns(
            joined, **{c: f"get({c}, int(_at) - 1)" for c in columns}
        ).drop("_days", "_at")
    replicated = rebalances.selectExpr(
        *REBALANCE_KEY, *columns, "explode(sequence(0, n_shards - 1)) AS shard"
    )
    return df.join(replicated, [*REBALANCE_KEY, "shard"], "left")


def build_rebalance_schedule(weights: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each portfolio's signal dates with their effective dates and symbol counts."""
    rebalances = (
        _attach_day_index(weights, calendar)
        .filter("day IS NOT NULL")
        .groupBy(*REBALANCE_KEY)
        .agg(*alias_exprs(n_symbols="count(DISTINCT ts_code)"))
    )
    return rebalances.select(
        "portfolio_id",
        *alias_exprs(
            signal_date=calendar.day("day - 1"),
            effective_date=calendar.day("day"),
            next_effective_date=calendar.day(f"lead(day) {PORTFOLIO_DAYS.ordered}"),
        ),
        "n_symbols",
    )


def compute_target_positions(
    weights: DataFrame,
    market: Market,
    exposure: float = DEFAULT_TERMS.exposure,
    priority: str = "seq",
) -> DataFrame:
    """Compute each listing's entry price and target share. Without a valid price, its allocation stays in cash."""
    calendar = market.calendar
    listings = build_listings(weights, calendar, priority).filter("day IS NOT NULL")
    return market.attach_prices(listings, "left").selectExpr(
        "portfolio_id",
        f"{calendar.day('day - 1')} AS signal_date",
        f"{calendar.day('day')} AS effective_date",
        "ts_code",
        "weight",
        "opens[day] AS entry_price",
        f"IF(opens[day] > 0, {double(exposure)} * weight, 0D) AS target_share",
    )


def find_rebalance_exits(weights: DataFrame, calendar: Calendar) -> DataFrame:
    """Find the symbols listed in a portfolio's previous rebalance but absent from the current one."""
    listings = materialize(build_listings(weights, calendar, "weight"))
    periods = build_listing_periods(
        listings, calendar, rebalances_fit_broadcast(listings)
    )
    symbol_window = TimeSeriesWindow("day", ["ts_code", "portfolio_id"])
    with_next_listing = with_columns(
        periods, listed_again=f"lead(day, 1, {len(calendar)}) {symbol_window.ordered}"
    )
    return with_next_listing.filter("next_day < listed_again").selectExpr(
        "portfolio_id",
        f"{calendar.day('next_day - 1')} AS signal_date",
        "ts_code",
        f"{calendar.day('day - 1')} AS previous_signal_date",
    )


def get_holdings_on_date(
    weights: DataFrame, as_of_date: date, priority: str = "seq"
) -> DataFrame:
    """Return each portfolio's latest holdings dated on or before ``as_of_date``, including non-trading days."""
    history = filter_date_range(
        weights.select(*REBALANCE_COLUMNS, priority), None, as_of_date
    )
    latest_dates = history.groupBy("portfolio_id").agg(
        *alias_exprs(trade_date="max(trade_date)")
    )
    keys = ["portfolio_id", "trade_date"]
    latest_holdings = KeySet.of(latest_dates, *keys).keep(history)
    deduplicated = keep_earliest_versions(latest_holdings, [*keys, "ts_code"], priority)
    return deduplicated.select("portfolio_id", "ts_code", "trade_date", "weight")
