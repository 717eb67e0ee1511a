"""Portfolio factor exposures, computed as weighted sums of the holdings' factor z-scores."""

from pyspark.sql import DataFrame

from factorloom.columns import FEATURES, MONTH_KEY
from factorloom.functions.expressions import array_of, alias_exprs, with_columns
from factorloom.functions.numbers import zero_below
from factorloom.operators.rows import union_panels
from factorloom.operators.scaling import field_name_expr

# Exposures below this threshold are treated as floating-point noise.
MIN_EXPOSURE = 1e-9

# Each month's rebalances are hashed into this many blocks, and the factors are replicated per block.
# Must not exceed 64, the width of the block bitmask.
BLOCKS_PER_MONTH = 16


def compute_factor_exposures(targets: DataFrame, zscores: DataFrame) -> DataFrame:
    """Compute coverage and exposure per rebalance and model feature from ``compute_target_positions`` output.

    A position is covered if its symbol has a value for the factor at the last month-end on or before the signal date.
    Cash and uncovered positions are treated as average (z-score 0), so weights are not renormalized.
    """
    positions = targets.selectExpr(
        "portfolio_id",
        "signal_date",
        "ts_code",
        "nullif(target_share, 0D) AS share",
        "date_sub(trunc(date_add(signal_date, 1), 'MM'), 1) AS month_end",
        f"int(pmod(xxhash64(portfolio_id, signal_date), {BLOCKS_PER_MONTH})) AS block",
    )
    share_exprs = [
        f"IF(scores[{i}] IS NULL, NULL, share)" for i in range(len(FEATURES))
    ]
    totals = (
        _attach_scores(positions, zscores)
        .groupBy("portfolio_id", "signal_date", "month_end", "block")
        .agg(
            *alias_exprs(
                counts=array_of(f"count({share})" for share in share_exprs),
                shares=array_of(f"sum({share})" for share in share_exprs),
                exposures=array_of(
                    f"sum(share * scores[{i}])" for i in range(len(FEATURES))
                ),
            )
        )
    )
    return totals.selectExpr(
        "*", "posexplode(counts) AS (position, n_covered)"
    ).selectExpr(
        "portfolio_id",
        "signal_date",
        f"{field_name_expr(FEATURES)} AS factor",
        "month_end",
        "n_covered",
        "coalesce(shares[position], 0D) AS covered_share",
        f"{zero_below('coalesce(exposures[position], 0D)', MIN_EXPOSURE)} AS exposure",
    )


def _attach_scores(positions: DataFrame, zscores: DataFrame) -> DataFrame:
    """Add each position's ``scores`` (null if missing), keeping each block in a single partition.

    A join would partition the positions by symbol and require a second shuffle to aggregate them. Instead, the scores
    are replicated to the blocks that hold their symbol, so each rebalance is aggregated within its partition.
    """
    block_masks = positions.groupBy(*MONTH_KEY).agg(
        *alias_exprs(blocks="bit_or(shiftleft(1L, block))")
    )
    factors = block_masks.join(
        zscores.selectExpr(*MONTH_KEY, f"{array_of(FEATURES)} AS scores"),
        list(MONTH_KEY),
    )
    blocks_expr = f"filter(sequence(0, {BLOCKS_PER_MONTH - 1}), block -> bit_get(blocks, block) = 1)"
    replicated = factors.selectExpr(
        *MONTH_KEY, "scores", f"explode({blocks_expr}) AS block"
    )

    combined = union_panels(
        with_columns(positions, is_position="true"), replicated
    ).repartition("month_end", "block")
    scores_expr = "first(scores, true) OVER (PARTITION BY ts_code, month_end, block)"
    return with_columns(combined, scores=scores_expr).filter("is_position")
