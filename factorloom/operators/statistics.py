"""Summary statistics and correlations for the panel, exact at any scale unless marked approximate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.columns import FEATURES, LABEL
from factorloom.functions.expressions import array_of, alias_exprs, with_columns
from factorloom.functions.numbers import double, clamp_correlation, zero_below
from factorloom.operators.rows import union_panels
from factorloom.operators.scaling import field_name_expr, unpivot_fields
from factorloom.operators.skew import look_up, with_running_totals
from factorloom.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

# Values that are equal when rounded to this many decimals are ranked as ties.
RANK_DECIMALS = 8


def _approx_quantiles_expr(levels: Sequence[float]) -> str:
    return (
        f"percentile_approx(value, {array_of(map(double, levels))}, {SKETCH_ACCURACY})"
    )


def _append_null_row(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Append an all-null row, which the statistics ignore, so that empty input still reports every field."""
    return union_panels(
        df.selectExpr(*fields), df.sparkSession.range(0, 1, 1, 1).select()
    )


def _summarize(
    df: DataFrame, fields: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    return (
        unpivot_fields(_append_null_row(df, fields), fields)
        .groupBy("position")
        .agg(
            *alias_exprs(
                n_values="count(value)",
                mean="avg(value)",
                std="stddev_samp(value)",
                min_value="min(value)",
                max_value="max(value)",
                quantiles=_approx_quantiles_expr(levels),
            )
        )
    )


def describe_panel_approx(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and approximate quartiles per field in one pass."""
    return _summarize(df, fields, list(QUARTILES.values())).selectExpr(
        f"{field_name_expr(fields)} AS field",
        "n_values",
        "mean",
        "std",
        "min_value",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        "max_value",
    )


def describe_panel(
    df: DataFrame, fields: Sequence[str], zero_tolerance: float = 1e-9
) -> DataFrame:
    """Summarize like ``describe_panel_approx``, with exact, linearly interpolated quartiles. Scans ``df`` twice.

    The first pass finds a narrow interval guaranteed to contain each quartile. The second clamps all
    other values to an interval bound, which preserves the quartiles and leaves few distinct values
    to shuffle and sort.
    """
    margin = 4 / SKETCH_ACCURACY
    bound_levels = [
        level + offset for level in QUARTILES.values() for offset in (-margin, margin)
    ]
    summary_df = materialize(_summarize(df, fields, bound_levels))

    # Skip clamping for small samples, where the margin is narrower than the step between adjacent ranks.
    clamp_cases = " ".join(
        f"WHEN value <= quantiles[{lower_index + 1}] THEN greatest(value, quantiles[{lower_index}])"
        for lower_index in range(0, len(bound_levels), 2)
    )
    clamped_expr = (
        f"CASE WHEN n_values <= {SKETCH_ACCURACY} THEN value {clamp_cases}"
        f" ELSE quantiles[{len(bound_levels) - 1}] END"
    )
    bounds_df = F.broadcast(summary_df.select("position", "n_values", "quantiles"))
    values_df = (
        unpivot_fields(df, fields)
        .filter("value IS NOT NULL")
        .join(bounds_df, "position")
    )
    quartiles_df = exact_quantiles(
        with_columns(values_df, value=clamped_expr), ["position"], QUARTILES
    )

    stat_columns = ("mean", "std", "min_value", *QUARTILES, "max_value")
    return summary_df.join(quartiles_df, "position", "left").select(
        *alias_exprs(field=field_name_expr(fields)),
        "n_values",
        *alias_exprs(
            **{name: zero_below(name, zero_tolerance) for name in stat_columns}
        ),
    )


def exact_quantiles(
    values_df: DataFrame, group_columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null ``value``, avoiding a single-task sort per group."""
    counts_df = values_df.groupBy(*group_columns, "value").agg(
        *alias_exprs(n="count(*)")
    )
    ranked_df = with_running_totals(counts_df, group_columns, ["value"], ["n"])

    def build_quantile_expr(level: float) -> str:
        rank = f"{double(level)} * (n_total - 1)"
        lower = f"max(IF(n_before <= floor({rank}), value, NULL))"
        upper = f"max(IF(n_before <= ceil({rank}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    quantile_exprs = {
        name: build_quantile_expr(level) for name, level in levels.items()
    }
    return ranked_df.groupBy(*group_columns).agg(*alias_exprs(**quantile_exprs))


def monthly_quantiles_approx(
    daily_df: DataFrame, fields: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles of daily fields per month, pooled over symbols and days."""
    # Rebalance so each task gets few months and their sketches fit in memory; skewed months are split.
    rebalanced_df = with_columns(daily_df, month_end="last_day(trade_date)").hint(
        "rebalance", "month_end"
    )
    return (
        unpivot_fields(rebalanced_df, fields, "month_end")
        .filter("value IS NOT NULL")
        .groupBy("month_end", "position")
        .agg(
            *alias_exprs(
                n_values="count(*)",
                quantiles=_approx_quantiles_expr(list(levels.values())),
            )
        )
        .selectExpr(
            "month_end",
            f"{field_name_expr(fields)} AS field",
            "n_values",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(levels)),
        )
    )


def factor_correlation(
    scaled_df: DataFrame, fields: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations between the columns of a standardized panel.

    The columns have mean 0, so sums of products are sufficient. This takes one pass and shuffles one
    small matrix per task. A constant column is all zeros, so its correlations are null.
    """
    products_df = (
        unpivot_fields(_append_null_row(scaled_df, fields), fields, *fields)
        .groupBy("position")
        .agg(*alias_exprs(sums=array_of(f"sum(value * {field})" for field in fields)))
        .selectExpr(
            "position AS a",
            "sums[position] AS a_squares",
            "posexplode(sums) AS (b, ab)",
        )
    )
    with_squares_df = with_columns(
        products_df, b_squares="max(IF(a = b, ab, NULL)) OVER (PARTITION BY b)"
    )
    return with_squares_df.filter("a < b").select(
        *alias_exprs(
            factor_a=field_name_expr(fields, "a"),
            factor_b=field_name_expr(fields, "b"),
            correlation=clamp_correlation(
                "try_divide(ab, sqrt(a_squares * b_squares))"
            ),
        )
    )


def _centred_rank_expr(count: str) -> str:
    """Return SQL for the average rank of tied rows minus their group's mean rank, using running totals."""
    return f"({count}_before + ({count} - {count}_total) / 2)"


def _with_label_ranks(labelled_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``label_ranks``: per field, the label's centred rank among the month's rows where that field is non-null.

    All fields share the same label order and differ only in their counts, so a single sort is enough.
    """
    count_exprs = {f"n{i}": f"count({field})" for i, field in enumerate(fields)}
    ties_df = labelled_df.groupBy("month_end", "label_tie").agg(
        *alias_exprs(**count_exprs)
    )
    ranks_df = with_running_totals(
        ties_df, ["month_end"], ["label_tie"], list(count_exprs)
    ).selectExpr(
        "month_end",
        "label_tie",
        f"{array_of(map(_centred_rank_expr, count_exprs))} AS label_ranks",
    )
    join_keys = ["month_end", "label_tie"]
    return look_up(labelled_df, ranks_df, join_keys, "ts_code")


def factor_return_correlation(
    panel_df: DataFrame, fields: Sequence[str] = FEATURES, zero_tolerance: float = 1e-12
) -> DataFrame:
    """Compute each factor's monthly Pearson (``ic``) and Spearman (``rank_ic``) correlation with next month's return."""
    group_columns = ["month_end", "position"]
    pearson_df = (
        unpivot_fields(panel_df, fields, "month_end", LABEL)
        .groupBy(*group_columns)
        .agg(
            *alias_exprs(
                n_symbols=f"regr_count({LABEL}, value)",
                ic=f"try_divide(regr_sxy({LABEL}, value),"
                f" sqrt(regr_sxx({LABEL}, value) * regr_syy({LABEL}, value)))",
            )
        )
    )

    labelled_df = with_columns(
        panel_df.filter(f"{LABEL} IS NOT NULL"),
        label_tie=f"round({LABEL}, {RANK_DECIMALS})",
    )
    # Rows tied on the factor share a rank, so they can be pre-aggregated into one row per tie group.
    ties_df = (
        unpivot_fields(
            _with_label_ranks(labelled_df, fields), fields, "month_end", "label_ranks"
        )
        .filter("value IS NOT NULL")
        .groupBy(*group_columns, *alias_exprs(tie=f"round(value, {RANK_DECIMALS})"))
        .agg(
            *alias_exprs(
                n="count(*)",
                label_sum="sum(label_ranks[position])",
                label_squares="sum(label_ranks[position] * label_ranks[position])",
            )
        )
    )
    rank_expr = _centred_rank_expr("n")
    denominator_expr = f"sqrt(sum(n * {rank_expr} * {rank_expr}) * sum(label_squares))"
    spearman_df = (
        with_running_totals(ties_df, group_columns, ["tie"], ["n"])
        .groupBy(*group_columns)
        .agg(
            *alias_exprs(
                rank_ic=f"try_divide(sum({rank_expr} * label_sum), {denominator_expr})"
            )
        )
    )

    # If all factor or label values tie, rank_ic is undefined and ic would be numerical noise, so null both.
    return pearson_df.join(spearman_df, group_columns, "left").select(
        "month_end",
        *alias_exprs(factor=field_name_expr(fields)),
        "n_symbols",
        *alias_exprs(
            ic=zero_below(
                clamp_correlation("IF(rank_ic IS NULL, NULL, ic)"), zero_tolerance
            ),
            rank_ic=zero_below(clamp_correlation("rank_ic"), zero_tolerance),
        ),
    )
