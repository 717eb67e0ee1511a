"""Mean imputation and standardization, over the whole panel or per group.

Mean imputation changes neither a column's mean nor its sum of squared deviations, so a single pass
over the unimputed rows yields the statistics for both steps.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from factorloom.columns import SCALED_COLUMNS
from factorloom.functions.expressions import array_of, alias_exprs, with_columns
from factorloom.functions.numbers import double, z_score
from factorloom.operators.skew import salted_join

# Population standard deviation of the imputed column, computed from its moments before imputation.
SCALE_EXPR = "IF(min_value = max_value, 0D, sqrt(squared_deviations / n_rows))"


def unpivot_fields(df: DataFrame, fields: Sequence[str], *keys: str) -> DataFrame:
    """Unpivot to one row per input row and field, with the keys, the field's ``position`` and its ``value``.

    Aggregating in long format generates much less code than repeating the aggregates for 30 columns.
    """
    values_expr = array_of(f"double({field})" for field in fields)
    return df.selectExpr(*keys, f"posexplode({values_expr}) AS (position, value)")


def field_name_expr(fields: Sequence[str], position_column: str = "position") -> str:
    """Return a SQL expression that maps a position from ``unpivot_fields`` to its field name."""
    return f"{array_of(map(repr, fields))}[{position_column}]"


def field_moments(
    df: DataFrame, fields: Sequence[str], *group_columns: str
) -> DataFrame:
    """Compute counts, mean, sum of squared deviations, min and max per group and field position."""
    return (
        unpivot_fields(df, fields, *group_columns)
        .groupBy(*group_columns, "position")
        .agg(
            *alias_exprs(
                n_rows="count(*)",
                n_values="count(value)",
                mean="avg(value)",
                squared_deviations="var_pop(value) * count(value)",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )


def fit_scaling_table(
    df: DataFrame, fields: Sequence[str], *group_columns: str
) -> DataFrame:
    """Compute ``mean`` and ``scale`` per group and field position. Both are null for an all-null column."""
    moments_df = field_moments(df, fields, *group_columns)
    return moments_df.selectExpr(
        *group_columns, "position", "mean", f"{SCALE_EXPR} AS scale"
    )


@dataclass(frozen=True)
class Scaler:
    """Per-column means and scales, fitted once and reusable for imputation and standardization."""

    means: Mapping[str, float | None]
    scales: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, fields: Sequence[str] = SCALED_COLUMNS) -> "Scaler":
        """Fit a scaler on all rows of ``df``."""
        return cls.from_rows(fit_scaling_table(df, fields).collect(), fields)

    @classmethod
    def from_rows(
        cls, scaling_rows: Iterable[Row], fields: Sequence[str] = SCALED_COLUMNS
    ) -> "Scaler":
        """Build a scaler from the scaling table rows of a single group."""
        means = dict.fromkeys(fields)
        scales = dict.fromkeys(fields)
        for row in scaling_rows:
            means[fields[row.position]], scales[fields[row.position]] = (
                row.mean,
                row.scale,
            )
        return cls(means, scales)

    def fill(self, df: DataFrame) -> DataFrame:
        """Replace nulls with the fitted means."""
        fill_exprs = {
            name: f"coalesce({name}, {double(mean)})"
            for name, mean in self.means.items()
        }
        return with_columns(df, **fill_exprs)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and standardize. Constant columns become 0, and all-null columns stay null."""
        z_score_exprs = {
            name: z_score(name, double(mean), double(self.scales[name]))
            for name, mean in self.means.items()
        }
        return with_columns(df, **z_score_exprs)


def impute_mean(
    df: DataFrame, fields: Sequence[str] = SCALED_COLUMNS, fit_on: str = "true"
) -> DataFrame:
    """Fill nulls with each column's mean over the rows that satisfy ``fit_on``."""
    return Scaler.fit(df.filter(fit_on), fields).fill(df)


def standardize(
    df: DataFrame, fields: Sequence[str] = SCALED_COLUMNS, fit_on: str = "true"
) -> DataFrame:
    """Impute and standardize using statistics from the rows that satisfy ``fit_on``.

    The default fits on all rows, which leaks future data into the scaling of earlier rows.
    """
    return Scaler.fit(df.filter(fit_on), fields).transform(df)


def standardize_within(
    df: DataFrame, group_column: str, fields: Sequence[str] = SCALED_COLUMNS
) -> DataFrame:
    """Impute and standardize each group using its own statistics."""
    return apply_scaling(
        df, fit_scaling_table(df, fields, group_column), group_column, fields
    )


def apply_scaling(
    df: DataFrame,
    scaling_df: DataFrame,
    group_column: str,
    fields: Sequence[str] = SCALED_COLUMNS,
) -> DataFrame:
    """Standardize rows using their group's statistics in ``scaling_df``. Unmatched rows are dropped."""
    sorted_stats_expr = "array_sort(collect_list(struct(position, mean, scale)))"
    lookup_df = scaling_df.groupBy(group_column).agg(
        *alias_exprs(_scaling=sorted_stats_expr)
    )
    joined_df = salted_join(df, lookup_df, [group_column], spread_by=["ts_code"])
    # Loop over an array: per-column expressions generate code too large for the JVM to compile.
    z_score_expr = z_score("value", "fitted.mean", "fitted.scale")
    scored_df = with_columns(
        joined_df,
        _scores=f"zip_with({array_of(fields)}, _scaling, (value, fitted) -> {z_score_expr})",
    )
    scaled_exprs = {field: f"_scores[{i}] AS {field}" for i, field in enumerate(fields)}
    return scored_df.selectExpr(
        *(scaled_exprs.get(column, column) for column in df.columns)
    )
