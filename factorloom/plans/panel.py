"""Jobs that prepare the factor panel for modeling and compute its summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import FACTOR_COLUMNS, MONTH_KEY, PANEL_COLUMNS, SCALED_COLUMNS
from factorloom.functions.dates import date_literal
from factorloom.operators import folds, panel, statistics
from factorloom.operators.scaling import (
    field_name_expr,
    impute_mean,
    standardize,
    standardize_within,
)
from factorloom.operators.universe import filter_by_index_membership
from factorloom.plans.inputs import build_dated_factors, materialize_study_panel
from factorloom.settings import DEFAULT_STUDY, Study
from factorloom.sources.catalog import INDEX_WEIGHTS, read_table


def trim_warmup(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the unscaled panel from the study period's factor rows that are past warm-up and can be labeled."""
    return panel.select_study_rows(build_dated_factors(spark, data_dir, study), study)


def point_in_time_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Filter the unscaled panel to the months in which each symbol was in the index."""
    snapshots_df = read_table(spark, data_dir, INDEX_WEIGHTS)
    filtered_df = filter_by_index_membership(
        trim_warmup(spark, data_dir, study), snapshots_df, study.index_code
    )
    return filtered_df.selectExpr(*PANEL_COLUMNS)


def mean_filled_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Mean-impute the panel without standardizing it, for models that do not need scaling."""
    return impute_mean(materialize_study_panel(spark, data_dir, study))


def build_training_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Mean-impute and standardize the panel across all symbols and dates."""
    return standardize(materialize_study_panel(spark, data_dir, study))


def train_fitted_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Impute and standardize the panel using statistics from the training period only."""
    train_predicate = f"trade_date <= {date_literal(study.train_end)}"
    return standardize(
        materialize_study_panel(spark, data_dir, study), fit_on=train_predicate
    )


def monthly_zscores(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Impute and standardize the panel within each month."""
    return standardize_within(
        materialize_study_panel(spark, data_dir, study), "month_end"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Convert the standardized panel to feature arrays and labels with a time-based train/test split."""
    scaled_df = build_training_panel(spark, data_dir, study)
    split_df = panel.time_split(
        scaled_df, study.train_start, study.train_end, study.test_end
    )
    return panel.feature_matrix(split_df, *MONTH_KEY, "trade_date", "split")


def walk_forward_folds(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the monthly walk-forward folds with their train and test row counts."""
    return folds.walk_forward_folds(trim_warmup(spark, data_dir, study), study)


def fold_scaling(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the imputation value and scale for each panel column in each fold."""
    scaling_df = folds.fold_scaling(trim_warmup(spark, data_dir, study), study)
    field_expr = f"{field_name_expr(SCALED_COLUMNS)} AS field"
    return scaling_df.selectExpr(
        "fold_end", field_expr, "n_rows", "n_missing", "mean", "scale"
    )


def fold_test_rows(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each fold's out-of-sample rows as preprocessed for the walk-forward models."""
    test_df = folds.fold_test_rows(
        materialize_study_panel(spark, data_dir, study), study
    )
    return test_df.selectExpr("fold_end", *PANEL_COLUMNS)


def describe_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize every numeric column of the standardized panel, with exact quartiles."""
    return statistics.describe_panel(
        build_training_panel(spark, data_dir, study), FACTOR_COLUMNS
    )


def describe_panel_approx(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize the unscaled panel in a single pass, with approximate quartiles."""
    return statistics.describe_panel_approx(
        trim_warmup(spark, data_dir, study), SCALED_COLUMNS
    )


def factor_correlation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise correlations between model features to identify redundant ones."""
    return statistics.factor_correlation(build_training_panel(spark, data_dir, study))


def factor_return_correlation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each factor's cross-sectional correlation with the next month's return, per month."""
    return statistics.factor_return_correlation(
        materialize_study_panel(spark, data_dir, study)
    )
