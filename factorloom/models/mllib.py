"""Adapter for using any MLlib regressor as a learner on the walk-forward folds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from factorloom.functions.expressions import with_columns
from factorloom.functions.numbers import double
from factorloom.models.training import TrainingSet
from factorloom.operators.rows import union_panels
from factorloom.session import map_concurrently
from factorloom.sources.scratch import materialize


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("features"))


@dataclass(frozen=True)
class MLlibModels:
    """One fitted MLlib model per fold."""

    models: Sequence[Transformer]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column from each row's ``features``, using the model for its ``fold``."""
        if not self.models:
            return with_columns(df, prediction=double(None))
        vector_df = _with_feature_vector(df)
        fold_predictions = (
            model.transform(vector_df.filter(f"fold = {fold}"))
            for fold, model in enumerate(self.models)
        )
        return union_panels(*fold_predictions).drop("vector")


@dataclass(frozen=True)
class MLlibLearner:
    """Fits a regressor, such as ``LinearRegression`` or ``GBTRegressor``, on multiple folds concurrently."""

    regressor: Estimator

    def __repr__(self) -> str:
        """Show the parameters without MLlib's random UID, so that the result is stable when a run is resumed."""
        params = sorted(
            (param.name, value)
            for param, value in self.regressor.extractParamMap().items()
        )
        return f"MLlibLearner({type(self.regressor).__name__}, {params})"

    def fit(self, training_set: TrainingSet) -> MLlibModels:
        """Fit one model per fold, using all rows of that fold."""
        materialized = replace(training_set, rows=materialize(training_set.rows))

        def fit_fold(fold: int) -> Transformer:
            regressor = self.regressor.copy().setFeaturesCol("vector")
            return regressor.fit(_with_feature_vector(materialized.fold_rows(fold)))

        folds = range(len(training_set.sizes))
        return MLlibModels(
            map_concurrently(materialized.rows.sparkSession, fit_fold, folds)
        )
