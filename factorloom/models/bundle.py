"""Persistence for the fitted tree and kernel models, together with their feature scaler."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import MONTH_KEY
from factorloom.functions.expressions import with_columns
from factorloom.models.kernel import KernelModel, KernelRegression
from factorloom.models.learners import FoldModels
from factorloom.models.trees import BoostedTrees, TreeModel
from factorloom.models.walk_forward import single_fold
from factorloom.operators.panel import feature_matrix
from factorloom.operators.scaling import Scaler
from factorloom.session import map_concurrently
from factorloom.sources.files import read_json, write_json


@dataclass(frozen=True)
class ModelBundle:
    """The scaler and models needed to score unscaled factor rows. The bundle's size does not depend on the data."""

    scaler: Scaler
    trees: FoldModels
    kernel: FoldModels

    @classmethod
    def fit(
        cls, panel: DataFrame, trees: BoostedTrees, kernel: KernelRegression
    ) -> "ModelBundle":
        """Fit the scaler and both models on all rows of the unscaled panel."""
        scaler = Scaler.fit(panel)
        training_set = single_fold(feature_matrix(scaler.transform(panel), *MONTH_KEY))
        models = map_concurrently(
            panel.sparkSession,
            lambda learner: learner.fit(training_set),
            [trees, kernel],
        )
        return cls(scaler, *models)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bundle to a single JSON file, overwriting any existing one."""
        trees = _serialize_models(self.trees)
        kernel = _serialize_models(self.kernel)
        write_json(
            spark,
            path,
            {"scaler": asdict(self.scaler), "trees": trees, "kernel": kernel},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        """Load a saved bundle. Its predictions are identical to the original's."""
        payload = read_json(spark, path)
        if payload is None:
            raise FileNotFoundError(f"No models have been saved to {path}")
        trees = _deserialize_models(TreeModel, payload["trees"])
        kernel = _deserialize_models(KernelModel, payload["kernel"])
        return cls(Scaler(**payload["scaler"]), trees, kernel)

    def score(self, factors: DataFrame) -> DataFrame:
        """Return each row's key, scaled features and both predictions. The result is empty if no model was fitted."""
        features_df = feature_matrix(self.scaler.transform(factors), *MONTH_KEY).drop(
            "label"
        )
        df = with_columns(features_df, fold="0").filter(
            f"fold < {len(self.trees.models)}"
        )
        df = self.trees.transform(df).withColumnRenamed(
            "prediction", "trees_prediction"
        )
        df = self.kernel.transform(df).withColumnRenamed(
            "prediction", "kernel_prediction"
        )
        return df.drop("fold")


def _serialize_models(fold_models: FoldModels) -> list[dict]:
    return [
        {name: np.asarray(value).tolist() for name, value in asdict(model).items()}
        for model in fold_models.models
    ]


def _deserialize_models(model_cls: type, serialized: list[dict]) -> FoldModels:
    model_params = (
        {name: np.asarray(value) for name, value in model.items()}
        for model in serialized
    )
    return FoldModels([model_cls(**params) for params in model_params])
