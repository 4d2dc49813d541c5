"""Model registry for tracking, promoting and loading model versions."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from holdfast.functions.risk import log_odds
from holdfast.operators.ordered import get_latest_per_key, row_numbers
from holdfast.operators.trees import TreeModel
from holdfast.runtime import create_local_dataframe
from holdfast.schema import FEATURES
from holdfast.sources.artifacts import load_artifact
from holdfast.sources.store import StoredTable, exists
from holdfast.sources.tables import read_table, require_columns


@dataclass(frozen=True)
class TrainedModel:
    """A model version trained by this library, with the same scoring interface as ``TreeModel``."""

    version: int
    path: str
    fitted: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int = 0) -> "TrainedModel":
        """Load the model that a training job saved at ``path``."""
        return cls(version, path, load_artifact(spark, PipelineModel, path, "model"))

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add ``margin`` (log-odds) and ``churn_probability`` columns."""
        require_columns(
            customers_df, FEATURES, f"The input of model version {self.version}"
        )
        margin_expr = f"{log_odds('churn_probability')} AS margin"
        return self.fitted.transform(customers_df).selectExpr(
            *customers_df.columns, margin_expr, "churn_probability"
        )


class ModelRegistry:
    """A registry backed by the ``model_registry`` input table or, once modified, by its copy in ``model_dir``.

    Each update replaces the copy atomically, so readers never see a partial write. Run only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.model_dir = model_dir
        self._stored = (
            StoredTable(spark, f"{model_dir}/model_registry") if model_dir else None
        )

    def versions(self) -> DataFrame:
        """Return all registered model versions."""
        if self._stored and self._stored.folders():
            return self._stored.read()
        return read_table(self.spark, self.data_dir, "model_registry")

    def served(self) -> Row:
        """Return the entry for the latest Production version, falling back to the latest Staging version."""
        candidates_df = self.versions().filter("stage IN ('Production', 'Staging')")
        entry = candidates_df.orderBy(
            expr("stage <> 'Production'"), desc("model_version")
        ).first()
        if entry is None:
            raise LookupError(
                "No model is served: the registry has no version in Production or Staging."
            )
        return entry

    def load(self, version: int | None = None) -> TreeModel | TrainedModel:
        """Load a model version, defaulting to the one currently served."""
        entry = (
            self.served()
            if version is None
            else self.versions().filter(f"model_version = {version:d}").first()
        )
        if entry is None:
            raise LookupError(f"The registry has no model version {version}.")
        if self.model_dir and exists(self.spark, path := self.model_path(entry.run_id)):
            return TrainedModel.load(self.spark, path, entry.model_version)
        return TreeModel.from_table(
            read_table(self.spark, self.data_dir, "model_trees"), entry.model_version
        )

    def model_path(self, run_id: str) -> str:
        """Return the model artifact path for a training run."""
        return f"{self.model_dir}/models/{run_id}"

    def register(self, runs_df: DataFrame, order_by: str = "run_id") -> DataFrame:
        """Register new runs as the next Staging versions and return all runs with ``model_version`` and ``stage``."""
        versions_df = self.versions()
        max_version = versions_df.agg(F.max("model_version")).first()[0] or 0
        new_versions_df = row_numbers(
            runs_df.join(versions_df, "run_id", "left_anti"), "place", [order_by]
        ).selectExpr(
            f"{max_version} + place AS model_version",
            "'Staging' AS stage",
            "run_id",
            "current_timestamp() AS registered_at",
        )
        registry_df = self._stored.replace(
            versions_df.unionByName(new_versions_df)
        ).drop("registered_at")
        return runs_df.join(
            get_latest_per_key(registry_df, ["run_id"], ["model_version"]), "run_id"
        ).select(*runs_df.columns, "model_version", "stage")

    def holds(self, run_id: str) -> bool:
        """Return whether the run is registered."""
        return not self.versions().filter(col("run_id") == run_id).isEmpty()

    def register_run(self, run_id: str) -> int:
        """Register a run if it is not already registered and return its model version."""
        return (
            self.register(
                create_local_dataframe(self.spark, [(run_id,)], "run_id string")
            )
            .first()
            .model_version
        )

    def promote(self, version: int) -> None:
        """Promote a model version to Production."""
        self._stored.replace(
            self.versions().withColumn(
                "stage", expr(f"IF(model_version = {version:d}, 'Production', stage)")
            )
        )
