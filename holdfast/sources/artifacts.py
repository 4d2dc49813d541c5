"""Persistence for fitted encoders and models.

Each save writes to a new directory, then records that directory and the settings in a single-row pointer table, so
readers never load a partially written model.
"""

import json
import uuid
from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Row, SparkSession

from holdfast.runtime import create_local_dataframe
from holdfast.sources.store import StoredTable

Stage = TypeVar("Stage", bound=MLReadable)

_CURRENT_POINTER_SCHEMA = "folder string, settings string"


def save_artifact(
    spark: SparkSession, stage: MLWritable, path: str, settings: Mapping | None = None
) -> None:
    """Save a fitted Spark ML stage with the settings it was trained with."""
    artifact_id = uuid.uuid4().hex
    stage.write().session(spark).save(f"{path}/{artifact_id}")
    _get_pointer_table(spark, path).replace(
        create_local_dataframe(
            spark, [(artifact_id, json.dumps(settings or {}))], _CURRENT_POINTER_SCHEMA
        )
    )


def load_artifact(
    spark: SparkSession, stage_class: type[Stage], path: str | None, description: str
) -> Stage:
    """Load the latest stage saved at ``path``."""
    return (
        stage_class.read()
        .session(spark)
        .load(get_artifact_dir(spark, path, description))
    )


def get_artifact_dir(spark: SparkSession, path: str | None, description: str) -> str:
    """Return the directory of the latest stage saved at ``path``."""
    return f"{path}/{_read_latest_metadata(spark, path, description).folder}"


def load_settings(spark: SparkSession, path: str) -> dict:
    """Load the training settings of the latest model saved at ``path``."""
    return json.loads(_read_latest_metadata(spark, path, "model").settings)


def _get_pointer_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}/current", "json", schema=_CURRENT_POINTER_SCHEMA)


def _read_latest_metadata(
    spark: SparkSession, path: str | None, description: str
) -> Row:
    metadata = _get_pointer_table(spark, path).read().first() if path else None
    if metadata is None:
        raise FileNotFoundError(
            f"No {description} is saved at {path!r}. Fit and save one first."
        )
    return metadata
