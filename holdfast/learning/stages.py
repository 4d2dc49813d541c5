"""Spark ML stage that wraps a fitted predictor so that it can be saved in a pipeline with its encoder."""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import fields
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.draws import uniform
from holdfast.learning.large_trees import LargeTrees, Packed
from holdfast.learning.nodes import NODE_DTYPE
from holdfast.learning.predictors import Guess, Network, Predictor, Trees
from holdfast.operators.splits import SEED

# SQL expression for the seeded uniform draw used by the random baseline.
GUESS_DRAW = uniform("guess", SEED)

# Batches are coalesced until they hold this many values, to amortise the cost of unpacking a model over many rows.
_VALUES_PER_BATCH = 4_000_000


def as_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of feature vectors to a matrix with one vector per row."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def coalesce_batches(
    batches: Iterable[Sequence[pa.Array]], entries: list[int] | slice
) -> Iterator[list[np.ndarray]]:
    """Merge batches into larger ones, each a matrix of the features at ``entries`` followed by the other columns."""
    buffer, n_values = [], 0
    for features, *other_columns in batches:
        buffer.append(
            (
                as_matrix(features)[:, entries],
                *(column.to_numpy() for column in other_columns),
            )
        )
        n_values += sum(column.size for column in buffer[-1])
        if n_values >= _VALUES_PER_BATCH:
            yield [np.concatenate(chunks) for chunks in zip(*buffer)]
            buffer, n_values = [], 0
    if buffer:
        yield [np.concatenate(chunks) for chunks in zip(*buffer)]


class PredictorModel(Model, MLReadable, MLWritable):
    """Adds a ``churn_probability`` column, predicted from the selected ``entries`` of the ``features`` array."""

    def __init__(self, predictor: Predictor, entries: Sequence[int]):
        super().__init__()
        self.predictor = predictor
        self.entries = list(entries)

    def write(self) -> MLWriter:
        return _PredictorModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PredictorModelReader()

    def _transform(self, encoded_df: DataFrame) -> DataFrame:
        predictor = self.predictor
        feature_indices = self.entries

        @arrow_udf("double")
        def churn_probability(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for inputs, draws in coalesce_batches(batches, feature_indices):
                yield pa.array(predictor.probabilities(inputs, draws))

        # The UDF is deterministic, but marking it otherwise stops Catalyst from re-evaluating it for each filter on it.
        probability = churn_probability.asNondeterministic()(
            "features", expr(GUESS_DRAW)
        )
        return encoded_df.withColumn("churn_probability", probability)


class _PredictorModelWriter(MLWriter):
    """Saves the predictor's parameter table as Parquet and everything else in the stage metadata."""

    def __init__(self, model: PredictorModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        predictor = self.model.predictor
        spark = self.sparkSession
        settings = {
            field.name: getattr(predictor, field.name)
            for field in fields(predictor)[1:]
        }
        metadata = {
            "kind": type(predictor).__name__,
            "entries": self.model.entries,
            "settings": json.dumps(settings),
        }
        if isinstance(predictor, LargeTrees):
            metadata["borders"] = offsets = [
                0,
                *accumulate(part.size for part in predictor.shared),
            ]

            def unpack_parts(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for part_id in (
                    part_id for batch in batches for part_id in batch["id"].to_pylist()
                ):
                    yield from _to_indexed_arrow_table(
                        predictor.part(part_id), offsets[part_id]
                    ).to_batches()

            ids_df = spark.range(
                len(predictor.shared), numPartitions=len(predictor.shared)
            )
            df = ids_df.mapInArrow(
                unpack_parts,
                from_arrow_schema(
                    _to_indexed_arrow_table(np.zeros(0, NODE_DTYPE)).schema
                ),
            )
        else:
            df = spark.createDataFrame(_to_indexed_arrow_table(predictor.table))
        DefaultParamsWriter.saveMetadata(
            self.model, path, spark, extraMetadata=metadata
        )
        df.write.parquet(f"{path}/data")


class _PredictorModelReader(MLReader):
    def load(self, path: str) -> PredictorModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        df = spark.read.parquet(f"{path}/data")
        if metadata["kind"] == LargeTrees.__name__:
            part_dfs = (
                df.where(f"place >= {start} AND place < {end}")
                for start, end in pairwise(metadata["borders"])
            )
            shared_parts = (
                Packed.of(_to_structured_array(part_df)).shared(spark.sparkContext)
                for part_df in part_dfs
            )
            predictor = LargeTrees(shared_parts, **json.loads(metadata["settings"]))
        else:
            predictor_cls = {cls.__name__: cls for cls in (Guess, Network, Trees)}[
                metadata["kind"]
            ]
            predictor = predictor_cls(
                _to_structured_array(df), **json.loads(metadata["settings"])
            )
        return PredictorModel(predictor, metadata["entries"])


def _to_indexed_arrow_table(table: np.ndarray, offset: int = 0) -> pa.Table:
    row_indices = offset + np.arange(len(table))
    return pa.table(
        {
            "place": row_indices,
            **{name: table[name].copy() for name in table.dtype.names},
        }
    )


def _to_structured_array(df: DataFrame) -> np.ndarray:
    records = (
        df.toArrow()
        .sort_by("place")
        .drop_columns("place")
        .to_pandas()
        .to_records(index=False)
    )
    return np.array(records, records.dtype.descr)
