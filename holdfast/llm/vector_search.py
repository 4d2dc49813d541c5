"""Approximate nearest neighbour search by cosine similarity, using a multi-probe LSH index sharded by row.

Each shard hashes its own vectors, so a vector with millions of duplicates causes no task skew. Each query block probes
a shard, merges the candidates from all hash tables, reranks them by exact score, and emits only the top k.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, size, xxhash64

from holdfast.llm.multiprobe import HashFamily, LshConfig, HashTables
from holdfast.runtime import run_concurrently

# Target number of vector components per index shard or query block.
BLOCK_VALUES = 1 << 20

_QUERIES_PER_BATCH = 256
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def fit_probes(
    vectors: DataFrame,
    k: int,
    recall: float = 0.98,
    lsh_config: LshConfig = LshConfig(),
    sample_rows: int = 2000,
) -> int:
    """Estimate how many buckets a query must probe to reach the target recall at ``k``.

    Recall is measured by brute force on a hash-based sample of at most ``sample_rows`` vectors. The estimate is
    conservative, since neighbours in the full dataset are closer. The sample is deduplicated to avoid inflating recall.
    """
    sample = (
        _filter_valid_vectors(vectors)
        .orderBy(xxhash64("vec_id", "embedding"))
        .limit(sample_rows)
        .toArrow()["embedding"]
    )
    by_dimension: dict[int, list[np.ndarray]] = {}
    for vector in sample.to_numpy():
        by_dimension.setdefault(len(vector), []).append(vector)
    required_probes = []
    for dimension, group in by_dimension.items():
        unit_vectors = _l2_normalize(np.unique(np.array(group, float), axis=0))
        family = HashFamily(lsh_config, dimension)
        query_rows = np.arange(
            0, len(unit_vectors), -(-len(unit_vectors) // _QUERIES_PER_BATCH)
        )
        keys = family.keys(unit_vectors)
        for row, probes in zip(
            query_rows, family.probes(unit_vectors[query_rows], lsh_config.max_probes)
        ):
            nearest = np.argsort(-(unit_vectors @ unit_vectors[row]))
            hits = (keys[nearest[nearest != row][:k], :, None] == probes).any(axis=1)
            required_probes.extend(
                np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, len(probes))
            )
    return max(
        int(np.quantile(required_probes or [0], recall, method="higher")),
        lsh_config.tables,
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    n_probes: int,
    lsh_config: LshConfig = LshConfig(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``embedding``. Self-matches are excluded, and ties go to the smaller id. A query with
    too few candidates in the first shard falls back to a full scan of that shard, so a small table returns all its rows.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite component. Only
    vectors of the same dimension are compared. Matches are deduplicated by id, keeping the highest score. Extra columns
    are ignored.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)

    def count_blocks(df: DataFrame) -> int:
        return max(
            -(-(df.agg(F.sum(size("embedding"))).first()[0] or 0) // block_values), 1
        )

    n_shards, n_query_blocks = run_concurrently(
        vectors.sparkSession,
        lambda: count_blocks(vectors),
        lambda: count_blocks(queries),
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        key_exprs = (
            f"INT(pmod(xxhash64(vec_id), {n_partitions})) AS {partition_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )
        return df.selectExpr("*", *key_exprs, "size(embedding) AS dimension").groupBy(
            "shard", "block", "dimension"
        )

    def search_cogroup(key: tuple, query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _NEIGHBOURS_SCHEMA.empty_table()
        return _search_shard(
            query_block,
            shard.sort_by("vec_id"),
            k,
            n_probes,
            lsh_config,
            is_first=key[0].as_py() == 0,
        )

    blocks = partition_and_replicate(
        queries.toDF("vec_id", "embedding"), "block", n_query_blocks, "shard", n_shards
    )
    shards = partition_and_replicate(
        vectors.toDF("vec_id", "embedding"), "shard", n_shards, "block", n_query_blocks
    )
    matches = blocks.cogroup(shards).applyInArrow(
        search_cogroup, "query_id long, vec_id long, score double"
    )
    deduplicated = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite_nonzero = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite_nonzero}"
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring the components.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _ids_and_unit_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), _l2_normalize(
        values.astype(float).reshape(len(table), -1)
    )


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    n_probes: int,
    lsh_config: LshConfig,
    is_first: bool,
) -> pa.Table:
    ids, unit_vectors = _ids_and_unit_vectors(shard)
    family = HashFamily(lsh_config, unit_vectors.shape[1])
    hash_tables = HashTables(family.keys(unit_vectors))
    n_duplicates = len(ids) - len(np.unique(ids))
    matches = []
    for batch_start in range(0, len(query_block), _QUERIES_PER_BATCH):
        query_ids, query_vectors = _ids_and_unit_vectors(
            query_block.slice(batch_start, _QUERIES_PER_BATCH)
        )
        for query_id, query, buckets in zip(
            query_ids, query_vectors, family.probes(query_vectors, n_probes)
        ):
            candidate_rows = hash_tables.candidates(buckets)
            if is_first and len(candidate_rows) <= k + n_duplicates:
                candidate_rows = np.arange(len(ids))
            candidate_rows = candidate_rows[ids[candidate_rows] != query_id]
            # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
            scores = np.einsum("ij,j->i", unit_vectors[candidate_rows], query)
            matches += (
                (query_id, *neighbour)
                for neighbour in _top_k_distinct(
                    ids[candidate_rows], scores, k, n_duplicates
                )
            )
    return (
        pa.table(list(map(list, zip(*matches))), _NEIGHBOURS_SCHEMA)
        if matches
        else _NEIGHBOURS_SCHEMA.empty_table()
    )


def _top_k_distinct(
    ids: np.ndarray, scores: np.ndarray, k: int, n_duplicates: int
) -> list[tuple[int, float]]:
    """Return the top ``k`` distinct ids with scores. ``ids`` must be sorted, with at most ``n_duplicates`` duplicates."""
    limit = k + n_duplicates
    top_rows = (
        np.flatnonzero(scores >= np.partition(scores, -limit)[-limit])
        if len(ids) > limit
        else slice(None)
    )
    order = np.argsort(-scores[top_rows], kind="stable")[:limit]
    best_scores: dict[int, float] = {}
    for vec_id, score in zip(
        ids[top_rows][order].tolist(), scores[top_rows][order].tolist()
    ):
        best_scores.setdefault(vec_id, score)
    return list(best_scores.items())[:k]
