import math

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.multiprobe import HashFamily, LshConfig, HashTables
from holdfast.llm.vector_search import fit_probes, nearest_neighbours
from tests.llm.corpus import make_df, read_input_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix) -> np.ndarray:
    return np.array(matrix, float) / np.linalg.norm(
        np.array(matrix, float), axis=1, keepdims=True
    )


def validate_and_compute_recall(rows, vectors: dict, query_ids, k: int) -> float:
    """Validate scores and ranks against brute-force cosine similarity and return recall@k."""
    ids = list(vectors)
    unit_vectors = l2_normalize(list(vectors.values()))
    hits = 0
    for query_id in query_ids:
        similarities = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)]))
        del similarities[query_id]
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-13
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(similarities, key=similarities.get)[-k:])
        )
    return hits / (k * len(query_ids))


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(100, 32))[np.arange(n_rows) % 100] + 0.3 * rng.normal(
        size=(n_rows, 32)
    )


def test_probes_start_at_query_buckets_and_hit_rate_decreases():
    unit_vectors = l2_normalize(generate_clustered_vectors(4000))
    family = HashFamily(LshConfig(tables=4, width=1.5), 32)
    probes = family.probes(unit_vectors[:2000], 404)
    keys = family.keys(unit_vectors)
    assert (np.sort(probes[:, :4]) == np.sort(keys[:2000])).all() and all(
        len(set(row)) == 404 for row in probes[:50]
    )
    hits = (
        (probes[:, 4:, None] == keys[2000:, None])
        .sum(axis=(0, 2))
        .reshape(4, 100)
        .sum(axis=1)
    )
    assert list(hits) == sorted(hits, reverse=True) and hits[0] > 5 * hits[-1]


def test_high_recall_with_few_candidates_on_clustered_vectors_regardless_of_sharding(
    spark,
):
    vectors = dict(enumerate(generate_clustered_vectors(3000).tolist()))
    embeddings = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    queries = embeddings.filter("vec_id % 99 = 0")
    n_probes = fit_probes(embeddings, 5)
    rows = nearest_neighbours(queries, embeddings, 5, n_probes).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, 3000, 99), 5) >= 0.95
    assert (
        validate_and_compute_recall(
            nearest_neighbours(
                queries, embeddings, 5, n_probes, block_values=900
            ).collect(),
            vectors,
            [0, 99],
            5,
        )
        >= 0.9
    )
    unit_vectors = l2_normalize(list(vectors.values()))
    family = HashFamily(LshConfig(), 32)
    tables = HashTables(family.keys(unit_vectors))
    assert (
        np.mean(
            [
                len(tables.candidates(buckets))
                for buckets in family.probes(unit_vectors[:50], n_probes)
            ]
        )
        < 450
    )


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(0, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "score", "shard", "rank"
    )
    actual = nearest_neighbours(
        embeddings.filter("vec_id = 0 OR vec_id >= 10"),
        embeddings,
        5,
        fit_probes(embeddings, 5),
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -1.0),
    ]
    empty_df = embeddings.limit(0)
    assert (
        nearest_neighbours(embeddings, empty_df, 5, fit_probes(empty_df, 5)).count()
        == 0
    )


def test_recall_on_sample_data(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_rows(medium_dir, "embeddings")
    }
    rows = jobs.embedding_neighbours(spark, medium_dir).collect()
    query_ids = [n for n in vectors if n % 50 == 0]
    assert (
        len(rows) == 5 * len(query_ids)
        and validate_and_compute_recall(rows, vectors, query_ids, 5) >= 0.9
    )
