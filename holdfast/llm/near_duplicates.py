"""Near-duplicate detection using banded BagMinHash signatures and exact multiset overlap.

Candidate pairs are never materialized. Exact duplicates are collapsed first. Texts connected by shared buckets form a
component (``family``), which is split into blocks of bounded size. A task verifies the texts in one or two blocks (a
``tile``) and returns only the links needed to connect them. A family that forms a single class takes linear work at
any size. Only the unmatched texts outside their family's largest class (``stray``) are compared with every text that
shares a bucket with them, in additional tiles.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from holdfast.llm.bag_minhash import shingle_bags, compute_signatures
from holdfast.llm.components import connected_components
from holdfast.llm.joins import salted_join
from holdfast.llm.words import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    iter_text_slices,
    segment_sums,
    make_text_udf,
)
from holdfast.operators.reshape import to_aliased_columns
from holdfast.runtime import materialize, run_concurrently

# Approximate maximum length of each array of block ids collected for a bucket.
_BLOCKS_PER_SHELF = 1024


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity, banding and block size parameters for near-duplicate detection.

    The default bands have a false negative rate of 1 in 5,000 at the threshold and 1 in a million at a similarity of
    0.85. A block holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    rows_per_band: int = 7
    seed: int = 42
    block_texts: int = 512
    block_shingles: int = 1 << 20


def near_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate class.

    Two texts are linked if the weighted Jaccard similarity of their shingle counts reaches the threshold. A class is
    a connected component of these links. Case and whitespace are ignored, and a text with too few words only matches
    its exact duplicates.

    Null and empty texts form one class. Rows with the same id are treated as one document and share a class. Rows
    with a null id have a null class, and extra columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    sketch_udf = make_text_udf(
        lambda batch: _sketch(batch, config),
        "digest binary, n_shingles long, buckets array<long>",
    )
    sketches = materialize(
        texts_with_id.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    digest_groups = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )

    representatives = sketches.withColumnRenamed("doc_id", "node").join(
        digest_groups, ["node", "digest"], "left_semi"
    )
    near_links = _find_near_duplicate_links(
        _find_candidates(representatives),
        texts_with_id.withColumnRenamed("doc_id", "node"),
        config,
    )
    duplicate_groups = digest_groups.filter("copies > 1")
    exact_duplicates = salted_join(
        sketches.select("doc_id", "digest"),
        duplicate_groups,
        ["digest"],
        "doc_id",
        counted_in="copies",
    )
    classes = connected_components(
        near_links.union(exact_duplicates.select("doc_id", "node"))
    )

    classified = sketches.join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    null_id_rows = texts.filter("doc_id IS NULL").select("doc_id", "doc_id")
    return classified.select(
        "doc_id", coalesce("root", "doc_id").alias("class_id")
    ).union(null_id_rows)


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class, preserving all columns. All rows with a null id are kept.

    Ties between rows with the same id are broken by text, then by the other columns as JSON.
    """
    representative_ids = (
        near_duplicate_classes(docs, config)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        representative_ids, "doc_id", "left_semi"
    )
    other_columns = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", other_columns)
    )
    return (
        rows.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _sketch(texts: pa.Array, config: NearDuplicateConfig) -> dict:
    """Compute the 128-bit digest and size of each text's shingle multiset, and one bucket per signature band."""
    bags = shingle_bags(texts, config.shingle_words)
    signature = compute_signatures(
        bags, config.bands * config.rows_per_band, config.seed
    )
    positional_hashes = mix64(
        mix64(signature) + np.arange(signature.shape[1], dtype=np.uint64)
    )
    buckets = (
        positional_hashes.reshape(len(texts), config.bands, config.rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
    weighted_hashes = mix64(bags.elements + bags.weights.astype(np.uint64))
    digest_halves = [
        segment_sums(hashes, bags.offsets, np.uint64)
        for hashes in (weighted_hashes, mix64(weighted_hashes))
    ]
    return {
        "digest": [digest.tobytes() for digest in np.column_stack(digest_halves)],
        "n_shingles": segment_sums(bags.weights, bags.offsets),
        "buckets": list(buckets),
    }


def _find_candidates(representatives: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets`` with others, with the smallest node of each such bucket as ``pivots``."""
    entries = representatives.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    members = salted_join(
        entries,
        materialize(bucket_stats.filter("size > 1")),
        ["bucket"],
        "node",
        counted_in="size",
    )
    aggregations = (collect_set(name).alias(f"{name}s") for name in ("bucket", "pivot"))
    return materialize(
        members.groupBy("node").agg(
            F.max("n_shingles").alias("n_shingles"), *aggregations
        )
    )


def _find_near_duplicate_links(
    candidates: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return links (``a``, ``b``) that connect all candidate pairs sharing a bucket and meeting the threshold."""
    families, texts = run_concurrently(
        candidates.sparkSession,
        lambda: connected_components(
            candidates.selectExpr("node AS a", "explode(pivots) AS b")
        ),
        lambda: materialize(
            texts.join(candidates.select("node", "buckets"), "node").distinct()
        ),
    )
    with_family = candidates.join(families.withColumnRenamed("root", "family"), "node")
    block_assignments = _assign_blocks(with_family, col("family"), config)

    # Add each text's smallest pivot to its block so that a large class stays connected across blocks.
    tile_assignments = block_assignments.selectExpr(
        "block AS tile", "explode(array(node, array_min(pivots))) AS node"
    )
    links = _verify_candidates(
        tile_assignments.withColumn("label", col("node")), texts, config
    )
    multi_block_nodes = block_assignments.filter("n_blocks > 1").select(
        "node", "family", "n_shingles", "buckets"
    )
    if multi_block_nodes.isEmpty():
        return links
    labelled = multi_block_nodes.join(
        connected_components(links), "node", "left"
    ).withColumn("label", coalesce("root", "node"))
    return links.union(
        _verify_candidates(
            _assign_unmatched_to_tiles(materialize(labelled), config), texts, config
        )
    )


def _assign_blocks(
    nodes: DataFrame, group_key: Column, config: NearDuplicateConfig
) -> DataFrame:
    """Hash-partition each group into the ``n_blocks`` it needs, adding a ``block_no`` and a ``block`` id."""
    grouped = nodes.withColumn("group", group_key)
    block_fraction = greatest(
        col("n_shingles") / config.block_shingles, lit(1 / config.block_texts)
    )
    sizes = grouped.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum(block_fraction)).alias("n_blocks")
    )
    with_sizes = salted_join(
        grouped, materialize(sizes), ["group"], "node", counted_in="size"
    )
    with_block_no = with_sizes.withColumn(
        "block_no", pmod(xxhash64("node"), "n_blocks")
    )
    return materialize(
        with_block_no.withColumn("block", xxhash64("group", "block_no")).drop(
            "group", "size"
        )
    )


def _assign_unmatched_to_tiles(
    labelled: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Assign two-block tiles so that each unmatched text is co-located with every text that shares a bucket with it."""
    class_sizes = labelled.groupBy("family", "label").count()
    largest_class = max_by("label", struct("count", "label")).alias("main")
    family_stats = materialize(
        class_sizes.groupBy("family").agg(
            largest_class, F.sum("count").alias("members")
        )
    )
    with_stats = salted_join(
        labelled, family_stats, ["family"], "node", counted_in="members"
    )
    block_assignments = _assign_blocks(
        with_stats.withColumn("stray", expr("label != main")),
        xxhash64("family", "stray"),
        config,
    )

    shard_expr = f"block_no DIV {_BLOCKS_PER_SHELF} AS shelf"
    bucket_entries = block_assignments.selectExpr(
        "node", "label", "block", "stray", shard_expr, "explode(buckets) AS bucket"
    )
    bucket_shards = bucket_entries.groupBy("bucket", "shelf").agg(
        *to_aliased_columns(
            blocks="collect_set(block)",
            stray_blocks="collect_set(IF(stray, block, NULL))",
            only_label="IF(min(label) = max(label), min(label), NULL)",
        )
    )
    unresolved = salted_join(
        bucket_entries.drop("shelf"), bucket_shards, ["bucket"], "node"
    ).filter("NOT label <=> only_label")
    aggregations = to_aliased_columns(
        others="array_distinct(flatten(collect_list(IF(stray, blocks, stray_blocks))))"
    )
    candidate_blocks = unresolved.groupBy("node", "label", "block", "shelf").agg(
        *aggregations
    )
    block_pairs = candidate_blocks.withColumn("other", explode("others"))
    return block_pairs.selectExpr(
        "xxhash64(least(block, other), greatest(block, other)) AS tile", "node", "label"
    )


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Partition nodes by ``tile`` and link the ``label`` values of similar texts within each tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for _, members in groupby(
            _shingle_batches(batches, config.shingle_words), key=itemgetter(0)
        ):
            _, labels, buckets, shingles = zip(*members)
            links += _spanning_links(
                np.array(labels),
                _ShingleSets(buckets),
                _ShingleSets(shingles),
                config.threshold,
            )
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    members = (
        tile_assignments.distinct()
        .join(texts, "node")
        .select("tile", "label", "buckets", "text")
    )
    n_partitions = int(
        tile_assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = members.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "label"
    )
    return materialize(tiles.mapInArrow(verify_partition, "a long, b long"))


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    for batch in batches:
        for first_row, texts in iter_text_slices(batch["text"]):
            rows = batch.slice(first_row, len(texts))
            columns = (
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("tile", "label", "buckets")
            )
            yield from zip(*columns, shingle_bags(texts, shingle_words).as_sets())


class _ShingleSets:
    """Sets of hashes, dictionary-encoded so that one-to-many overlaps can be computed with a lookup table."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        self.offsets = counts_to_offsets(self.sizes)
        unique_hashes, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.is_marked = np.zeros(len(unique_hashes), bool)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        query_codes = self.codes[self.offsets[index] : self.offsets[index + 1]]
        self.is_marked[query_codes] = True
        is_shared = self.is_marked[
            self.codes[
                concat_ranges(self.offsets[other_indices], self.sizes[other_indices])
            ]
        ]
        self.is_marked[query_codes] = False
        return segment_sums(is_shared, counts_to_offsets(self.sizes[other_indices]))


def _spanning_links(
    labels: np.ndarray, buckets: _ShingleSets, shingles: _ShingleSets, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield links from each text to later similar texts that share a bucket, skipping those already connected."""
    for index in range(len(labels) - 1):
        candidates = index + 1 + np.flatnonzero(labels[index + 1 :] != labels[index])
        if not len(candidates):
            continue
        candidates = candidates[buckets.overlaps(index, candidates) > 0]
        overlaps = shingles.overlaps(index, candidates)
        matches = candidates[
            overlaps / (shingles.sizes[index] + shingles.sizes[candidates] - overlaps)
            >= threshold
        ]
        for label in set(labels[matches].tolist()):
            yield labels[index], label
            labels[labels == label] = labels[index]
