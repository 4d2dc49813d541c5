"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. A chunk ends after any word with the minimum hash in a
sliding window of ``max_chunk_words`` words, so boundaries depend only on local content and an insertion affects only
the nearest ones. Individual chunks are short enough to repeat by chance, so each is hashed together with the following
chunks until the run reaches ``min_words`` words. With the defaults, two copies of any passage longer than 50 words
share at least one digest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, dense_rank

from holdfast.llm.joins import join_null_safe
from holdfast.llm.spans import merge_spans, replace_spans
from holdfast.llm.words import GOLDEN_GAMMA, Words, mix64, hash_spans, iter_text_slices

# The gear hash is h = 2 * h + GEAR[byte] in 16 bits, so it depends only on the last 16 bytes.
_GEAR_BITS = 16
GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
GEAR[list(b"\t\n\v\f\r")] = GEAR[ord(" ")]

# Approximate number of digests a task deduplicates locally at a time before the shuffle.
DIGESTS_PER_BATCH = 1_000_000

_ROW_KEY = ("doc_id", "variant")


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. Chunks average about ``max_chunk_words / 2`` words; repeats under ``min_words`` are kept."""

    max_chunk_words: int = 10
    min_words: int = 25

    def borders(self, words: Words) -> np.ndarray:
        """Return chunk boundaries as sorted word indices, including the exclusive end of the last chunk."""
        # Pack the complemented word index into the low bits so hash ties resolve to the rightmost word.
        window_min = (
            gear_hashes(words).astype(np.int64) << 32
            | ~np.arange(len(words.rows)) & 0xFFFFFFFF
        )
        for _ in range(self.max_chunk_words - 1):
            window_min = np.minimum(window_min[:-1], window_min[1:])
        is_boundary = np.zeros(len(words.rows) + 1, bool)
        is_boundary[
            (~window_min[words.window_starts(self.max_chunk_words)] & 0xFFFFFFFF) + 1
        ] = True
        is_boundary[words.first] = True
        return np.flatnonzero(is_boundary)

    def runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end word indices of the shortest chunk run of at least ``min_words`` words from each chunk.

        If a text's last run stops before the end of the text, also include a copy extended to the end.
        """
        boundaries = self.borders(words)
        starts = boundaries[:-1]
        starts = starts[starts + self.min_words <= words.first[words.rows[starts] + 1]]
        ends = boundaries[np.searchsorted(boundaries, starts + self.min_words)]
        ends_early = ends < words.first[words.rows[starts] + 1]
        last_runs = np.flatnonzero(np.diff(words.rows[starts], append=-1) != 0)
        last_runs = last_runs[ends_early[last_runs]]
        return np.append(starts, starts[last_runs]), np.append(
            ends, words.first[words.rows[starts[last_runs]] + 1]
        )


def gear_hashes(words: Words) -> np.ndarray:
    """Return the gear hash at the last byte of each word, resetting to 0 at the start of each text."""
    rolling_hashes = GEAR.take(words.data)
    window_size = 1
    while window_size < _GEAR_BITS:
        rolling_hashes[window_size:] += rolling_hashes[:-window_size] << window_size
        window_size *= 2
    text_starts = words.offsets[words.rows]
    near_start = np.flatnonzero(
        (words.ends - text_starts < _GEAR_BITS) & (text_starts > 0)
    )
    hashes = rolling_hashes[words.ends - 1]
    hashes[near_start] -= rolling_hashes[text_starts[near_start] - 1] << (
        words.ends - text_starts
    )[near_start].astype(np.uint16)
    return hashes


def remove_repeated_passages(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    own_repeats: bool = False,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, the ``removed`` spans and ``removed_chars`` for every input row.

    A passage is kept in the document with the smallest ``doc_id`` (nulls last). With ``own_repeats``, duplicates within
    that document are removed too. Words must match exactly, but the whitespace between them may differ. Only whole
    chunks are removed, so a few words may remain at the edges of a passage. Spans are end-exclusive code point offsets
    into the original text.

    Null text stays null. Rows with the same id and text are treated as one document and get the same result. Extra
    columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
    )
    occurrence_key = (*_ROW_KEY, "span") if own_repeats else _ROW_KEY

    def compute_partition_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = (
            _compute_digests(batch[row:], text_slice, config)
            for batch in batches
            for row, text_slice in iter_text_slices(batch["text"])
        )
        for table in _coalesce_batches(digests, DIGESTS_PER_BATCH):
            yield from _mark_local_duplicates(table, occurrence_key).to_batches(50_000)

    runs = texts.mapInArrow(
        compute_partition_digests, "doc_id long, variant int, span long, digest long"
    )
    # A null digest marks a known duplicate. Partition these by doc_id and span so frequent passages are not hot keys.
    keyed = runs.selectExpr(
        *_ROW_KEY,
        "span",
        "digest IS NULL AS known",
        "nvl(digest, xxhash64(doc_id, span)) AS key",
    )
    window = Window.partitionBy("key").orderBy(*map(asc_nulls_last, occurrence_key))
    duplicates = keyed.withColumn("place", dense_rank().over(window)).filter(
        "known OR place > 1"
    )
    duplicate_spans = duplicates.groupBy(*_ROW_KEY).agg(
        collect_set("span").alias("spans")
    )
    schema = "doc_id long, text string, removed array<struct<start long, end long>>, removed_chars long"
    return join_null_safe(texts, duplicate_spans, _ROW_KEY, "left").mapInArrow(
        _remove_spans, schema
    )


def _compute_digests(
    batch: pa.RecordBatch, texts: pa.Array, config: ChunkingConfig
) -> pa.RecordBatch:
    """Return each run's row key, span and digest. The span packs start and end into the high and low 32 bits."""
    words = Words(texts)
    starts, ends = config.runs(words)
    row_indices = words.rows[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[row_indices + 1]
    )
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_start, start, end = (
        pos - np.searchsorted(continuations, pos)
        for pos in (words.offsets[row_indices], words.starts[starts], end_bytes)
    )
    keyed = (
        batch.select(_ROW_KEY)
        .take(row_indices)
        .append_column("span", pa.array(start - text_start << 32 | end - text_start))
    )
    return keyed.append_column(
        "digest", pa.array(hash_spans(words.hashes(), starts, ends).view(np.int64))
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _mark_local_duplicates(runs: pa.Table, occurrence_key: tuple[str, ...]) -> pa.Table:
    """Null out each digest after its first local occurrence; later ones are duplicates regardless of other tasks."""
    runs = runs.combine_chunks().sort_by(
        [(name, "ascending") for name in ("digest", *_ROW_KEY, "span")]
    )
    changed = {}
    for name in runs.column_names:
        values = (
            runs[name].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        )
        changed[name] = np.diff(values, prepend=~values[:1]) != 0
    occurrence_ids = np.logical_or.reduce(
        [changed[name] for name in ("digest", *occurrence_key)]
    ).cumsum()
    is_duplicate = occurrence_ids > np.maximum.accumulate(
        occurrence_ids * changed["digest"]
    )
    marked = runs.set_column(
        3, "digest", pa.array(runs["digest"].to_numpy(), mask=is_duplicate)
    )
    return marked.filter(np.logical_or.reduce(list(changed.values())))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        for first_row, text_slice in iter_text_slices(batch["text"]):
            rows = batch.slice(first_row, len(text_slice))
            removed = [
                merge_spans(divmod(span, 1 << 32) for span in spans or ())
                for spans in rows["spans"].to_pylist()
            ]
            texts = [
                text and replace_spans(text, spans, "")
                for text, spans in zip(rows["text"].to_pylist(), removed)
            ]
            removed_chars = [
                sum(end - start for start, end in spans) for spans in removed
            ]
            columns = [
                pa.array(texts, pa.string()),
                pa.array(removed, span_type),
                pa.array(removed_chars, pa.int64()),
            ]
            yield pa.record_batch(
                [rows["doc_id"], *columns],
                ["doc_id", "text", "removed", "removed_chars"],
            )
