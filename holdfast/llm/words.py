"""Vectorized word tokenization and hashing for Arrow batches of texts."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Texts are processed in slices of about this many bytes, to bound memory use and keep the working set in the CPU cache.
SLICE_BYTES = 1 << 19

# Byte class lookup table: 0 for ASCII whitespace, 1 for word bytes.
SPACE_OR_WORD = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at ``starts[i]`` and contain ``counts[i]`` values, ``step`` apart."""
    offsets = counts_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive (start row, slice) pairs without splitting any text. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets = utf8_buffers(texts)
    padded_offsets = offsets[:-1] + 256 * np.arange(len(texts))
    split_points = np.flatnonzero(np.diff(padded_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield start, texts[start:end]


def utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and each text's start offset followed by the final end offset."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_text_udf(
    compute: Callable[[pa.Array], Mapping], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Build a text-to-struct Arrow UDF from ``compute``, which maps a slice of texts to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [compute(text_slice) for _, text_slice in iter_text_slices(texts)]
        columns = [
            pa.concat_arrays(
                [pa.array(result[field.name], field.type) for result in results]
            )
            for field in arrow_fields
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # The UDF is deterministic, but is marked nondeterministic so Catalyst does not re-evaluate it for every filter on it.
    return arrow_udf(process_batch, schema).asNondeterministic()


class Words:
    """A tokenized slice of texts. Words are runs of bytes of the same nonzero class, indexed across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``rows[i]``. Text ``r`` has ``counts[r]`` words,
    beginning at word index ``first[r]`` and byte offset ``offsets[r]``.
    """

    def __init__(
        self, texts: pa.LargeStringArray, byte_class_table: np.ndarray = SPACE_OR_WORD
    ):
        self.data, self.offsets = utf8_buffers(texts)
        byte_classes = byte_class_table.take(self.data)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_starts = concat_ranges(self.starts, n_chunks, 8)
        bytes_left = (np.repeat(self.ends, n_chunks) - chunk_starts).astype(np.uint64)
        chunks = uint64_view[chunk_starts] << (8 * (8 - np.minimum(bytes_left, 8)))
        return segment_sums(
            mix64(mix64(chunks) + bytes_left), counts_to_offsets(n_chunks), np.uint64
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive, position-independent rolling hash of each span ``hashes[starts[i]:ends[i]]``."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64)))
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
