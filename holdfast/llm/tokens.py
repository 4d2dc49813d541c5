"""Tokenize documents into chunks of token ids."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from holdfast.llm.words import (
    counts_to_offsets,
    concat_ranges,
    iter_text_slices,
    utf8_buffers,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A worker clears its cache of encoded words once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 128 << 20
_BYTES_PER_ENTRY = 130

_TEXT_BYTES_PER_BATCH = 4 << 20
_WORDS_PER_CALL = 200
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def load_tokenizer(file_name: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``directory``, which defaults to ``$TOKENIZER_DIR``. Executors do not need the file."""
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each chunk.

    ``end_id`` is appended to each document's token ids, which are then split into chunks of ``max_length``; the last
    chunk may be shorter. ``start`` is the chunk's token offset, and ``ids`` is a binary array of ``ID_TYPE``.

    ``by_word`` requires a tokenizer that discards whitespace and splits both on it and between letters and
    punctuation. It produces the same ids several times faster by encoding each distinct word only once.

    Null text is treated as empty and yields only ``end_id``. Duplicate rows and null document ids are processed like
    any other row, and extra columns are ignored.
    """
    if by_word:
        # Register newline as its own token so it can delimit the words batched into one encode call.
        tokenizer = Tokenizer.from_str(tokenizer.to_str())
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, {"ids": {}, "bytes": 0})
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cache = broadcast_state.value
        for batch in batches:
            for first_row, texts in iter_text_slices(
                batch["text"], _TEXT_BYTES_PER_BATCH
            ):
                ids, offsets = (
                    _encode_by_word(encoder, texts, cache)
                    if by_word
                    else _encode(encoder, texts.to_pylist())
                )
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][first_row:],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and each text's offset into them."""
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), counts_to_offsets(
        list(map(len, ids))
    )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
    words = word_lists.flatten().dictionary_encode()
    encoded_words = _encode_words_cached(
        tokenizer, words.dictionary.to_numpy(zero_copy_only=False).tolist(), cache
    )
    ids, word_offsets = utf8_buffers(
        pa.array(encoded_words, pa.large_binary()).take(words.indices)
    )
    return (
        ids.view(ID_TYPE),
        word_offsets[word_lists.offsets.to_numpy()] // ID_TYPE.itemsize,
    )


def _separate_punctuation(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Insert a space between an ASCII letter and a period or comma, to avoid encoding three variants of each word."""
    data, offsets = utf8_buffers(texts)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[_IS_LETTER[data[positions - 1]]]
    buffers = map(
        pa.py_buffer,
        (
            offsets + np.searchsorted(positions, offsets),
            np.insert(data, positions, ord(" ")),
        ),
    )
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, *buffers])


def _encode_words_cached(
    tokenizer: Tokenizer, words: list[str], cache: dict
) -> list[bytes]:
    """Return the token ids of each word, encoding only the cache misses."""
    if cache["bytes"] > MAX_CACHE_BYTES:
        cache.update(ids={}, bytes=0)
    encoded_words = list(map(cache["ids"].get, words))
    miss_indices = [index for index, ids in enumerate(encoded_words) if ids is None]
    uncached = [words[index] for index in miss_indices]
    batches = [
        "\n".join(uncached[i : i + _WORDS_PER_CALL]) + "\n"
        for i in range(0, len(uncached), _WORDS_PER_CALL)
    ]
    ids, _ = _encode(tokenizer, batches)
    ends = (
        np.flatnonzero(ids == tokenizer.token_to_id("\n")) * ID_TYPE.itemsize
    ).tolist()
    data, start = ids.tobytes(), 0
    for index, end in zip(miss_indices, ends, strict=True):
        encoded_words[index] = cache["ids"][words[index]] = data[start:end]
        start = end + ID_TYPE.itemsize
    cache["bytes"] += (
        _BYTES_PER_ENTRY * len(uncached) + sum(map(len, batches)) + len(data)
    )
    return encoded_words


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_lengths = np.minimum(doc_lengths[rows] - chunk_idx * max_length, max_length)
    byte_offsets = (counts_to_offsets(chunk_lengths) * ID_TYPE.itemsize).astype(
        np.int32
    )
    binary_ids = pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(rows),
        chunk_idx.astype(np.int32),
        chunk_idx * max_length,
        chunk_lengths,
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
