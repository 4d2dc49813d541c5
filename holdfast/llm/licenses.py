"""Licence detection with an exact set-containment join (after Xiao et al., 2008), using only DataFrame functions."""

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from holdfast.llm.joins import join_null_safe
from holdfast.llm.license_notices import NOTICES, PHRASES, Notice
from holdfast.runtime import materialize

# Words are separated by ASCII control characters, spaces and punctuation. They are listed individually because the JVM
# matches single characters with a lookup table, but tests ranges sequentially.
_WORD_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_ROW_KEY = ("doc_id", "text_hash")


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_words: int = 48,
) -> DataFrame:
    """Return one row per input row with the licences named or quoted in its text.

    ``places`` lists the zero-based ``word`` offset and ``label`` of each occurrence of ``phrases``. ``matches`` lists
    the ``word``, ``label`` and ``containment`` of each block that contains at least ``threshold`` of the distinct
    words in one of the ``notices``. Blocks have ``block_words`` words and overlap by half, so line breaks do not
    matter and a notice of up to half that length always fits within one block. The result also includes ``doc_id``
    and ``n_words``.

    Null text is treated as empty. Duplicate rows and null ids are handled like any other row, and extra columns are
    ignored. The texts are read twice and never shuffled.
    """
    vocabulary = sorted(
        {word for notice in notices for word in _tokenize_string(notice.text)}
    )
    tokenized = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _tokenize_column(col("text")).alias("words"),
    )
    first_pass = materialize(
        tokenized.select(
            *_ROW_KEY,
            size("words").cast("long").alias("n_words"),
            _phrase_positions(phrases).alias("places"),
            array_intersect("words", _string_array_literal(vocabulary)).alias("known"),
        )
    )
    doc_frequency = dict(
        first_pass.select(explode("known").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_rarity = sorted(vocabulary, key=lambda token: doc_frequency.get(token, 0))

    matched_blocks = _match_notices(
        tokenized, notices, tokens_by_rarity, threshold, block_words
    ).filter(
        "size(array_except(required, block)) = 0 AND NOT arrays_overlap(excluded, block)"
    )
    match = struct("word", "label", "containment")
    matches = matched_blocks.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set(match)).alias("matches")
    )
    scanned = join_null_safe(first_pass, matches, _ROW_KEY, "left")
    return scanned.select(
        "doc_id", "n_words", "places", coalesce("matches", array()).alias("matches")
    )


def _match_notices(
    tokenized: DataFrame,
    notices: Sequence[Notice],
    tokens_by_rarity: list[str],
    threshold: float,
    block_words: int,
) -> DataFrame:
    """Return one row for each (block, notice) pair that meets the containment threshold."""
    index, prefix_tokens, min_overlap = _build_prefix_index(
        tokenized.sparkSession, notices, tokens_by_rarity, threshold
    )
    stride = max(block_words // 2, 1)
    starts = sequence(lit(0), greatest(size("words") - stride - 1, lit(0)), lit(stride))

    def build_block(start: Column) -> Column:
        return struct(
            start.cast("long").alias("word"),
            F.slice("words", start + 1, block_words).alias("block"),
        )

    # Prefix filter: a text or block with none of a notice's rarest tokens cannot reach the threshold.
    blocks = (
        tokenized.filter(arrays_overlap("words", prefix_tokens))
        .select(*_ROW_KEY, inline(transform(starts, build_block)))
        .filter(arrays_overlap("block", prefix_tokens))
        .withColumn(
            "tokens", array_intersect(_string_array_literal(tokens_by_rarity), "block")
        )
    )
    block_prefix = F.slice(
        "tokens", 1, greatest(size("tokens") - min_overlap + 1, lit(0))
    )
    length_filter = expr("size(tokens) >= needed")
    positional_filter = expr(
        "least(size(tokens) - position, size(notice_tokens) - notice_position) >= needed"
    )
    return (
        blocks.select("*", posexplode(block_prefix).alias("position", "token"))
        .join(broadcast(index), "token")
        .filter(length_filter & positional_filter)
        .withColumn("common", array_intersect("notice_tokens", "tokens"))
        .filter("get(common, 0) = token AND size(common) >= needed")
        .withColumn("containment", size("common") / size("notice_tokens"))
    )


def _build_prefix_index(
    spark: SparkSession,
    notices: Sequence[Notice],
    tokens_by_rarity: list[str],
    threshold: float,
) -> tuple[DataFrame, Column, int]:
    """Return the index (one row per notice and prefix token), all prefix tokens, and the minimum required overlap."""
    if (
        not 0 < threshold <= 1
        or not notices
        or not all(_tokenize_string(notice.text) for notice in notices)
    ):
        raise ValueError(
            "A licence scan needs a threshold above 0 and up to 1, and notices that have words."
        )
    entries = []
    prefix_tokens = set()
    required_overlaps = []
    for notice in notices:
        tokens = sorted(set(_tokenize_string(notice.text)), key=tokens_by_rarity.index)
        required_overlaps.append(math.ceil(round(threshold * len(tokens), 9)))
        prefix_tokens.update(tokens[: len(tokens) - required_overlaps[-1] + 1])
        word_lists = map(
            _string_array_literal,
            (
                tokens,
                _tokenize_string(notice.required),
                _tokenize_string(notice.excluded),
            ),
        )
        entries.append(
            struct(lit(notice.label), lit(required_overlaps[-1]), *word_lists)
        )
    column_names = "label", "needed", "notice_tokens", "required", "excluded"
    notices_df = spark.range(1, numPartitions=1).select(
        inline(array(*entries)).alias(*column_names)
    )
    prefix = expr("slice(notice_tokens, 1, size(notice_tokens) - needed + 1)")
    index = notices_df.select("*", posexplode(prefix).alias("notice_position", "token"))
    return index, _string_array_literal(sorted(prefix_tokens)), min(required_overlaps)


def _phrase_positions(phrases: Mapping[str, str]) -> Column:
    empty_positions = array().cast("array<struct<word: long, label: string>>")

    def find_positions(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            sequence(lit(0), size("words") - 1),
            lambda pos: (get("words", pos) == phrase[0])
            & (F.slice("words", pos + 1, len(phrase)) == _string_array_literal(phrase)),
        )
        positions = transform(
            starts,
            lambda pos: struct(
                pos.cast("long").alias("word"), lit(label).alias("label")
            ),
        )
        return when(array_contains("words", phrase[-1]), positions).otherwise(
            empty_positions
        )

    return sort_array(
        concat(
            empty_positions,
            *(
                find_positions(_tokenize_string(phrase), label)
                for phrase, label in phrases.items()
            ),
        )
    )


def _tokenize_column(text: Column) -> Column:
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, _WORD_SEPARATOR), "")


def _tokenize_string(text: str) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.split(_WORD_SEPARATOR, text)
        if word
    ]


def _string_array_literal(values: Sequence[str]) -> Column:
    return array_remove(split(lit(" ".join(values)), " "), "")
