"""Pipeline stages from raw documents to training sequences. Each takes a session, documents and the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from holdfast.llm import mixing, quality
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import pack
from holdfast.llm.secret_scan import redact_secrets
from holdfast.llm.tables import read_trusted_ids
from holdfast.llm.tokens import load_tokenizer, tokenize_documents
from holdfast.runtime import ensure_min_partitions

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive, or dissimilar to the trusted documents."""
    docs = ensure_min_partitions(docs)
    return quality.filter_by_quality(
        docs, quality.fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = redact_secrets(ensure_min_partitions(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample documents, preserving ids, so word counts per source follow the ratio 1:2:3:1:..."""
    sizes = mixing.measure_documents(docs)
    return mixing.apply_mix(docs, mixing.plan_mix(sizes, mixing.cyclic_weights(sizes)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk's token ids and position in the training sequences. Null text is treated as empty."""
    return pack(tokenize_with_checksums(docs), SEQUENCE_LENGTH)


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Run ``tokenize_documents`` with the training settings and add a CRC-32 checksum of each chunk's token ids."""
    chunks = tokenize_documents(
        ensure_min_partitions(docs),
        load_tokenizer(TOKENIZER_FILE),
        END_ID,
        SEQUENCE_LENGTH,
        by_word=True,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
