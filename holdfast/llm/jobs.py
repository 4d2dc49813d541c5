"""Corpus jobs that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from holdfast.llm import mixing, quality, site_templates, vector_search
from holdfast.llm.chat import format_conversations
from holdfast.llm.chunk_dedup import remove_repeated_passages
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.near_duplicates import NearDuplicateConfig, near_duplicate_classes
from holdfast.llm.packing import assemble_sequences, pack
from holdfast.llm.secret_scan import BASE_RULES, find_secrets
from holdfast.llm.stages import SEQUENCE_LENGTH, tokenize_with_checksums
from holdfast.llm.tables import read_corpus_table, read_trusted_ids
from holdfast.runtime import ensure_min_partitions


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    extracted = site_templates.extract_main_text(
        pages, site_templates.find_templates(pages)
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and return each piece's training sequence, offset and token id checksum."""
    return pack(
        tokenize_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_LENGTH,
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning each training sequence with its token ids and document boundaries."""
    return assemble_sequences(
        pack(
            tokenize_with_checksums(read_corpus_table(spark, data_dir, "documents")),
            SEQUENCE_LENGTH,
        )
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for supervised training as text segments with loss flags."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already occur earlier in the corpus."""
    return remove_repeated_passages(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return vector_search.nearest_neighbours(
        queries, vectors, k, vector_search.fit_probes(vectors, k)
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document the id of its near-duplicate class."""
    return near_duplicate_classes(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents")),
        NearDuplicateConfig(threshold),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document.

    The base columns cover the phrases that name a licence. ``labels`` also includes matched notices, and ``score``
    is the highest containment of any matched notice, or 0 if there is none.
    """

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels("places.label").alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts and a digest for the base rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality against the trusted documents."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    return quality.score_quality(
        docs, quality.fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3, 1, ... and report the number of words sampled per document."""
    sizes = mixing.measure_documents(read_corpus_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.cyclic_weights(sizes))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
