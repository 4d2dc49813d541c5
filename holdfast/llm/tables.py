"""Read the corpus tables, which are stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "source"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns and validate that the required columns are present."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(table, REQUIRED_COLUMNS[name], f"Table {name}")
    return table


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
