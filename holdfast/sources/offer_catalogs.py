"""Readers for JSON catalogs of retention offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json

from holdfast.operators.ordered import row_numbers
from holdfast.schema import TABLE_SCHEMAS

# Maps column names to JSON field names where the two differ.
_JSON_FIELD_NAMES = {
    "policy_name": "name",
    "retention_boost": "retention_probability_boost",
}
_OFFER_COLUMN_TYPES = {
    name: dtype
    for name, dtype in TABLE_SCHEMAS["retention_policies"].items()
    if name not in ("policy_id", "list_order")
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_catalog_folder(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read each file in a directory as ``json_text``, with a sequential ``file_id`` ordered by file path."""
    files_df = spark.read.text(catalog_dir, wholetext=True).selectExpr(
        "_metadata.file_path", "value AS json_text"
    )
    return row_numbers(files_df, "file_id", ["file_path"]).select(
        "file_id", "json_text"
    )


def parse_catalogs(files_df: DataFrame) -> DataFrame:
    """Return one row per offer in each valid file, with its position in the file as ``list_order``."""
    offers_df = (
        _parse_json_documents(files_df)
        .filter("is_json")
        .selectExpr("file_id", "posexplode(policies) AS (list_order, policy_id, offer)")
    )
    return offers_df.selectExpr(
        "file_id",
        "policy_id",
        "list_order",
        *(
            f"offer.{_JSON_FIELD_NAMES.get(name, name)} AS {name}"
            for name in _OFFER_COLUMN_TYPES
        ),
        f"{' AND '.join(f'{name} IS NOT NULL' for name in _OFFER_COLUMN_TYPES)} AS is_complete",
    )


def find_invalid_catalogs(files_df: DataFrame) -> DataFrame:
    """Return the files that yield no offers, each with a rejection ``reason``."""
    reason_expr = """CASE WHEN json_text IS NULL THEN 'no_text'
                     WHEN NOT is_json THEN 'invalid_json'
                     WHEN coalesce(size(policies), 0) <= 0 THEN 'no_policies' END"""
    return (
        _parse_json_documents(files_df)
        .selectExpr("file_id", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )


def _parse_json_documents(files_df: DataFrame) -> DataFrame:
    offer_schema = ", ".join(
        f"{_JSON_FIELD_NAMES.get(name, name)}: {dtype}"
        for name, dtype in _OFFER_COLUMN_TYPES.items()
    )
    document = from_json(
        "json_text",
        f"policies map<string, struct<{offer_schema}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    # from_json ignores anything after the first value. Both array checks pass only if the text is a single JSON value.
    is_single_value_expr = """json_array_length(concat('[', json_text, ']')) = 1
        AND json_array_length(concat('[', json_text, ',0]')) = 2"""
    return files_df.select("*", explode(array(document)).alias("document")).selectExpr(
        "file_id",
        "json_text",
        "document.policies",
        f"(document.unreadable IS NULL AND {is_single_value_expr}) IS TRUE AS is_json",
    )
