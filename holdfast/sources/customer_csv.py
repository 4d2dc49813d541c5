"""Line-by-line parsing of raw customer CSV exports, so that a malformed line cannot corrupt other records."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.text import plain_decimal, plain_integer
from holdfast.operators.ordered import row_numbers
from holdfast.operators.reshape import to_aliased_columns, with_expensive_column
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.store import exists

LOADED_COLUMNS = {**CUSTOMER_COLUMNS, "total_charges": "double"}

# Lines with a non-numeric value in any of these columns are rejected. An unparseable total_charges becomes null.
_STRICT_NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges")
_TYPE_PARSERS = {"int": plain_integer, "double": plain_decimal, "string": str}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_UNQUOTE_FIELD_EXPR = """IF(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""

# Split lines manually because Spark's CSV reader accepts unclosed quotes and does not report why it rejects a line.
_SPLIT_FIELDS_EXPR = rf"""CASE
    WHEN NOT contains(raw_line, '"') THEN split(raw_line, ',', {len(LOADED_COLUMNS) + 1})
    WHEN raw_line RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LOADED_COLUMNS) - 1}}}\z'
        THEN transform(regexp_extract_all(concat(raw_line, ','), r'({_FIELD_PATTERN}),'), field -> {_UNQUOTE_FIELD_EXPR})
END"""


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the lines of all files in a directory, with a sequential ``line_id`` ordered by file name and position."""
    if not exists(spark, export_dir):
        raise FileNotFoundError(f"There are no customer exports at {export_dir}.")
    lines_df = spark.read.text(export_dir).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS raw_line",
    )
    return row_numbers(lines_df, "line_id", ["file_name", "block", "place"]).select(
        "line_id", "file_name", "raw_line"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank, non-header line into a row with a ``status`` and, if it is ``ok``, typed values.

    The other statuses are ``malformed``, ``no_id``, ``bad_number`` and ``repeat`` (a duplicate of an ID already loaded).
    """
    records_df = lines_df.filter(
        "trim(raw_line) <> '' AND NOT startswith(raw_line, 'customerID,')"
    )
    first_valid_df = (
        _cast_and_validate(records_df)
        .filter("fault IS NULL")
        .groupBy("customer_id")
        .agg(*to_aliased_columns(line_id="min(line_id)"))
    )
    # Join on line_id rather than customer_id to avoid skew from heavily duplicated IDs.
    flagged_df = records_df.join(
        first_valid_df.selectExpr("line_id", "true AS is_first").hint("merge"),
        "line_id",
        "left",
    )
    return _cast_and_validate(flagged_df).selectExpr(
        *lines_df.columns,
        "coalesce(fault, IF(is_first, 'ok', 'repeat')) AS status",
        *(f"IF(is_first, {name}, NULL) AS {name}" for name in LOADED_COLUMNS),
    )


def _cast_and_validate(records_df: DataFrame) -> DataFrame:
    """Add the typed customer columns and a ``fault`` column with the validation error, if any."""
    field_exprs = {
        name: f"nullif(get(fields, {index}), '')"
        for index, name in enumerate(LOADED_COLUMNS)
    }
    invalid_number_expr = " OR ".join(
        f"{field_exprs[name]} IS NOT NULL AND {name} IS NULL"
        for name in _STRICT_NUMERIC_COLUMNS
    )
    return with_expensive_column(records_df, "fields", _SPLIT_FIELDS_EXPR).selectExpr(
        *records_df.columns,
        *(
            f"{_TYPE_PARSERS[dtype](field_exprs[name])} AS {name}"
            for name, dtype in LOADED_COLUMNS.items()
        ),
        f"""CASE WHEN NOT array_size(fields) <=> {len(LOADED_COLUMNS)} THEN 'malformed'
                 WHEN customer_id IS NULL THEN 'no_id'
                 WHEN {invalid_number_expr} THEN 'bad_number' END AS fault""",
    )
