"""Reader for training run results in CSV files."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import TABLE_SCHEMAS

# Accepted headers for each column, in priority order. Matching ignores case and surrounding whitespace.
_COLUMN_ALIASES = {
    "run_id": ("run_id",),
    "experiment_id": ("experiment_id",),
    "feature_set": ("feature_set",),
    "model_name": ("model_name", "model"),
    "test_roc_auc": ("test_roc_auc", "roc_auc", "roc_auc_mean"),
}
# Files that cover a single experiment or feature set may omit that column.
_COLUMN_DEFAULTS = {"experiment_id": "0", "feature_set": "'all'"}


def read_run_results(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate the run results at ``path``, keeping the columns needed for model selection.

    All files must have the same column order.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    header_lookup = {header.strip().lower(): header for header in raw_df.columns}
    select_exprs = []
    for name, aliases in _COLUMN_ALIASES.items():
        source_expr = next(
            (
                f"`{header_lookup[alias]}`"
                for alias in aliases
                if alias in header_lookup
            ),
            _COLUMN_DEFAULTS.get(name),
        )
        if source_expr is None:
            display_name = "ROC-AUC" if name == "test_roc_auc" else name
            raise ValueError(
                f"The results at {path} have no {display_name} column; expected one of: {', '.join(aliases)}."
            )
        cast_expr = (
            f"try_cast({source_expr} AS {TABLE_SCHEMAS['benchmark_runs'][name]})"
        )
        select_exprs.append(
            f"{f'nanvl({cast_expr}, NULL)' if name == 'test_roc_auc' else cast_expr} AS {name}"
        )
    return raw_df.selectExpr(*select_exprs).distinct()
