"""Test helpers for building small input tables and comparing results."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.schema import TABLE_SCHEMAS

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<double>": "DOUBLE[]"}


def day(offset: float) -> datetime:
    return MONDAY + timedelta(days=offset)


def make_customer(customer_id: str | None, **overrides) -> dict:
    """Build a synthetic customer record from default values and the given overrides."""
    defaults = {
        **dict.fromkeys(TABLE_SCHEMAS["subscribers"], "No"),
        "gender": "Female",
        "senior_citizen": 0,
        "tenure": 12,
        "internet_service": "DSL",
        "contract": "Month-to-month",
        "payment_method": "Mailed check",
        "monthly_charges": 50.0,
        "total_charges": "600.00",
    }
    return {**defaults, "customer_id": customer_id, **overrides}


def write_table(data_dir, name: str, rows: list[dict]) -> str:
    """Append rows to an input table as a new Parquet file and return the data directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def copy_tables(source_dir: str, target_dir, **overrides: list[dict]) -> str:
    """Copy the input tables to `target_dir`, replacing the rows of any table named in `overrides`."""
    for name in TABLE_SCHEMAS:
        if name in overrides or (Path(source_dir) / f"{name}.parquet").exists():
            write_table(
                target_dir,
                name,
                overrides[name] if name in overrides else read_rows(source_dir, name),
            )
    return str(target_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its (column, type) pairs and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = conn.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert _values_match(row, expected_row), f"{row} instead of {expected_row}"


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.array(labels, bool)
    scores = np.array(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def macro_f1(labels, scores, threshold: float) -> float:
    labels = np.array(labels, bool)
    predictions = np.array(scores) >= threshold
    classes = ((labels, predictions), (~labels, ~predictions))
    return np.mean(
        [
            2 * (y_true & y_pred).sum() / max(y_true.sum() + y_pred.sum(), 1)
            for y_true, y_pred in classes
        ]
    )


def _values_match(value, wanted) -> bool:
    if isinstance(value, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(value) == len(wanted) and all(map(_values_match, value, wanted))
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return value == wanted


def _sort_key(row: tuple) -> tuple:
    exact = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact, [round(value, 7) for value in row if isinstance(value, float)]
