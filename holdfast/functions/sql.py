"""Helpers for building Spark SQL expression strings.

Wide projections are built as strings because Spark parses a string in one call, whereas every ``Column`` operator is a
call from Python into the JVM.
"""

import re
from collections.abc import Iterable

_NEEDS_NO_ESCAPE = re.compile(r"[\w .,:()/-]*", re.ASCII)


def literal(value: str | float | list | None) -> str:
    """Render a number, list or string as a SQL literal, safely encoding quotes and control characters."""
    if value is None:
        return "NULL"
    if isinstance(value, list):
        return array_of(map(literal, value))
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _NEEDS_NO_ESCAPE.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def array_of(expressions: Iterable[str], element_type: str | None = None) -> str:
    """Build an array from SQL expressions. Pass ``element_type`` so an empty array is typed correctly."""
    array = f"array({', '.join(expressions)})"
    return f"CAST({array} AS ARRAY<{element_type}>)" if element_type else array


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_sort_key(value: str, decimals: int) -> str:
    """Build a sort key rounded to ``decimals`` places, so floating-point error does not affect ranking."""
    return f"rint(({value}) * 1e{decimals})"


def flush_to_zero(value: str, tolerance: float = 1e-12) -> str:
    """Replace values smaller in magnitude than ``tolerance`` with 0 to remove floating-point noise."""
    return f"IF(abs({value}) < {literal(tolerance)}, 0D, {value})"
