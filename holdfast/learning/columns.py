"""Columnar model inputs, dictionary-encoded so that trees can evaluate splits without decoding."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Column(NamedTuple):
    """A feature column: either raw per-row values, or sorted distinct values indexed by per-row ``codes``."""

    values: np.ndarray
    codes: np.ndarray | None = None

    @classmethod
    def compact(cls, column: np.ndarray) -> "Column":
        """Dictionary-encode the column, unless its cardinality is too high or it contains NaN."""
        values = np.unique(column)
        if len(values) > 2**16 or np.isnan(values).any():
            return cls(column)
        return cls(
            values,
            np.searchsorted(values, column).astype(
                np.uint8 if len(values) <= 2**8 else np.uint16
            ),
        )

    def expanded(self) -> np.ndarray:
        """Decode the column to one value per row."""
        return self.values if self.codes is None else self.values.take(self.codes)

    def of_rows(self, rows: np.ndarray) -> "Column":
        """Select rows by index."""
        return (
            Column(self.values.take(rows))
            if self.codes is None
            else Column(self.values, self.codes.take(rows))
        )

    def exceeds(self, threshold: float) -> np.ndarray:
        """Return a boolean mask of the rows whose value is greater than the threshold."""
        if self.codes is None:
            return self.values > threshold
        return self.codes >= int(self.values.searchsorted(threshold, "right"))


@dataclass(frozen=True, eq=False)
class Columns:
    """A columnar batch of model inputs. As with a matrix, ``len()`` returns the row count."""

    columns: list[Column]
    n_rows: int

    @classmethod
    def of(cls, inputs: "Inputs") -> "Columns":
        if not isinstance(inputs, np.ndarray):
            return inputs
        return cls(
            [Column(values) for values in np.ascontiguousarray(inputs.T)], len(inputs)
        )

    def __len__(self) -> int:
        return self.n_rows

    def matrix(self) -> np.ndarray:
        """Decode all columns into a dense matrix of shape (rows, columns)."""
        matrix = np.empty((self.n_rows, len(self.columns)), order="F")
        for index, column in enumerate(self.columns):
            matrix[:, index] = column.expanded()
        return matrix


Inputs = np.ndarray | Columns
