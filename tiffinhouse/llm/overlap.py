"""Compute one tile of the product of a sparse incidence matrix and its transpose."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tiffinhouse.llm.batches import lengths_to_offsets, concat_ranges

_DENSE_SPEEDUP = 256
_PANEL_CELLS = 1 << 21
_PAIRS_AT_ONCE = 1 << 20


class _Entries(NamedTuple):
    """A binary matrix with `height` rows in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def only(self, column_mask: np.ndarray) -> "_Entries":
        """Select the columns where `column_mask` is true and reindex them from zero."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        return _Entries(
            self.rows[entry_mask], new_indices[self.columns[entry_mask]], self.height
        )

    def panel(self, first: int, end: int) -> np.ndarray:
        entry_slice = slice(*np.searchsorted(self.columns, [first, end]))
        dense = np.zeros((self.height, end - first), np.float32)
        dense[self.rows[entry_slice], self.columns[entry_slice] - first] = 1
        return dense


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each set in `left` with each set in `right`.

    Rare columns use a sparse product that increments the count of every pair sharing the column.
    Frequent columns, such as the common text of near duplicates, are multiplied as dense panels.
    """
    elements = np.concatenate([sets.flatten().to_numpy() for sets in (left, right)])
    distinct, columns = np.unique(elements, return_inverse=True)
    matrices = []
    for sets, column_indices in zip(
        (left, right), np.split(columns, [len(left.flatten())])
    ):
        rows = np.repeat(np.arange(len(sets)), sets.value_lengths())
        order = np.argsort(column_indices)
        matrices.append(_Entries(rows[order], column_indices[order], len(sets)))

    pair_counts = np.multiply(
        *(np.bincount(matrix.columns, minlength=len(distinct)) for matrix in matrices)
    )
    is_dense = pair_counts * _DENSE_SPEEDUP > len(left) * len(right)
    counts = np.zeros((len(left), len(right)), np.int64)
    for multiply, column_mask in (
        (_dense_product, is_dense),
        (_sparse_product, ~is_dense & (pair_counts > 0)),
    ):
        if column_mask.any():
            counts += multiply(*(matrix.only(column_mask) for matrix in matrices))
    return counts


def _dense_product(left: _Entries, right: _Entries) -> np.ndarray:
    width = left.columns[-1] + 1
    step = max(1, _PANEL_CELLS // max(left.height, right.height))
    panels = ((start, min(start + step, width)) for start in range(0, width, step))
    return sum(
        (left.panel(*panel) @ right.panel(*panel).T).astype(np.int64)
        for panel in panels
    )


def _sparse_product(left: _Entries, right: _Entries) -> np.ndarray:
    column_counts = np.bincount(right.columns)
    offsets = lengths_to_offsets(column_counts)
    n_cells = left.height * right.height
    counts = np.zeros(n_cells, np.int64)
    step = max(1, _PAIRS_AT_ONCE // column_counts.max())
    for start in range(0, len(left.rows), step):
        left_rows = left.rows[start : start + step]
        columns = left.columns[start : start + step]
        right_rows = right.rows[concat_ranges(offsets[columns], column_counts[columns])]
        flat_indices = (
            np.repeat(left_rows, column_counts[columns]) * right.height + right_rows
        )
        counts += np.bincount(flat_indices, minlength=n_cells)
    return counts.reshape(left.height, right.height)
