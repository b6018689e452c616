"""Compute one tile of the product of the set-by-shingle matrix with its transpose."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.workers import sizes_to_offsets, segment_indices

LINK_FIELDS = "set_id long, linked_to long, n_links long"

# Use dense multiplication for columns that contribute to more than one in this many tile cells.
_DENSE_THRESHOLD = 512
_PANEL_COLUMNS = 2048
_PRODUCTS_PER_BATCH = 1 << 21


class _Block(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def only(self, column_mask: np.ndarray) -> "_Block":
        """Select and reindex the columns in ``column_mask``, sorting the entries by column."""
        entries = np.flatnonzero(column_mask[self.columns])
        entries = entries[np.argsort(self.columns[entries])]
        return _Block(
            self.n_rows,
            self.rows[entries],
            sizes_to_offsets(column_mask)[self.columns[entries]],
        )

    def panel(self, col_start: int, col_stop: int) -> np.ndarray:
        start, stop = np.searchsorted(self.columns, [col_start, col_stop])
        dense = np.zeros((self.n_rows, col_stop - col_start), np.float32)
        dense[self.rows[start:stop], self.columns[start:stop] - col_start] = 1
        return dense


def _count_overlaps(left: _Block, right: _Block, n_columns: int) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows."""
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    right_nnz = np.bincount(right.columns, minlength=n_columns)
    n_products = np.bincount(left.columns, minlength=n_columns) * right_nnz

    is_dense = n_products * _DENSE_THRESHOLD > counts.size
    lhs = left.only(is_dense)
    rhs = right.only(is_dense)
    n_dense = int(is_dense.sum())
    for col_start, col_stop in pairwise([*range(0, n_dense, _PANEL_COLUMNS), n_dense]):
        counts += (
            lhs.panel(col_start, col_stop) @ rhs.panel(col_start, col_stop).T
        ).astype(np.int64)

    is_sparse = ~is_dense & (n_products > 0)
    if is_sparse.any():
        lhs = left.only(is_sparse)
        rhs = right.only(is_sparse)
        right_nnz = right_nnz[is_sparse]
        col_offsets = sizes_to_offsets(right_nnz)
        batch_size = _PRODUCTS_PER_BATCH // right_nnz.max()
        for start in range(0, len(lhs.rows), batch_size):
            rows = lhs.rows[start : start + batch_size]
            columns = lhs.columns[start : start + batch_size]
            entries, positions = segment_indices(right_nnz[columns])
            cells = (
                rows[entries] * right.n_rows
                + rhs.rows[col_offsets[columns[entries]] + positions]
            )
            counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        src, dst = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link similar sets across two blocks, split by ``on_left``, or within a single block.

    Matching pairs are aggregated within the tile. Each linked set yields one row with the root of
    its tile-local connected component and the total document count of its matches in this tile.
    """
    on_left = tile["on_left"].to_numpy()
    on_right = on_left if tile["left_block"][0] == tile["right_block"][0] else ~on_left
    shingles = tile["shared"].combine_chunks()
    row_indices = pc.list_parent_indices(shingles).to_numpy()
    columns = shingles.flatten().dictionary_encode()

    def build_block(row_mask: np.ndarray) -> _Block:
        entry_mask = row_mask[row_indices]
        return _Block(
            row_mask.sum(),
            sizes_to_offsets(row_mask)[row_indices[entry_mask]],
            columns.indices.to_numpy()[entry_mask],
        )

    overlaps = _count_overlaps(
        build_block(on_left), build_block(on_right), len(columns.dictionary)
    )
    sizes = tile["n_shingles"].to_numpy().astype(np.int64)
    unions = sizes[on_left, None] + sizes[None, on_right] - overlaps
    src, dst = np.nonzero(
        overlaps * threshold.denominator >= unions * threshold.numerator
    )
    src = np.flatnonzero(on_left)[src]
    dst = np.flatnonzero(on_right)[dst]
    if on_right is on_left:
        src, dst = src[src < dst], dst[src < dst]

    ids = tile["set_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, n_copies[dst])
    np.add.at(n_links, dst, n_copies[src])
    links = {
        "set_id": ids,
        "linked_to": ids[_find_component_roots(len(ids), src, dst)],
        "n_links": n_links,
    }
    return pa.table(links).filter(n_links > 0)
