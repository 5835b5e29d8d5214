"""Test prediction with a single stored subtree."""

import tracemalloc

import numpy as np

from arearisk.models.cuts import MOST_BINS
from arearisk.models.tree_table import (
    NODE_DTYPE,
    find_rows_in_bounds,
    predict_leaf_values,
)


def test_predicts_in_bounds_rows_by_index_at_any_leaf_depth():
    unbalanced_tree = [
        node for i in range(9) for node in ((1, i, 2 * i + 1), (-1, 0, -i << 40))
    ]
    nodes = np.array([*unbalanced_tree, (-1, 0, -9 << 40)], NODE_DTYPE)
    bins = np.asfortranarray(
        [(bin_0, bin_1) for bin_0 in range(3) for bin_1 in range(10)], np.int16
    )
    row_indices = find_rows_in_bounds({"low": [1, 0], "high": [1, MOST_BINS]}, bins)
    assert row_indices.tolist() == [*range(10, 20)]
    assert predict_leaf_values(nodes, bins, row_indices).tolist() == [
        -i << 40 for i in range(10)
    ]
    assert predict_leaf_values(nodes, bins, row_indices[:0]).tolist() == []


def test_large_input_is_batched_to_limit_peak_memory():
    nodes = np.array([(0, 0, 1), (-1, 0, 5), (-1, 0, 7)], NODE_DTYPE)
    row_indices = np.arange(500_000)
    bins = (row_indices[:, None] % 2).astype(np.int16)
    tracemalloc.start()
    try:
        leaf_values = predict_leaf_values(nodes, bins, row_indices)
        assert tracemalloc.get_traced_memory()[1] < 24 * len(row_indices)
    finally:
        tracemalloc.stop()
    assert np.array_equal(leaf_values, 5 + 2 * (row_indices % 2))
