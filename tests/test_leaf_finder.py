"""Tests for vectorised leaf lookup in boosted trees, checked against traversing each tree."""

import numpy as np
import pytest

from arearisk.models.boosted_trees import LeafFinder, sum_leaf_values, tree_dtype
from arearisk.models.cuts import MOST_BINS


def reference_leaf_index(tree, row_bins):
    node, num_leaves = 1, len(tree["value"])
    while node < num_leaves:
        node = 2 * node + int(row_bins[tree["feature"][node]] > tree["cut"][node])
    return node - num_leaves


@pytest.mark.parametrize("depth", [1, 3, 6, 7, 10])
def test_leaves_match_tree_traversal_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    trees = np.zeros(35, tree_dtype(depth, 4))
    for name, values in (
        ("feature", 4),
        ("cut", [*range(12), MOST_BINS]),
        ("value", 1000),
    ):
        trees[name] = rng.choice(values, trees[name].shape)
    bins = rng.integers(0, 10, (60, 4), np.int16)
    expected = np.array(
        [[reference_leaf_index(tree, row_bins) for tree in trees] for row_bins in bins]
    )
    assert np.array_equal(LeafFinder(trees, 10).leaves(bins), expected)
    assert np.array_equal(
        sum_leaf_values(trees, bins), trees["value"][range(35), expected].sum(axis=1)
    )
    assert not sum_leaf_values(trees[:0], bins).any()
