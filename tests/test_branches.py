"""Tests for growing subtrees within a task, checked against splitting one node at a time."""

import tracemalloc

import numpy as np
import pytest

from arearisk.models import branches, forest
from arearisk.models.cuts import (
    find_best_cuts,
    build_histogram,
    extract_nonempty_cells,
    pack_weighted_labels,
)
from arearisk.models.tree_table import NODE_DTYPE

FEATURES = np.arange(1, 7)


def generate_samples(count):
    rng = np.random.default_rng(count)
    samples = np.zeros(count, forest._sample_dtype(7))
    samples["bins"] = rng.integers(0, (1, 2, 3, 3, 5, 40, 1024), (count, 7))
    samples["label"] = 1000 * rng.integers(-2, 3, count) + 500 * samples["bins"][:, 5]
    samples["weight"] = rng.integers(1, 4, count)
    return samples


def build_reference_tree(samples, lots, depth):
    weighted_labels = pack_weighted_labels(samples["label"], samples["weight"])
    histogram = build_histogram(samples["bins"].T[FEATURES], weighted_labels, 1024)
    (cut,) = find_best_cuts(*extract_nonempty_cells(histogram, FEATURES), lots)
    if cut["feature"] < 0 or not depth:
        return np.rint(weighted_labels.sum().real / weighted_labels.sum().imag)
    right_mask = samples["bins"][:, cut["feature"]] > cut["cut"]
    children = zip(
        (~right_mask, right_mask), branches.child_seeds(lots)[:, None], strict=True
    )
    return (
        cut["feature"],
        cut["cut"],
        [
            build_reference_tree(samples[mask], seed, depth - 1)
            for mask, seed in children
        ],
    )


def to_nested_tree(nodes, index=0):
    feature, cut, link = (nodes[name][index] for name in NODE_DTYPE.names)
    return (
        link
        if feature < 0
        else (
            feature,
            cut,
            [to_nested_tree(nodes, link), to_nested_tree(nodes, link + 1)],
        )
    )


@pytest.mark.parametrize(
    ("sorted_samples", "depth"), [(1, 64), (30, 64), (30, 5), (1000, 3)]
)
def test_histogram_and_presorted_methods_find_the_same_cuts(
    monkeypatch, sorted_samples, depth
):
    monkeypatch.setattr(branches, "_SORTED_SAMPLES", sorted_samples)
    roots = forest._roots({0: 1}, range(3), 7, 42)
    sample_sets = [*map(generate_samples, (400, 1, 90))]
    subtrees, _ = branches.grow_subtrees(roots, sample_sets, FEATURES, depth)
    for nodes, samples, seeds in zip(
        subtrees, sample_sets, roots["lot"][:, None], strict=True
    ):
        assert to_nested_tree(nodes) == build_reference_tree(samples, seeds, depth)


def test_largest_subtree_has_bounded_peak_memory():
    roots = forest._roots({0: 1}, range(1), 7, 42)
    samples = generate_samples(forest.MAX_SUBTREE_SAMPLES)
    tracemalloc.start()
    try:
        branches.grow_subtrees(roots, [samples], FEATURES, 9)
        assert tracemalloc.get_traced_memory()[1] < 300 * len(samples)
    finally:
        tracemalloc.stop()


def test_gains_are_computed_only_at_bin_boundaries(monkeypatch):
    candidate_counts = []
    original_gains = branches._gains

    def gains_spy(left, *totals):
        candidate_counts.append(len(left))
        return original_gains(left, *totals)

    monkeypatch.setattr(branches, "_gains", gains_spy)
    roots = forest._roots({0: 1}, range(1), 7, 42)
    samples = generate_samples(3000)
    branches.grow_subtrees(roots, [samples], FEATURES, 1)
    assert sum(candidate_counts) == sum(
        len(set(feature_bins)) - 1 for feature_bins in samples["bins"].T
    )


@pytest.mark.parametrize("bin_bits", [3, 15])
def test_sorts_samples_with_narrow_and_wide_keys(bin_bits):
    sizes = np.array([3000, *[2] * 100])
    bins = np.random.default_rng(0).integers(
        0, 1 << bin_bits, (2, sizes.sum()), np.uint32
    )
    expected = np.arange(len(sizes)).repeat(sizes) << bin_bits | bins
    cells, positions = branches._sort_samples_by_bin(bins, sizes, bin_bits)
    assert np.array_equal(cells, np.sort(expected))
    assert np.array_equal(positions, np.argsort(expected, kind="stable"))
