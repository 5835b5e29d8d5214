"""Test the search within a single tile against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from arearisk.llm import block_search
from arearisk.llm.block_search import BlockSearch


@pytest.mark.parametrize("most_partners", [1, 6, 1000])
def test_generates_only_length_compatible_pairs(monkeypatch, most_partners):
    monkeypatch.setattr(block_search, "_MOST_PARTNERS", most_partners)
    keys = np.random.default_rng(0).integers(0, 9, 300)
    rows = np.arange(300)
    window_sizes = np.minimum(1 + rows // 5, 300 - rows)
    batches = block_search._length_compatible_pairs(keys, rows, window_sizes, 300)
    actual = sorted(
        pair for left, right in batches for pair in zip(left, right, strict=True)
    )
    assert actual == [
        (a, b)
        for a in rows
        for b in rows[a + 1 : a + window_sizes[a]]
        if keys[a] == keys[b]
    ]


def test_root_is_first_row_of_component_for_all_lengths():
    """Use synthetic fingerprints: copies of a few base values with some bits flipped."""
    rng = np.random.default_rng(1)
    base_ids = rng.integers(0, 5, 200)
    lengths = rng.choice([20, 50, 400], 200)
    hash_words = rng.integers(0, 2**63, (5, 8))[base_ids] ^ 1 << rng.integers(
        0, 63, (200, 8)
    )
    fingerprints = np.column_stack(
        [hash_words, lengths + rng.integers(0, 4, 200)]
    ).tolist()
    tile = pa.record_batch({"tile": [7] * 200, "fingerprint": fingerprints})
    roots = BlockSearch.among(200).roots(
        tile, 80, lambda left, right: left % 2 == right % 2
    )
    group_keys = [*zip(base_ids, lengths, np.arange(200) % 2, strict=True)]
    assert roots.tolist() == [*map(group_keys.index, group_keys)]
