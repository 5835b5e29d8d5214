"""Line deduplication avoids redundant comparisons, and its fast paths change no results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from arearisk.llm import block_search
from arearisk.llm.block_search import BlockSearch
from arearisk.llm.edit_distance import edit_distance
from tests.llm import plain
from tests.llm.test_line_dedup import add_typos
from tests.llm.test_line_dedup_disk import generate_line


def count_pair_comparisons():
    """Count the comparisons per pair among synthetic fingerprints in clusters of ten."""
    rng = np.random.default_rng(0)
    comparisons = Counter()
    words = rng.integers(0, 2**63, (100, 8)).repeat(10, 0) ^ 1 << rng.integers(
        0, 63, (1000, 8)
    )
    tile = pa.record_batch(
        {"tile": [7] * 1000, "fingerprint": np.insert(words, 8, 50, 1).tolist()}
    )

    def count_and_reject(left, right):
        comparisons.update(zip(left.tolist(), right.tolist(), strict=True))
        return np.zeros(len(left), bool)

    BlockSearch.among(1000).roots(tile, 80, count_and_reject)
    return comparisons


def test_pair_sharing_many_blocks_is_compared_about_once():
    comparisons = count_pair_comparisons()
    assert len(comparisons) == 4500 and comparisons.total() < 1.1 * len(comparisons)


def test_small_comparison_cache_misses_no_pairs(monkeypatch):
    monkeypatch.setattr(block_search, "_MOST_JUDGED_BITS", 3)
    groups = (range(start, start + 10) for start in range(0, 1000, 10))
    assert set(count_pair_comparisons()) == {
        pair for group in groups for pair in combinations(group, 2)
    }


@pytest.mark.parametrize("few_places", [0, 20, 1000])
@pytest.mark.parametrize("most", [1, 12, 400])
def test_bulk_and_incremental_candidate_generation_agree(monkeypatch, few_places, most):
    monkeypatch.setattr(block_search, "_FEW_PLACES", few_places)
    rng = np.random.default_rng(1)
    positions = np.arange(400)
    limits = positions + rng.geometric(0.2, 400) - 1
    signatures = rng.integers(0, 2**48, 400)
    batches = block_search._filter_position_pairs(positions, limits, signatures, most)
    assert sorted(
        pair for left, right in batches for pair in zip(left, right, strict=True)
    ) == [
        (i, j)
        for i in positions
        for j in positions[i + 1 : limits[i]][:most]
        if np.bitwise_count(signatures[i] ^ signatures[j])
        <= block_search._SCREEN_BITS_APART
    ]


def test_edit_distance_exits_early_only_above_limit():
    """Uses synthetic lines and truncated copies of them with typos."""
    rng = random.Random(2)
    for length in range(20, 300, 7):
        line = generate_line(rng, length, "abcé ")
        variant = add_typos(rng, line, length // 4)[rng.randrange(length // 2) :]
        distance = plain.edit_distance(line, variant)
        for pair in ((line, variant), (variant, line)):
            assert edit_distance(*pair, distance) == distance
            assert distance // 2 < edit_distance(*pair, distance // 2) <= distance
    assert (
        400
        < edit_distance(generate_line(rng, 2000), generate_line(rng, 2000), 400)
        < 500
    )
