"""Tests for when a boosting pass needs a reduce stage."""

from arearisk.models.binning import Coding, SplitEncoding
from arearisk.models.boosting import Boosting, _num_reducers


def test_reducers_are_used_only_for_potentially_large_histograms():
    def make_coding(*bin_counts):
        return Coding(
            {0: SplitEncoding([range(num_bins) for num_bins in bin_counts], 1, 0, 0, 1)}
        )

    assert _num_reducers(Boosting(), make_coding(*[256] * 7), rows=10**6, tasks=12) == 0
    assert (
        _num_reducers(Boosting(), make_coding(*[256] * 7), rows=10**8, tasks=100) == 64
    )
    assert (
        _num_reducers(Boosting(), make_coding(*[256] * 70), rows=10**6, tasks=12) == 12
    )
    assert _num_reducers(Boosting(), make_coding(*[4] * 70), rows=10**6, tasks=12) == 0
