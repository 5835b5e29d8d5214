"""Tests for coalesced byte-range reads."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from arearisk.llm.task_files import read_ranges

CONTENT = random.Random(0).randbytes(2 << 20)


class ReadTrackingFile:
    """An in-memory file that records the offset and length of each read."""

    def __init__(self):
        self.reads = []

    def read_at(self, length, offset):
        self.reads.append((offset, length))
        return CONTENT[offset : offset + length]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(0, 60))), st.integers(1, 200)
)
def test_returns_overlapping_and_duplicate_ranges_using_bounded_reads(
    ranges, max_bytes
):
    file, ranges = ReadTrackingFile(), sorted(ranges)
    expected = [CONTENT[offset : offset + length] for offset, length in ranges]
    assert list(read_ranges(file, ranges, max_bytes)) == expected
    assert all(read[1] <= max_bytes or read in ranges for read in file.reads)


def test_coalesces_nearby_ranges_and_skips_large_gaps():
    file = ReadTrackingFile()
    nearby_ranges = [(50 + 100 * i, 90) for i in range(1000)]
    assert len(list(read_ranges(file, [*nearby_ranges, (1 << 20, 7)], 4 << 20))) == 1001
    assert file.reads == [(50, 99_990), (1 << 20, 7)]
