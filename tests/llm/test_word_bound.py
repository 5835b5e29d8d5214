"""Tests for the bounds that classify line pairs without computing the full edit distance."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from arearisk.llm import edit_distance
from tests.llm import plain


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab ", max_size=80), st.text("ab ", max_size=80))
def test_edit_distance_is_within_bounds(left, right):
    upper_bound = edit_distance._word_upper_bound(left.split(" "), right.split(" "))
    assert (
        edit_distance._distance_lower_bound(left, right)
        <= plain.edit_distance(left, right)
        <= upper_bound
    )


def test_word_insertions_and_deletions_skip_full_edit_distance(monkeypatch):
    """Uses a synthetic line and an edited copy of it."""
    words = [f"word{i}" for i in range(200)]
    edited_words = [
        "new",
        *words[:50],
        *words[53:120],
        "more",
        *words[120:],
        "at",
        "last",
    ]
    monkeypatch.delattr(edit_distance, "edit_distance")
    assert edit_distance.alike(" ".join(words), " ".join(edited_words), 80)
    assert not edit_distance.alike(" ".join(words), " ".join(words)[::-1], 80)


def test_repeated_pair_is_compared_once(monkeypatch):
    calls = []
    monkeypatch.setattr(edit_distance, "alike", lambda *args: bool(calls.append(args)))
    matcher = edit_distance.LineMatcher(["one line of text", "quite another one"], 80)
    assert not any(matcher(np.array([0]), np.array([1]))[0] for _ in range(5))
    assert len(calls) == 1
