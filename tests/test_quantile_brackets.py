"""Tests that exact quantiles do not depend on the accuracy of the initial bracketing sketch."""

import pytest

from arearisk.operators import quantiles


@pytest.mark.parametrize("shift", [-700, 700, 10**6])
def test_retries_when_initial_sketch_misses_target_rank(spark, monkeypatch, shift):
    original_sketch = quantiles._first_sketch
    monkeypatch.setattr(
        quantiles, "_first_sketch", lambda value: original_sketch(f"{value} - {shift}")
    )
    values_df = spark.range(4001).selectExpr("0 AS series", "double(id) AS value")
    assert quantiles.exact_quantiles(values_df, [0, 0.5, 1], 100) == {
        0: [0, 2000, 4000]
    }
