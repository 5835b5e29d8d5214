"""Tests for per-task memory usage in random forest training."""

import numpy as np
import pandas as pd

from arearisk.models import forest
from arearisk.models.cuts import pairs_of
from tests.support import make_design


def test_tasks_receive_samples_in_size_limited_batches(spark, monkeypatch):
    total_bytes, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def pairs_of_spy(batches):
        for batch in batches:
            total_bytes.add(batch.nbytes)
            oversized_batches.add(int(batch.nbytes > 3 << 20))
            yield from pairs_of([batch])

    pdf = pd.DataFrame({"a": np.arange(20_000) % 50, "fid": range(20_000)})
    monkeypatch.setattr(forest, "pairs_of", pairs_of_spy)
    monkeypatch.setattr(forest, "_SAMPLES_PER_TASK", (10**9, 10**9))
    forest.fit_forest(make_design(spark, pdf.assign(y=pdf.a), ["a"]), trees=80, depth=1)
    assert total_bytes.value > 10 << 20
    assert oversized_batches.value == 0
