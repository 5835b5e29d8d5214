"""Tests for how the random forest distributes work across tasks."""

import pandas as pd

from arearisk.models import tree_table
from arearisk.models.forest import fit_forest
from arearisk.runtime import round_up_to_full_waves
from tests.support import make_design


def test_region_batches_contain_no_null_lists(spark, monkeypatch):
    null_list_count = spark.sparkContext.accumulator(0)
    original_region = tree_table._region

    def region_spy(batches, **kwargs):
        batches = list(batches)
        null_list_count.add(
            sum(
                batch[bound].null_count
                for batch in batches
                for bound in ("low", "high")
            )
        )
        return original_region(batches, **kwargs)

    design = make_design(
        spark, pd.DataFrame(dict.fromkeys(("a", "y", "fid"), range(50))), ["a"]
    )
    monkeypatch.setattr(tree_table, "_region", region_spy)
    assert fit_forest(design, trees=2).predict(design.training()).dropna().count() == 50
    assert null_list_count.value == 0


def test_last_task_wave_uses_every_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [round_up_to_full_waves(spark, n) for n in (1, cores, 2 * cores + 1)] == [
        1,
        cores,
        3 * cores,
    ]
