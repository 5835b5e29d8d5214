"""Tests for early stopping, and for learning curves checked against models with fewer trees."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from arearisk.models import boosting
from arearisk.models.binning import Coding
from arearisk.models.boosting import fit_boosted_trees
from arearisk.models.early_stopping import EarlyStopping, find_best_iteration
from arearisk.models.validation import score_folds
from arearisk.runtime import IterationCheckpoint
from tests.support import (
    as_pandas,
    assert_same_rows,
    make_design,
    fail_on_call,
    track_job_metrics,
)

FAST_BOOSTING = partial(fit_boosted_trees, trees=24, depth=4, learning_rate=0.4)


@pytest.fixture(scope="module")
def design(spark):
    """One informative feature, with enough noise for later trees to overfit."""
    pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(300, 4)), columns=[*"abcy"]
    )
    pdf = pdf.assign(y=pdf.y + 2 * pdf.a, fid=pdf.index, fold=pdf.index % 3 + 1)
    return make_design(spark, pdf, [*"abc"], range(4))


@pytest.fixture(scope="module")
def whole(design):
    return FAST_BOOSTING(design)


@pytest.mark.parametrize(
    ("errors", "patience", "trees"),
    [
        ([5], 3, 1),
        ([0, 0, 0], 1, 1),
        ([5, 4, 3], 1, 3),
        ([5, 4, 6, 6, 1], 2, 2),
        ([5, 4, 6, 6, 1], 3, 5),
        ([5, 4.999, 4.998], 2, 1),
        ([5, 4.997, 4.994], 2, 3),
    ],
)
def test_best_iteration_is_last_improvement_above_tolerance_within_patience(
    errors, patience, trees
):
    assert find_best_iteration(errors, patience) == trees


def test_held_out_rows_are_binned_once(spark, design, whole, monkeypatch):
    monkeypatch.setattr(
        Coding, "with_bins", with_bins_spy := fail_on_call(2, Coding.with_bins)
    )
    with IterationCheckpoint(spark) as checkpoint:
        early_stopping = EarlyStopping(design, 30, checkpoint)
        assert not any(
            early_stopping.is_due(whole.rounds(0, num_trees)) for num_trees in (8, 16)
        )
    assert with_bins_spy.calls == 1


def test_learning_curve_matches_fold_metrics_of_truncated_models(spark, design, whole):
    held_out_df = design.held_out().repartition(3).checkpoint()
    with track_job_metrics(spark) as metrics:
        curve = as_pandas(whole.errors_by_round(held_out_df))
    assert len(curve) == 3 * 24
    assert metrics.shuffled_rows <= 3 * len(curve)
    truncated_models = {
        "1": whole.rounds(0, 1),
        "5": FAST_BOOSTING(design, trees=5),
        "24": whole,
    }
    scores = pd.DataFrame(score_folds(design, truncated_models))
    expected = scores.assign(split=scores.fold, trees=scores.model.astype(int))[
        list(curve)
    ]
    assert_same_rows(curve[curve.trees.isin(expected.trees)], expected, 1e-12)
    assert whole.errors_by_round(held_out_df.limit(0)).collect() == []


def test_resumed_fit_stops_at_the_same_iteration(
    spark, design, whole, tmp_path, monkeypatch
):
    errors = (
        as_pandas(whole.errors_by_round(design.held_out())).groupby("trees").rmse.mean()
    )
    best_iteration = find_best_iteration(errors.tolist(), 4)
    assert 1 < best_iteration < 14 and errors[best_iteration] < errors[24]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("step-*"))
    design = replace(design, progress=str(tmp_path))
    grow_spy = fail_on_call(7, boosting._BoostingState.grow)
    monkeypatch.setattr(boosting, "_BLOCK_PASSES", 3)
    monkeypatch.setattr(boosting._BoostingState, "grow", grow_spy)
    with pytest.raises(InterruptedError):
        FAST_BOOSTING(design, patience=4)
    for _ in ("resumed", "finished already"):
        assert np.array_equal(
            FAST_BOOSTING(design, patience=4).trees, whole.trees[:, :best_iteration]
        )
    assert grow_spy.calls <= best_iteration + 4 + 3 + 3
    assert set(checkpoint_dir.glob("step-*")) == existing_checkpoints
