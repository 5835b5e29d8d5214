"""Test random forest and gradient boosting against exhaustive search, and check job and shuffle costs."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from arearisk.models import boosting, forest, tree_table
from arearisk.models.boosting import Boosting, fit_boosted_trees
from arearisk.models.cuts import mix_hash
from arearisk.models.design import FULL_DATA_SPLIT
from arearisk.models.forest import MAX_SUBTREE_SAMPLES, bootstrap_weights, fit_forest
from arearisk.models.risk_model import RiskModel
from arearisk.models.tree_table import NODE_DTYPE
from arearisk.models.validation import score_folds
from tests.support import (
    as_pandas,
    make_design,
    fail_on_call,
    to_sorted_tuples,
    track_job_metrics,
)

FEATURES = ("same", "few", "some", "many")


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a design with integer features, so each distinct value gets its own bin."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(0, (1, 3, 6, 20), (240, 4)), columns=FEATURES)
    pdf = pdf.assign(
        y=rng.normal(size=240) + pdf.some, fold=pdf.index % 3 + 1, fid=pdf.index
    )
    return make_design(spark, pdf, FEATURES, range(4))


@pytest.fixture(scope="module")
def smooth(spark):
    """Return a design with more distinct feature values than bins and a long-tailed target."""
    pdf = pd.DataFrame(
        np.random.default_rng(2).lognormal(0, 0.5, (3000, 4)), columns=FEATURES
    )
    pdf = pdf.assign(y=pdf.some / pdf.many, fold=pdf.index % 2 + 1, fid=pdf.index)
    return make_design(spark, pdf, FEATURES, range(3))


def fit_and_predict(design, model) -> np.ndarray:
    scored_df = RiskModel("trees", design.preparation, model).score(design.rows)
    return np.array(
        [value for _, value in to_sorted_tuples(scored_df, "fid", "predicted")]
    )


def reference_leaf_values(x, y, weights, depth, penalty=0.0):
    """Return each row's leaf value, using an exhaustive split search at every node."""

    def score_node(mask):
        return (weights[mask] @ y[mask]) ** 2 / (weights[mask].sum() + penalty)

    values = np.full(len(y), weights @ y / (weights.sum() + penalty))
    candidate_splits = [
        column <= value for column in x for value in np.unique(column)[:-1]
    ]
    if depth and candidate_splits:
        left_mask = max(
            candidate_splits, key=lambda split: score_node(split) + score_node(~split)
        )
        if score_node(left_mask) + score_node(~left_mask) > score_node(
            left_mask | ~left_mask
        ):
            for mask in (left_mask, ~left_mask):
                values[mask] = reference_leaf_values(
                    x[:, mask], y[mask], weights[mask], depth - 1, penalty
                )
    return values


@pytest.mark.parametrize(
    ("depth", "branch_samples"), [(0, 50), (3, 1), (64, 50), (64, 1000)]
)
def test_single_tree_matches_exhaustive_search(noisy, depth, branch_samples):
    design = noisy.only(FULL_DATA_SPLIT)
    tree = fit_forest(design, trees=1, depth=depth, branch_samples=branch_samples)
    predictions = as_pandas(tree.predict(design.training()))
    weights = bootstrap_weights(
        predictions.row_hash.to_numpy(), mix_hash(np.zeros(1), 42)[0]
    )
    predictions = predictions[weights > 0]
    weights = weights[weights > 0]
    y = predictions.label.to_numpy()
    expected = reference_leaf_values(
        np.stack(predictions.features).T, y, weights, depth
    )
    assert predictions.predicted.tolist() == pytest.approx(expected)
    explained_sum_of_squares = (
        weights @ (expected - np.average(y, weights=weights)) ** 2
    )
    assert sum(tree.gains) == pytest.approx(explained_sum_of_squares)


def test_forest_is_independent_of_partitioning(smooth, monkeypatch):
    baseline = fit_forest(smooth, trees=6)
    expected = fit_and_predict(smooth, baseline)
    monkeypatch.setattr(forest, "_BLOCK_TREES", 4)
    monkeypatch.setattr(forest, "_SAMPLES_PER_TASK", (1, 5000))
    monkeypatch.setattr(tree_table, "_ROWS_PER_REGION", (1, 300))
    repartitioned = fit_forest(
        replace(smooth, rows=smooth.rows.repartition(5)), 6, branch_samples=400
    )
    assert repartitioned.branches.count() > 10 * baseline.branches.count()
    assert fit_and_predict(smooth, repartitioned).tolist() == expected.tolist()
    assert repartitioned.gains == pytest.approx(baseline.gains)
    max_subtree_bytes = repartitioned.branches.selectExpr("max(length(nodes))").first()[
        0
    ]
    assert max_subtree_bytes < 2 * 400 * NODE_DTYPE.itemsize


def test_rows_with_identical_features_form_leaf_without_being_collected(spark):
    pdf = pd.DataFrame({"a": [0.0] * 900 + [*range(1, 101)], "fid": range(1000)})
    design = make_design(spark, pdf.assign(y=pdf.a + pdf.fid % 2), ["a"])
    model = fit_forest(design, trees=3, branch_samples=500)
    assert fit_and_predict(design, model)[:900] == pytest.approx(0.5, abs=0.05)
    assert (
        to_sorted_tuples(model.branches.where("low[0] = 0").dropna(), "length(nodes)")
        == [(11,)] * 3
    )


def test_each_tree_uses_distinct_bootstrap_sample(smooth):
    root_only_forest = fit_forest(smooth.only(FULL_DATA_SPLIT), depth=0)
    leaves = np.frombuffer(
        b"".join(as_pandas(root_only_forest.branches).nodes), NODE_DTYPE
    )
    means = leaves["link"] * root_only_forest.coding.splits[FULL_DATA_SPLIT].step
    assert len(set(means)) == 300
    assert means.std() == pytest.approx(as_pandas(smooth.rows).y.sem(), rel=0.15)


def test_training_shuffles_once_and_scoring_does_not_replicate_rows_per_tree(
    spark, smooth
):
    design = smooth.only(FULL_DATA_SPLIT)
    num_trees = 40
    with track_job_metrics(spark) as shallow_metrics:
        fit_forest(design, num_trees, depth=2)
    with track_job_metrics(spark) as deep_metrics:
        model = fit_forest(design, num_trees)
    assert deep_metrics.jobs == shallow_metrics.jobs
    assert deep_metrics.shuffled_bytes < 25 * num_trees * design.size(FULL_DATA_SPLIT)
    with track_job_metrics(spark) as scoring_metrics:
        fit_and_predict(design, model)
    assert scoring_metrics.shuffled_rows < 4 * design.size(FULL_DATA_SPLIT)


def test_subtrees_are_replicated_only_to_nearby_regions(spark, smooth, monkeypatch):
    design = smooth.only(FULL_DATA_SPLIT)
    model = fit_forest(design, trees=4, branch_samples=100)
    with track_job_metrics(spark) as single_region_metrics:
        fit_and_predict(design, model)
    monkeypatch.setattr(tree_table, "_ROWS_PER_REGION", (1, 100))
    with track_job_metrics(spark) as thirty_region_metrics:
        fit_and_predict(design, model)
    extra_shuffled_rows = (
        thirty_region_metrics.shuffled_rows - single_region_metrics.shuffled_rows
    )
    assert 0 < extra_shuffled_rows < 7 * model.branches.dropna().count()


def test_sequential_boosting_matches_exhaustive_search(noisy):
    params = {
        "trees": 4,
        "depth": 3,
        "learning_rate": 0.3,
        "row_share": 1,
        "feature_share": 1,
    }
    model = fit_boosted_trees(noisy, stagger=3, **params)
    for _, predictions in as_pandas(model.predict(noisy.training())).groupby("split"):
        x = np.stack(predictions.features).T
        y = predictions.label.to_numpy()
        expected = np.full(len(y), y.mean())
        for _ in range(4):
            expected += 0.3 * reference_leaf_values(
                x, y - expected, np.ones(len(y)), 3, penalty=1
            )
        assert predictions.predicted.tolist() == pytest.approx(expected)


def test_pipelined_boosting_computes_leaf_values_from_exact_residuals(noisy):
    design = noisy.only(FULL_DATA_SPLIT)
    model = fit_boosted_trees(design, trees=6, depth=3, learning_rate=0.3, row_share=1)
    previous_predictions = fit_and_predict(
        design, replace(model, trees=model.trees[:, :-1])
    )
    residuals = pd.Series(
        as_pandas(design.rows).sort_values("fid").y.to_numpy() - previous_predictions
    )
    leaves = residuals.groupby(
        (fit_and_predict(design, model) - previous_predictions).round(9)
    ).agg(["sum", "size"])
    assert 4 < len(leaves) <= 8
    expected = 0.3 * leaves["sum"] / (leaves["size"] + 1)
    assert leaves.index.tolist() == pytest.approx(expected.tolist(), abs=1e-8)


def test_pipelined_boosting_reduces_passes_with_little_accuracy_loss(smooth):
    assert (Boosting().passes, Boosting(stagger=6).passes) == (405, 2400)
    learner = partial(fit_boosted_trees, smooth, trees=25, depth=4, learning_rate=0.1)
    scores = score_folds(
        smooth, {"overlapping": learner(), "serial": learner(stagger=4)}
    )
    mean_rmse = pd.DataFrame(scores).groupby("model").rmse.mean()
    assert mean_rmse.overlapping < 1.15 * mean_rmse.serial


def test_folds_train_independently_without_extra_jobs(spark, noisy):
    learner = partial(fit_boosted_trees, trees=8, depth=3)
    with track_job_metrics(spark) as single_split_metrics:
        single_split_model = learner(noisy.only(2))
    with track_job_metrics(spark) as four_split_metrics:
        four_split_model = learner(noisy)
    assert four_split_metrics.jobs == single_split_metrics.jobs
    assert np.array_equal(four_split_model.trees[2], single_split_model.trees[0])


def test_boosting_is_independent_of_partitioning(smooth, monkeypatch):
    expected = fit_boosted_trees(smooth, trees=6)
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", (1, 1000))
    monkeypatch.setattr(boosting, "_COLLECTED_BYTES", 0)
    monkeypatch.setattr(boosting, "_BLOCK_PASSES", 4)
    assert np.array_equal(fit_boosted_trees(smooth, trees=6).trees, expected.trees)


def test_interrupted_forest_resumes_from_completed_blocks(noisy, tmp_path, monkeypatch):
    expected = fit_and_predict(noisy, fit_forest(noisy, trees=6))
    design = replace(noisy, progress=str(tmp_path))
    flaky_grow = fail_on_call(3, forest._grow_block)
    monkeypatch.setattr(forest, "_BLOCK_TREES", 2)
    monkeypatch.setattr(forest, "_grow_block", flaky_grow)
    with pytest.raises(InterruptedError):
        fit_forest(design, trees=6)
    assert (
        fit_and_predict(noisy, fit_forest(design, trees=6)).tolist()
        == expected.tolist()
    )
    assert flaky_grow.calls == 4
    fit_forest(design, trees=2, seed=7)
    assert flaky_grow.calls == 5


def test_interrupted_boosting_resumes_from_completed_blocks(
    spark, noisy, tmp_path, monkeypatch
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_step_dirs = set(shared_dir.glob("step-*"))
    learner = partial(fit_boosted_trees, trees=10, depth=3)
    expected = learner(noisy)
    design = replace(noisy, progress=str(tmp_path))
    flaky_grow = fail_on_call(10, boosting._BoostingState.grow)
    monkeypatch.setattr(boosting, "_BLOCK_PASSES", 4)
    monkeypatch.setattr(boosting._BoostingState, "grow", flaky_grow)
    with pytest.raises(InterruptedError):
        learner(design)
    assert np.array_equal(learner(design).trees, expected.trees)
    assert flaky_grow.calls == 10 + 4
    assert set(shared_dir.glob("step-*")) == existing_step_dirs


@pytest.mark.parametrize("learner", [fit_forest, partial(fit_boosted_trees, depth=2)])
@pytest.mark.parametrize("targets", [[0.0, 0.0, 0.0], [-2.5]])
def test_constant_target_is_predicted_with_zero_feature_importances(
    spark, learner, targets
):
    pdf = pd.DataFrame({"y": targets}).assign(a=lambda df: df.index, none=np.nan, fid=1)
    design = make_design(spark, pdf, ["a", "none"])
    model = learner(design, trees=12)
    assert fit_and_predict(design, model).tolist() == targets
    assert model.importances() == [0, 0]
    assert model.predict(design.training().limit(0)).collect() == []


@pytest.mark.parametrize(
    "learner",
    [
        partial(fit_forest, branch_samples=MAX_SUBTREE_SAMPLES + 1),
        partial(fit_forest, bins=1),
        partial(fit_boosted_trees, stagger=7),
        partial(fit_boosted_trees, trees=0),
    ],
)
def test_rejects_invalid_hyperparameters(noisy, learner):
    with pytest.raises(ValueError, match="tree|Trees"):
        learner(noisy)
