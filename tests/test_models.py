"""Tests for the learners on small synthetic datasets."""

import math
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from arearisk.models.boosting import fit_boosted_trees
from arearisk.models.design import FULL_DATA_SPLIT, Design, Preparation
from arearisk.models.forest import fit_forest
from arearisk.models.graph_forecast import forecast_incidents, compute_seasonal_factors
from arearisk.models.regression import fit_linear, fit_poisson
from arearisk.models.risk_model import RiskModel
from arearisk.models.validation import (
    FoldScore,
    compute_fold_metrics,
    leaderboard,
    score_folds,
)
from arearisk.runtime import create_literal_df
from arearisk.schema import FEATURES
from tests import plain_models as plain
from tests.support import as_pandas, make_design, to_sorted_tuples

INPUTS = ("a", "b", "noise")


@pytest.fixture(scope="module")
def curved(spark):
    """A design with a smooth nonlinear target, where a third of the rows have identical features."""
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.random((3000, 3)), columns=INPUTS)
    pdf.iloc[:1000] = 0.5
    pdf = pdf.assign(
        y=10 * pdf.a / (0.5 + pdf.b), fold=pdf.index % 2 + 1, fid=pdf.index
    )
    return make_design(spark, pdf, INPUTS, (FULL_DATA_SPLIT, 1, 2))


def test_imputation_and_scaling_statistics(spark):
    pdf = pd.DataFrame(
        {"gappy": [1, 2, 3, 10, np.nan], "same": 0.1, "none": np.nan, "y": 1.0}
    )
    design = make_design(spark, pdf, ["gappy", "same", "none"])
    assert design.preparation.scalings[FULL_DATA_SPLIT] == [
        pytest.approx((5, 1, 2.5, 3.7, np.std([1, 2, 3, 10, 2.5]))),
        (5, 0, 0.1, 0.1, 1.0),
        (5, 5, None, None, None),
    ]


def test_collinear_features_get_minimum_norm_weights(spark):
    pdf = pd.DataFrame(
        {"a": [0.0, 2.0], "twice": [0.0, 4.0], "same": 3.0, "y": [1.0, 5.0]}
    )
    fit = fit_linear(make_design(spark, pdf, ["a", "twice", "same"]))
    assert fit.weights[FULL_DATA_SPLIT] == [
        pytest.approx(3),
        pytest.approx(1),
        pytest.approx(1),
        0,
    ]


def test_held_out_rows_do_not_leak_into_fit(spark):
    pdf = pd.DataFrame(
        {"a": [1, 2, np.nan, 4, 5, 6], "y": [1, 3, 2, 5, 4, 7], "fold": [1, 2] * 3}
    )
    modified_pdf = pdf.assign(
        a=pdf.a.where(pdf.fold == 1, 99), y=pdf.y.where(pdf.fold == 1, -5)
    )
    original, modified = (
        make_design(spark, data, ["a"], (1, 2)) for data in (pdf, modified_pdf)
    )
    assert original.preparation.scalings[2] == modified.preparation.scalings[2]
    assert fit_linear(original).weights[2] == fit_linear(modified).weights[2]


def test_poisson_converges_with_extreme_outlier(spark):
    counts = np.append(np.random.default_rng(0).poisson(30, 999), 30_000).astype(float)
    pdf = pd.DataFrame({"a": counts, "y": counts})
    weights = np.array(
        fit_poisson(make_design(spark, pdf, ["a"])).weights[FULL_DATA_SPLIT]
    )
    x = plain.build_design_matrix(pdf, pdf, ["a"])
    gradient = x.T @ (np.exp(x @ weights) - counts) / len(pdf) + [0, weights[1]]
    assert gradient == pytest.approx([0, 0], abs=1e-4)


@pytest.mark.parametrize("targets", [[-1.0, 5.0], [0.0, 0.0]])
def test_poisson_rejects_negative_or_all_zero_targets(spark, targets):
    with pytest.raises(ValueError, match="Poisson"):
        fit_poisson(
            make_design(spark, pd.DataFrame({"a": [1.0, 2.0], "y": targets}), ["a"])
        )


def test_fold_metrics_edge_cases(spark):
    folds = {
        1: [(1, 1), (2, 2), (3, 5)],
        2: [(4, 4)] * 2,
        3: [(4, 4), (4, 6)],
        4: [(1, 2)],
    }
    rows = [("m", fold, *pair) for fold, pairs in folds.items() for pair in pairs]
    schema = "model string, fold int, actual double, predicted double"
    assert to_sorted_tuples(
        compute_fold_metrics(create_literal_df(spark, rows, schema)).drop("model")
    ) == [
        pytest.approx((1, 3, math.sqrt(4 / 3), 2 / 3, -1)),
        (2, 2, 0, 0, 1),
        (3, 2, math.sqrt(2), 1, 0),
        (4, 1, 1, 1, None),
    ]


def test_leaderboard_ranks_non_finite_errors_last_and_breaks_ties_by_name():
    errors = {"a": math.nan, "b": math.inf, "d": 1.0, "c": 1.0, "e": 0.5}
    ranked = leaderboard(
        [FoldScore(name, 1, 1, 1, rmse, 0, None) for name, rmse in errors.items()]
    )
    assert [(entry.place, entry.model) for entry in ranked] == list(
        enumerate("ecdab", 1)
    )


BOOSTING = partial(fit_boosted_trees, trees=12, depth=3, learning_rate=0.4)
LEARNERS = {
    "poisson": partial(fit_poisson, alpha=0.01),
    "forest": partial(fit_forest, trees=10),
    "boosting": BOOSTING,
}


@pytest.mark.parametrize("name", LEARNERS)
def test_learner_generalises_and_reloads_unchanged(spark, curved, tmp_path, name):
    fit = LEARNERS[name](curved)
    assert min(score.r2 for score in score_folds(curved, {name: fit})) > 0.9
    a, b, noise = fit.importances()
    assert a > b > noise
    model = RiskModel(name, curved.preparation, fit)
    model.save(spark, str(tmp_path))
    original_predictions = to_sorted_tuples(
        model.score(curved.rows), "fid", "predicted"
    )
    assert len({predicted for _, predicted in original_predictions[:1000]}) == 1
    reloaded = RiskModel.load(spark, str(tmp_path))
    assert (
        to_sorted_tuples(reloaded.score(curved.rows), "fid", "predicted")
        == original_predictions
    )


def test_boosting_subsamples_features(spark):
    """Only the first feature is informative, so a stump uses another only if it was not sampled."""
    pdf = pd.DataFrame(np.random.default_rng(2).random((300, 7)), columns=FEATURES)
    design = make_design(spark, pdf.eval("y = crime_count"), FEATURES)
    sampled, unsampled = (
        fit_boosted_trees(design, trees=25, depth=1, **params).importances()[0]
        for params in ({}, {"feature_share": 1})
    )
    assert sampled < unsampled == 1


@pytest.mark.parametrize("learner", [fit_forest, fit_boosted_trees])
def test_trees_are_invariant_to_row_order_and_scaling_roundoff(spark, learner):
    pdf = pd.DataFrame(
        np.random.default_rng(8).integers(0, 40, (300, 3)), columns=INPUTS
    )
    design = make_design(spark, pdf.eval("y = a / (1 + b)"), INPUTS)
    scalings = design.preparation.scalings[FULL_DATA_SPLIT]
    perturbed_scalings = [
        scaling._replace(scale=scaling.scale * (1 + 1e-15)) for scaling in scalings
    ]
    shuffled_df = design.rows.repartition(5, "noise")
    perturbed_design = Design(
        shuffled_df, "y", Preparation(INPUTS, {FULL_DATA_SPLIT: perturbed_scalings})
    )
    original_rows, perturbed_rows = (
        to_sorted_tuples(
            RiskModel(
                "", variant.preparation, learner(variant, trees=8, depth=6)
            ).score(design.rows)
        )
        for variant in (design, perturbed_design)
    )
    assert np.array(original_rows) == pytest.approx(np.array(perturbed_rows), rel=1e-12)


def test_graph_forecast_learns_spatial_spillover(spark):
    """Units are paired, and each pair swaps its incident counts every month."""
    base_counts = np.random.default_rng(6).integers(1, 200, 60)
    monthly_rows = [
        (str(fid), date(2024, month, 1), int(base_counts[fid ^ month % 2]))
        for fid in range(60)
        for month in range(1, 10)
    ]
    monthly_rows.append(("0", date(2999, 1, 1), 1))
    features_df = spark.range(60).selectExpr(
        "id AS fid", "string(id) AS grid_id", *(f"1 AS {name}" for name in FEATURES)
    )
    forecast_df = forecast_incidents(
        features_df,
        create_literal_df(
            spark, monthly_rows, "grid_id string, year_month date, monthly_count long"
        ),
        features_df.selectExpr("fid", "fid ^ 1 AS neighbour_fid"),
        date(2024, 1, 1),
        date(2024, 9, 1),
    )
    held_out, next_month = (
        group for _, group in as_pandas(forecast_df).groupby("year_month")
    )
    assert set(next_month.year_month) == {date(2024, 10, 1)}
    assert np.abs(held_out.predicted - held_out.actual).max() < 5
    assert np.abs(next_month.predicted - base_counts[next_month.fid]).max() < 5


@pytest.mark.parametrize(
    ("totals", "placeholders"),
    [([100] * 18 + [9] * 6, 0), ([100] * 12, 10), ([100] * 24, 1001)],
)
@pytest.mark.parametrize(("year", "named"), [(2024, True), (2026, False)])
def test_forecast_keeps_low_count_months_and_ignores_placeholder_dates(
    spark, totals, placeholders, year, named
):
    months = pd.date_range(end=f"{year}-12-01", periods=len(totals), freq="MS").date
    monthly_rows = [("a", *pair) for pair in zip(months, totals, strict=True)]
    monthly_rows.append(("a", date(1970, 1, 1), placeholders))
    constant_features = [f"1 AS {name}" for name in FEATURES]
    unit_df = spark.range(1).selectExpr(
        "id AS fid", "'a' AS grid_id", *constant_features
    )
    forecast_df = forecast_incidents(
        unit_df,
        create_literal_df(
            spark, monthly_rows, "grid_id string, year_month date, monthly_count long"
        ),
        unit_df.selectExpr("fid", "fid AS neighbour_fid").limit(0),
        *([months[0], months[-1]] if named else []),
    )
    expected_prediction = pytest.approx(totals[-1], rel=0.02)
    assert to_sorted_tuples(forecast_df, "year_month", "actual", "predicted") == [
        (date(year, 12, 1), totals[-1], expected_prediction),
        (date(year + 1, 1, 1), None, expected_prediction),
    ]


def test_empty_month_gives_no_seasonal_adjustment():
    assert compute_seasonal_factors([10, 30, *[20] * 11])[-1] == 3
    assert compute_seasonal_factors([0, 20, *[20] * 11])[-1] == 1
    assert compute_seasonal_factors([20, 0, *[20] * 10, 0]) == [1, 0, *[1] * 12]
