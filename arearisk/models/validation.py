"""Spatial cross-validation: held-out predictions, fold metrics and model ranking."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from arearisk.models.design import Design
from arearisk.models.risk_model import FittedModel, Learner
from arearisk.operators.folds import (
    assign_blocks,
    assign_folds,
    with_projected_centroid,
)
from arearisk.runtime import run_concurrently
from arearisk.schema import FEATURES, TARGETS

FOLD_SCORE_SCHEMA = """model string, fold int, n_train bigint, n_test bigint,
    rmse double, mae double, r2 double"""
MODEL_RANKING_SCHEMA = """model string, n_rows bigint, folds int,
    mean_rmse double, mean_mae double, mean_r2 double, place int"""


class FoldScore(NamedTuple):
    """Evaluation metrics for one model on one fold."""

    model: str
    fold: int
    n_train: int
    n_test: int
    rmse: float
    mae: float
    r2: float | None


class ModelRanking(NamedTuple):
    """A model's unweighted mean metrics across folds, and its rank by mean RMSE."""

    model: str
    n_rows: int
    folds: int
    mean_rmse: float
    mean_mae: float
    mean_r2: float | None
    place: int = 0


def select_modelling_rows(features: DataFrame, target: str = "crime_rate") -> DataFrame:
    """Filter the feature table to rows with a non-null target."""
    if target not in TARGETS:
        raise ValueError(f"Unsupported target {target!r}: use one of {list(TARGETS)}")
    return features.filter(f"{target} IS NOT NULL")


def build_spatial_design(
    df: DataFrame,
    num_folds: int = 5,
    features: Sequence[str] = FEATURES,
    target: str = "crime_rate",
) -> Design:
    """Assign modelling rows to spatial folds by centroid, and prepare a split for each fold."""
    df, num_folds = assign_folds(
        assign_blocks(with_projected_centroid(df).drop("shape")), num_folds
    )
    return Design.fit(df, range(1, num_folds + 1), features, target)


def fit_all(design: Design, learners: Mapping[str, Learner]) -> dict[str, FittedModel]:
    """Fit all learners concurrently."""
    actions = [partial(learner, design) for learner in learners.values()]
    return dict(
        zip(learners, run_concurrently(design.rows.sparkSession, actions), strict=True)
    )


def predict_held_out(design: Design, models: Mapping[str, FittedModel]) -> DataFrame:
    """Return each row once per ``model``, with its ``actual`` and out-of-fold ``predicted``."""
    held_out_df = design.held_out()
    prediction_dfs = [
        model.predict(held_out_df).withColumn("model", lit(name))
        for name, model in models.items()
    ]
    return reduce(DataFrame.unionByName, prediction_dfs).drop("split", "features")


def compute_fold_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ``n_test``, ``rmse``, ``mae`` and ``r2`` per model and fold.

    R squared is null for a single row. For a constant target it is 1 if all predictions are exact,
    and 0 otherwise.
    """
    r2_sql = """CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(actual) = max(actual) THEN double(max(abs(error)) = 0)
        ELSE 1 - try_divide(avg(error * error), var_pop(actual)) END"""
    return (
        predictions.selectExpr("model", "fold", "actual", "actual - predicted AS error")
        .groupBy("model", "fold")
        .agg(
            expr("count(*) AS n_test"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(abs(error)) AS mae"),
            expr(f"{r2_sql} AS r2"),
        )
    )


def score_folds(design: Design, models: Mapping[str, FittedModel]) -> list[FoldScore]:
    """Collect the held-out metrics for every model and fold."""
    metrics = compute_fold_metrics(predict_held_out(design, models)).collect()
    return sorted(
        FoldScore(name, fold, design.size(fold), *rest) for name, fold, *rest in metrics
    )


def _mean_ignoring_nulls(values: Iterable[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def leaderboard(scores: Sequence[FoldScore]) -> list[ModelRanking]:
    """Rank models by ascending mean RMSE, then by name. An RMSE that overflowed ranks last."""
    rankings = []
    for model in sorted({score.model for score in scores}):
        fold_scores = [score for score in scores if score.model == model]
        means = [
            _mean_ignoring_nulls(getattr(fold, metric) for fold in fold_scores)
            for metric in ("rmse", "mae", "r2")
        ]
        rankings.append(
            ModelRanking(
                model,
                sum(fold.n_test for fold in fold_scores),
                len(fold_scores),
                *means,
            )
        )
    rankings.sort(
        key=lambda entry: math.inf if math.isnan(entry.mean_rmse) else entry.mean_rmse
    )
    return [entry._replace(place=rank) for rank, entry in enumerate(rankings, 1)]
