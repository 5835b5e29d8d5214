"""Model selection by spatial cross-validation: Poisson penalty search and feature ablation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arearisk.models.design import Design
from arearisk.models.regression import fit_linear_subsets, fit_poisson_path
from arearisk.models.validation import leaderboard, score_folds
from arearisk.runtime import create_literal_df


def search_penalty(design: Design, alphas: Sequence[float]) -> DataFrame:
    """Return mean fold metrics per penalty. The lowest RMSE is best; ties favour larger alphas."""
    fits = dict(zip(map(str, alphas), fit_poisson_path(design, alphas), strict=True))
    ranked = {
        float(entry.model): entry for entry in leaderboard(score_folds(design, fits))
    }
    min_rmse = next(iter(ranked.values())).mean_rmse
    best_alpha = max(
        [alpha for alpha, entry in ranked.items() if entry.mean_rmse == min_rmse]
        or ranked
    )
    rows = [
        (alpha, entry.mean_rmse, entry.mean_mae, entry.mean_r2, alpha == best_alpha)
        for alpha, entry in sorted(ranked.items())
    ]
    schema = "alpha double, mean_rmse double, mean_mae double, mean_r2 double, is_best boolean"
    return create_literal_df(design.rows.sparkSession, rows, schema)


def ablate_features(design: Design) -> DataFrame:
    """Return the held-out OLS error without each feature, and its RMSE ratio to the full model."""
    features = design.preparation.features
    subsets = {dropped: set(features) - {dropped} for dropped in ("none", *features)}
    fits = dict(
        zip(subsets, fit_linear_subsets(design, list(subsets.values())), strict=True)
    )
    ranked = {entry.model: entry for entry in leaderboard(score_folds(design, fits))}
    full_rmse = ranked["none"].mean_rmse
    rows = [
        (
            dropped,
            entry.mean_rmse,
            entry.mean_mae,
            entry.mean_rmse / full_rmse if full_rmse else None,
        )
        for dropped, entry in ranked.items()
    ]
    schema = "dropped string, mean_rmse double, mean_mae double, rmse_ratio double"
    return create_literal_df(design.rows.sparkSession, rows, schema)
