"""Least squares and penalised Poisson regression from sufficient statistics aggregated in Spark.

Both need only the cross products of a few features. One aggregation computes them for all folds,
penalties and feature subsets, whereas MLlib would scan the data for each fit. MLlib also lacks a
minimum-norm solution for collinear features and step-size control for the Poisson fit.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from arearisk.functions.values import sql_doubles, sql_map
from arearisk.models.design import FULL_DATA_SPLIT, Design

MAX_NEWTON_STEPS = 1000

# Newton's method converges quadratically, so a final step this size leaves an error near 1e-10.
_STEP_TOLERANCE = 1e-5

# Directions with variance below this fraction of the largest are treated as exactly collinear.
_RANK_TOLERANCE = 1e-12


def _term_exprs(num_terms: int) -> list[str]:
    """Return SQL expressions for the intercept term and each preprocessed feature."""
    return ["1D", *(f"features[{i}]" for i in range(num_terms - 1))]


def _linear_predictor_sql(num_terms: int) -> str:
    return " + ".join(
        f"weights[{i}] * {term}" for i, term in enumerate(_term_exprs(num_terms))
    )


def _gram_matrix_sql(num_terms: int, weight: str) -> str:
    terms = _term_exprs(num_terms)
    pairs = zip(*np.triu_indices(num_terms), strict=True)
    return f"array({', '.join(f'sum({weight} * {terms[i]} * {terms[j]})' for i, j in pairs)})"


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_min_norm(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution. Terms with a zero diagonal entry get exactly 0."""
    active = np.flatnonzero(matrix.diagonal() > 0)
    solution = np.zeros(len(vector))
    inverse = np.linalg.pinv(
        matrix[np.ix_(active, active)], _RANK_TOLERANCE, hermitian=True
    )
    solution[active] = inverse @ vector[active]
    return solution


@dataclass(frozen=True)
class LinearFit:
    """Intercept and coefficients per split. ``log_link`` exponentiates the linear predictor."""

    weights: Mapping[int, Sequence[float]]
    log_link: bool = False

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Requires ``split`` and preprocessed ``features`` columns."""
        by_split = sql_map(
            {split: sql_doubles(self.weights[split]) for split in self.weights}
        )
        predictor_sql = _linear_predictor_sql(len(next(iter(self.weights.values()))))
        return df.selectExpr("*", f"{by_split}[split] AS weights").selectExpr(
            "* EXCEPT (weights)",
            f"{'exp' if self.log_link else ''}({predictor_sql}) AS predicted",
        )

    def importances(self) -> list[float]:
        """Return the absolute coefficients of the standardised features in the full-data fit."""
        return [abs(weight) for weight in self.weights[FULL_DATA_SPLIT][1:]]

    def save(self, spark: SparkSession, model_dir: str) -> dict:
        """Serialise the full-data fit to a JSON payload. Nothing is written to ``model_dir``."""
        return {
            "weights": list(self.weights[FULL_DATA_SPLIT]),
            "log_link": self.log_link,
        }

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, payload: dict) -> "LinearFit":
        """Restore a fit from the output of ``save``."""
        return cls({FULL_DATA_SPLIT: payload["weights"]}, payload["log_link"])


class _SufficientStats(NamedTuple):
    """One split's Gram matrix (X'X), cross products with the target (X'y) and minimum target."""

    gram: np.ndarray
    with_target: np.ndarray
    least_target: float


def _compute_sufficient_stats(design: Design) -> dict[int, _SufficientStats]:
    num_terms = len(design.preparation.features) + 1
    xty_sql = ", ".join(f"sum(label * {term})" for term in _term_exprs(num_terms))
    agg_exprs = (_gram_matrix_sql(num_terms, "1D"), f"array({xty_sql})", "min(label)")
    stats = {
        split: _SufficientStats(
            np.zeros((num_terms, num_terms)), np.zeros(num_terms), 0
        )
        for split in design.splits
    }
    for split, gram, xty, min_target in (
        design.training().groupBy("split").agg(*map(expr, agg_exprs)).collect()
    ):
        stats[split] = _SufficientStats(
            _to_symmetric_matrix(gram, num_terms), np.array(xty), min_target
        )
        if not np.isfinite([*gram, *xty]).all():
            raise OverflowError("The features or targets are too large to fit")
    return stats


def fit_linear_subsets(
    design: Design, subsets: Sequence[Collection[str]]
) -> list[LinearFit]:
    """Fit a least-squares model for each feature subset in a single pass over the data."""
    stats = _compute_sufficient_stats(design)
    fits = []
    for subset in subsets:
        term_mask = np.array(
            [True, *(name in subset for name in design.preparation.features)]
        )
        weights = {
            split: _solve_min_norm(gram * np.outer(term_mask, term_mask), xty).tolist()
            for split, (gram, xty, _) in stats.items()
        }
        fits.append(LinearFit(weights))
    return fits


def fit_linear(design: Design) -> LinearFit:
    """Fit ordinary least squares with an intercept."""
    return fit_linear_subsets(design, [design.preparation.features])[0]


def fit_mean_baseline(design: Design) -> LinearFit:
    """Fit an intercept-only baseline that predicts the mean training target."""
    return fit_linear_subsets(design, [()])[0]


class _PoissonNewtonSolver:
    """Minimises mean(mu - y ln mu) + alpha / 2 * |w|^2 for one split, with step halving."""

    def __init__(self, split: int, stats: _SufficientStats, alpha: float):
        if stats.least_target < 0 or stats.with_target[0] <= 0:
            raise ValueError(
                "Poisson regression needs targets that are not negative or all zero"
            )
        self.split, self.rows = split, stats.gram[0, 0]
        self.observed = stats.with_target / self.rows
        self.penalty = np.array([0.0, *[alpha] * (len(self.observed) - 1)])
        self.trial = np.array(
            [math.log(self.observed[0]), *[0.0] * (len(self.observed) - 1)]
        )
        self.best = self.trial
        self.loss = math.inf
        self.done = False
        self.advance(stats.gram * self.observed[0])

    def advance(self, weighted_gram: np.ndarray) -> None:
        """Update the trial weights, given the mu-weighted Gram matrix at the current ones."""
        hessian = weighted_gram / self.rows
        weights = self.trial
        loss = hessian[0, 0] - weights @ self.observed + self.penalty @ weights**2 / 2
        if not (
            np.isfinite(hessian).all() and loss <= self.loss + 1e-12 * abs(self.loss)
        ):
            self.trial = (self.best + weights) / 2
            return
        gradient = hessian[0] - self.observed + self.penalty * weights
        step = _solve_min_norm(hessian + np.diag(self.penalty), gradient)
        self.best, self.loss, self.trial = weights, loss, weights - step
        self.done = np.abs(step).max() < _STEP_TOLERANCE


def _step_solvers(
    training_df: DataFrame, solvers: Sequence[_PoissonNewtonSolver]
) -> None:
    """Advance every solver by one iteration in a single pass over the data."""
    num_terms = len(solvers[0].trial)
    trials: dict[int, list[str]] = {}
    for i, solver in enumerate(solvers):
        trials.setdefault(solver.split, []).append(
            f"struct({i}, {sql_doubles(solver.trial)})"
        )
    by_split = sql_map(
        {split: f"array({', '.join(trials[split])})" for split in trials}
    )
    grams_df = (
        training_df.selectExpr(
            "features", f"inline({by_split}[split]) AS (search, weights)"
        )
        .selectExpr(
            "search", "features", f"exp({_linear_predictor_sql(num_terms)}) AS mu"
        )
        .groupBy("search")
        .agg(expr(f"{_gram_matrix_sql(num_terms, 'mu')} AS gram"))
    )
    for i, gram in grams_df.collect():
        solvers[i].advance(_to_symmetric_matrix(gram, num_terms))


def fit_poisson_path(design: Design, alphas: Sequence[float]) -> list[LinearFit]:
    """Fit a Poisson model for each L2 penalty in ``alphas``. The intercept is not penalised."""
    if min(alphas) < 0:
        raise ValueError("The penalty must not be negative")
    stats = _compute_sufficient_stats(design)
    training_df = design.training()
    solvers_by_alpha = [
        [_PoissonNewtonSolver(split, stats[split], alpha) for split in stats]
        for alpha in alphas
    ]
    for _ in range(MAX_NEWTON_STEPS):
        unconverged = [
            solver
            for solvers in solvers_by_alpha
            for solver in solvers
            if not solver.done
        ]
        if not unconverged:
            return [
                LinearFit(
                    {solver.split: solver.trial.tolist() for solver in solvers}, True
                )
                for solvers in solvers_by_alpha
            ]
        _step_solvers(training_df, unconverged)
    raise OverflowError(f"The Poisson fit did not settle in {MAX_NEWTON_STEPS} steps")


def fit_poisson(design: Design, alpha: float = 1.0) -> LinearFit:
    """Fit a Poisson regression with a log link and a ridge penalty."""
    return fit_poisson_path(design, [alpha])[0]
