"""NumPy reference implementations of the regressions and cross-validation, using DuckDB features."""

import numpy as np
import pandas as pd

from arearisk.queries.counts_sql import FEATURE_TABLE
from arearisk.queries.geometry_sql import GROUP_FOLDS
from arearisk.schema import FEATURES
from tests.support import run_duckdb_query


def build_modelling_table(folder: str, use_lag: bool = True) -> pd.DataFrame:
    """Return the feature rows that have a crime rate, joined to their folds and ordered by fid."""
    df = run_duckdb_query(folder, FEATURE_TABLE).merge(
        run_duckdb_query(folder, GROUP_FOLDS)[["fid", "fold"]]
    )
    df = df.sort_values("fid", ignore_index=True)
    return df if use_lag else df.assign(crime_lag1_mean=np.nan)


def _mercator_centroid(shape) -> tuple[float, float]:
    area, moment = 0.0, np.zeros(2)
    for rings in shape["polygons"] if shape else ():
        for ring_index, ring in enumerate(rings):
            lon, lat = np.radians([(vertex["x"], vertex["y"]) for vertex in ring]).T
            points = 6378137 * np.column_stack(
                [lon, np.log(np.tan(np.pi / 4 + lat / 2))]
            )
            a = points[:-1] - points[0]
            b = points[1:] - points[0]
            cross = a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]
            cross *= np.sign(cross.sum()) * (-1 if ring_index else 1)
            area = area + cross.sum()
            moment = moment + cross @ (points[0] + (a + b) / 3)
    return tuple(moment / area) if area else (np.nan, np.nan)


def assign_spatial_folds(df: pd.DataFrame) -> pd.DataFrame:
    """Assign rows with shapes to five folds by spatial block, using five quantile bins per axis."""
    centroids = pd.DataFrame(
        map(_mercator_centroid, df["shape"]), index=df.index
    ).round(3)
    x, y = (
        pd.qcut(centroids[axis], 5, labels=False, duplicates="drop") for axis in (0, 1)
    )
    groups = x.astype(str) + y.astype(str)
    fold_sizes = [0] * 5
    fold_by_group = {}
    for size, group in sorted(
        ((n, g) for g, n in groups.value_counts().items()), reverse=True
    ):
        fold_by_group[group] = fold_sizes.index(min(fold_sizes)) + 1
        fold_sizes[fold_by_group[group] - 1] += size
    return df.assign(fold=groups.map(fold_by_group))


def build_design_matrix(
    train_df: pd.DataFrame, df: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    """Return an intercept column plus the features, imputed and scaled with training statistics."""
    features = list(features)
    medians = train_df[features].median()
    imputed = train_df[features].fillna(medians)
    scaled = (df[features].fillna(medians) - imputed.mean()) / imputed.std(
        ddof=0
    ).replace(0, 1)
    return np.column_stack([np.ones(len(df)), scaled.fillna(0).to_numpy(float)])


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y, rcond=1e-9)[0]


def poisson(x: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Fit a Poisson regression by damped iteratively reweighted least squares, until convergence."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0] + [alpha] * (x.shape[1] - 1))
    weights[0] = np.log(y.mean())
    for _ in range(5000):
        mu = np.exp(x @ weights)
        gradient = x.T @ (mu - y) / len(y) + penalty @ weights
        step = np.linalg.solve(x.T * mu @ x / len(y) + penalty, gradient)
        weights -= step / max(1, np.abs(x @ step).max())
        if np.abs(step).max() < 1e-10:
            return weights
    raise AssertionError("The plain Poisson fit did not settle")


def fit_coefficients(
    model, train_df, features=FEATURES, target="crime_rate", alpha=1.0
) -> np.ndarray:
    x = build_design_matrix(train_df, train_df, features)
    y = train_df[target].to_numpy(float)
    return (
        poisson(x, y, alpha)
        if model == "poisson_regression"
        else fit_least_squares(x, y)
    )


def predict(
    model, train_df, df, features=FEATURES, target="crime_rate", alpha=1.0
) -> np.ndarray:
    linear_predictor = build_design_matrix(train_df, df, features) @ fit_coefficients(
        model, train_df, features, target, alpha
    )
    return (
        np.exp(linear_predictor) if model == "poisson_regression" else linear_predictor
    )


def held_out(
    model, df, features=FEATURES, target="crime_rate", alpha=1.0
) -> pd.DataFrame:
    """Return the rows with ``model``, ``actual`` and out-of-fold ``predicted`` columns."""
    fold_predictions = [
        test_df.assign(
            predicted=predict(
                model, df[df.fold != fold], test_df, features, target, alpha
            )
        )
        for fold, test_df in df.groupby("fold")
    ]
    return pd.concat(fold_predictions).assign(
        model=model, actual=lambda combined_df: combined_df[target]
    )


def fold_metrics(predictions: pd.DataFrame) -> pd.DataFrame:
    records = []
    for (model, fold), fold_df in predictions.groupby(["model", "fold"]):
        error = fold_df.actual - fold_df.predicted
        n_train = (predictions.model == model).sum() - len(fold_df)
        r2 = (
            1 - (error**2).sum() / ((fold_df.actual - fold_df.actual.mean()) ** 2).sum()
        )
        rmse = np.sqrt((error**2).mean())
        records.append(
            (model, fold, n_train, len(fold_df), rmse, error.abs().mean(), r2)
        )
    return pd.DataFrame(
        records, columns=["model", "fold", "n_train", "n_test", "rmse", "mae", "r2"]
    )


def regression_metrics(df: pd.DataFrame, features=FEATURES) -> pd.DataFrame:
    models = ("linear_regression", "poisson_regression")
    return fold_metrics(pd.concat([held_out(model, df, features) for model in models]))


def mean_metrics(metrics: pd.DataFrame) -> pd.DataFrame:
    return (
        metrics.groupby("model")[["rmse", "mae", "r2"]]
        .mean()
        .add_prefix("mean_")
        .reset_index()
    )


def flag_high_risk(values: pd.Series) -> pd.Series:
    return (values >= values.quantile(0.8)).astype(int)


def build_linear_report(folder: str) -> pd.DataFrame:
    """Return the modelling table with a least-squares ``predicted_risk`` and a ``high_risk`` flag."""
    df = build_modelling_table(folder).drop(columns="fold")
    df["predicted_risk"] = predict("linear_regression", df, df)
    return df.assign(high_risk=flag_high_risk(df.predicted_risk))
