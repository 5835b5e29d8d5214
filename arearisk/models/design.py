"""The design matrix: features imputed with training medians, then standardised.

All operations handle several *splits* at once, so cross-validation needs no more scans than a
single fit. Split k trains on every fold except k, and ``FULL_DATA_SPLIT`` trains on every row.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, xxhash64

from arearisk.functions.values import sql_doubles, sql_map
from arearisk.operators.quantiles import exact_quantiles
from arearisk.runtime import run_concurrently
from arearisk.schema import FEATURES, ROW_KEYS, quote_identifier, require_columns

FULL_DATA_SPLIT = 0


class FeatureScaling(NamedTuple):
    """Imputation and scaling parameters for one feature in one split, None if it is all null."""

    n_train: int
    n_filled: int
    fill_value: float | None = None
    centre: float | None = None
    scale: float | None = None


def _compute_scaling(moments: Row | None, median: float | None) -> FeatureScaling:
    """Derive the mean and scale after median imputation analytically, avoiding a second pass."""
    n_rows, n_non_null = (moments.rows, moments.present) if moments else (0, 0)
    if median is None:
        return FeatureScaling(n_rows, n_rows)
    if moments.constant:
        return FeatureScaling(n_rows, n_rows - n_non_null, median, median, 1.0)
    non_null_frac = n_non_null / n_rows
    delta = median - moments.mean
    variance = non_null_frac * (moments.variance + (1 - non_null_frac) * delta * delta)
    centre = moments.mean + (1 - non_null_frac) * delta
    return FeatureScaling(
        n_rows, n_rows - n_non_null, median, centre, math.sqrt(variance) or 1.0
    )


def _explode_training_splits(df: DataFrame, splits: Sequence[int]) -> DataFrame:
    """Replicate each row once for every ``split`` that trains on it."""
    exploded_df = df.selectExpr(
        "*", f"explode(array({', '.join(map(str, splits))})) AS split"
    )
    return (
        exploded_df
        if set(splits) == {FULL_DATA_SPLIT}
        else exploded_df.filter("split <> fold")
    )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing parameters for each split, in the order of ``features``.

    MLlib's Imputer and StandardScaler would give different results: they use an approximate median
    without interpolation, and the sample standard deviation (divisor n - 1).
    """

    features: tuple[str, ...]
    scalings: Mapping[int, Sequence[FeatureScaling]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], splits: Sequence[int]
    ) -> "Preparation":
        """Fit every split on its own training rows only."""
        features_sql = ", ".join(f"nanvl(double(`{name}`), NULL)" for name in features)
        values_df = (
            _explode_training_splits(df, splits)
            .selectExpr(
                "split", f"posexplode(array({features_sql})) AS (feature_no, value)"
            )
            .selectExpr(f"split * {len(features)} + feature_no AS series", "value")
        )
        summary_df = values_df.groupBy("series").agg(
            expr("count(*) AS rows"),
            expr("count(value) AS present"),
            expr("avg(value) AS mean"),
            expr("var_pop(value) AS variance"),
            expr("min(value) = max(value) AS constant"),
        )
        moments, medians = run_concurrently(
            df.sparkSession,
            [summary_df.collect, lambda: exact_quantiles(values_df, [0.5])],
        )
        moments = {row.series: row for row in moments}
        scalings = {
            split: [
                _compute_scaling(moments.get(series), medians.get(series, [None])[0])
                for series in range(split * len(features), (split + 1) * len(features))
            ]
            for split in splits
        }
        return cls(tuple(features), scalings)

    def to_json(self) -> dict:
        """Serialise the parameters to a dict that ``from_json`` restores bit for bit."""
        return {"features": self.features, "scalings": self.scalings}

    @classmethod
    def from_json(cls, payload: Mapping) -> "Preparation":
        """Deserialise the output of ``to_json``."""
        scalings = {
            int(k): [FeatureScaling(*s) for s in v]
            for k, v in payload["scalings"].items()
        }
        return cls(tuple(payload["features"]), scalings)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` array, imputed and scaled with the parameters of each row's ``split``.

        A feature that was all null in the split's training rows becomes 0, so no model uses it.
        """
        params_by_split = {
            split: sql_doubles(
                [(s.fill_value or 0, s.centre or 0, s.scale or 0) for s in scalings]
            )
            for split, scalings in self.scalings.items()
        }
        features_sql = ", ".join(f"""coalesce(try_divide(
                coalesce(nanvl(double(`{name}`), NULL), scaling[{i}][0]) - scaling[{i}][1],
                scaling[{i}][2]), 0D)""" for i, name in enumerate(self.features))
        with_params_df = df.selectExpr(
            "*", f"{sql_map(params_by_split)}[split] AS scaling"
        )
        return with_params_df.selectExpr(
            "* EXCEPT (scaling)", f"array({features_sql}) AS features"
        )


@dataclass(frozen=True)
class Design:
    """Materialised modelling rows with their target column and fitted preprocessing.

    Long-running fits checkpoint completed work under ``progress`` and resume from it, so that
    directory must not be shared with any other dataset.
    """

    rows: DataFrame
    target: str
    preparation: Preparation
    progress: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        splits: Sequence[int] = (FULL_DATA_SPLIT,),
        features: Sequence[str] = FEATURES,
        target: str = "crime_rate",
    ) -> "Design":
        """Fit preprocessing per split. Any but ``FULL_DATA_SPLIT`` requires a ``fold`` column."""
        require_columns(df, (*features, target), "modelling rows")
        return cls(df, target, Preparation.fit(df, features, splits))

    @property
    def splits(self) -> list[int]:
        """The IDs of the splits to train on."""
        return list(self.preparation.scalings)

    def size(self, split: int) -> int:
        """Return the number of training rows in a split."""
        return self.preparation.scalings[split][0].n_train

    def only(self, split: int) -> "Design":
        """Return a copy of this design restricted to one split."""
        scalings = {split: self.preparation.scalings[split]}
        return replace(
            self, preparation=Preparation(self.preparation.features, scalings)
        )

    def training(self, *extra_cols: str) -> DataFrame:
        """Return ``split``, ``features``, ``label`` and ``row_hash`` for all splits' training rows.

        The hash covers a row's keys and values, which lets learners sample deterministically.
        Any ``extra_cols`` are appended to the output.
        """
        hash_cols = (*ROW_KEYS, "grid_id", *self.preparation.features, self.target)
        row_hash = xxhash64(
            *(quote_identifier(name) for name in hash_cols if name in self.rows.columns)
        )
        df = _explode_training_splits(
            self.rows.withColumn("row_hash", row_hash), self.splits
        )
        label_sql = f"double(`{self.target}`) AS label"
        columns = (
            "split",
            "features",
            label_sql,
            "row_hash",
            *map(quote_identifier, extra_cols),
        )
        return self.preparation.apply(df).selectExpr(*columns)

    def held_out(self) -> DataFrame:
        """Return each row with its ``actual`` target, preprocessed by the split holding it out."""
        actual_sql = f"double(`{self.target}`) AS actual"
        return self.preparation.apply(
            self.rows.selectExpr("*", "int(fold) AS split", actual_sql)
        )
