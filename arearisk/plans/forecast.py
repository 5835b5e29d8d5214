"""Forecasts that use only historical incidents to prevent target leakage."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from arearisk.models.graph_forecast import forecast_incidents
from arearisk.models.regression import fit_linear
from arearisk.models.risk_model import Learner
from arearisk.models.validation import select_modelling_rows, build_spatial_design
from arearisk.operators.features import (
    join_totals,
    build_feature_table,
    count_by_month,
    count_incidents,
)
from arearisk.operators.graph import build_adjacency
from arearisk.operators.unit_index import UnitIndex
from arearisk.runtime import run_concurrently, materialise
from arearisk.sources.tables import Area


def forecast_next_period(
    area: Area, start: datetime, learner: Learner = fit_linear, folds: int = 5
) -> DataFrame:
    """Return features from before ``start``, with the subsequent ``next_rate`` and its forecast.

    ``predicted`` is out-of-fold: each row is scored by a model fitted on the other spatial folds.
    """
    index = UnitIndex.build(area.units)
    in_target_period = f"date >= TIMESTAMP_NTZ '{start}'"
    history_df = area.incidents.filter(f"NOT {in_target_period}")
    features_df = build_feature_table(
        area.units, history_df, area.layer_points, use_lag=True, index=index
    )
    target_counts_df = count_incidents(area.incidents.filter(in_target_period), index)
    labelled_df = join_totals(
        select_modelling_rows(features_df),
        target_counts_df.withColumnRenamed("crime_count", "next_count"),
    )
    labelled_df = labelled_df.selectExpr(
        "*", "coalesce(next_count, 0) / population * 1000 AS next_rate"
    )
    design = build_spatial_design(labelled_df, folds, target="next_rate")
    forecast_df = learner(design).predict(design.held_out())
    return forecast_df.select(
        *features_df.drop("shape").columns, "fold", "next_rate", "predicted"
    )


def forecast_next_month(
    area: Area, first_month: date | None = None, held_out_month: date | None = None
) -> DataFrame:
    """Forecast each unit's incidents for the held-out month (default: latest) and the next one."""
    index, adjacency_df = run_concurrently(
        area.units.sparkSession,
        [
            lambda: UnitIndex.build(area.units),
            lambda: materialise(build_adjacency(area.units)),
        ],
    )
    empty_incidents_df = area.incidents.filter("false")
    static_features_df = build_feature_table(
        area.units, empty_incidents_df, area.layer_points, index=index
    )
    monthly_counts_df = count_by_month(area.incidents, index)
    return forecast_incidents(
        static_features_df, monthly_counts_df, adjacency_df, first_month, held_out_month
    )
