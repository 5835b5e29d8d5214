"""Features, diagnostics and forecasts based on the unit adjacency graph."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from arearisk.operators import graph
from arearisk.operators.features import compute_incident_rates
from arearisk.plans.forecast import forecast_next_month
from arearisk.plans.report import RiskReport
from arearisk.queries.common import (
    build_city_features,
    load_city_units,
    load_incidents_and_units,
    build_linear_run,
)
from arearisk.runtime import run_concurrently, materialise
from arearisk.sources.tables import read_city

T = TypeVar("T")


def _run_alongside_adjacency(
    spark: SparkSession, sf_dir: str, work: Callable[[], T]
) -> tuple[T, DataFrame]:
    """Run ``work`` and build the adjacency graph concurrently, returning both results."""
    result, adjacency_df = run_concurrently(
        spark,
        [
            work,
            lambda: materialise(graph.build_adjacency(load_city_units(spark, sf_dir))),
        ],
    )
    return result, adjacency_df


def neighbour_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unit's neighbour count and its neighbours' mean crime rate and layer counts."""
    mean_columns = {
        "neighbour_rate": "crime_rate",
        "neighbour_bars": "bars_count",
        "neighbour_streetlights": "streetlights_count",
        "neighbour_vacant": "vacant_buildings_count",
    }
    features_df, adjacency_df = _run_alongside_adjacency(
        spark,
        sf_dir,
        lambda: materialise(build_city_features(spark, sf_dir, False).drop("shape")),
    )
    enriched_df = graph.with_neighbour_means(features_df, adjacency_df, mean_columns)
    return enriched_df.select("fid", "grid_id", "neighbours", *mean_columns)


def residual_autocorrelation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Moran's I for the crime rate and the linear regression residuals.

    The result indicates whether spatial blocking matters for cross-validation.
    """
    run, adjacency_df = _run_alongside_adjacency(
        spark, sf_dir, lambda: build_linear_run(spark, sf_dir)
    )
    residuals_df = run.model.score(run.rows).selectExpr(
        "*", "crime_rate - predicted AS residual"
    )
    return graph.morans_i(residuals_df, adjacency_df, ["crime_rate", "residual"])


def high_risk_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group high-risk units into contiguous clusters, with each cluster's size and mean risk."""
    flagged_df, adjacency_df = _run_alongside_adjacency(
        spark, sf_dir, lambda: RiskReport.build(build_linear_run(spark, sf_dir)).units
    )
    high_risk_df = flagged_df.filter("high_risk = 1").select(
        "fid", "grid_id", "predicted_risk"
    )
    return graph.with_risk_clusters(high_risk_df, adjacency_df).drop("predicted_risk")


def smoothed_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth crime rates over ten iterations, weighting each rate and its neighbour mean equally."""

    def compute_rates() -> DataFrame:
        incidents_df, units_df = load_incidents_and_units(spark, sf_dir)
        return materialise(
            compute_incident_rates(incidents_df, units_df).select(
                "fid", "grid_id", "crime_rate"
            )
        )

    smoothed_df = graph.smooth_over_neighbours(
        *_run_alongside_adjacency(spark, sf_dir, compute_rates), "crime_rate"
    )
    return smoothed_df.withColumnRenamed("smoothed", "smoothed_rate")


def graph_network_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast incidents per unit for the last observed month (held out) and the following month."""
    return forecast_next_month(read_city(spark, sf_dir))
