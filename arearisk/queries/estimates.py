"""Single-pass approximate queries with known error bounds, for very large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from arearisk.models.validation import select_modelling_rows
from arearisk.operators.cleaning import clean_incidents
from arearisk.operators.folds import AXES, BINS_PER_AXIS, with_projected_centroid
from arearisk.operators.risk import HIGH_RISK_QUANTILE, flag_high_risk
from arearisk.operators.sketches import (
    approximate_quantiles,
    estimate_distinct_reports,
    find_hot_locations,
)
from arearisk.operators.unit_index import UnitIndex
from arearisk.queries.common import (
    build_city_features,
    load_city_units,
    load_incidents_and_units,
    build_linear_run,
)
from arearisk.schema import FEATURES
from arearisk.sources.tables import read_table


def approx_risk_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the high-risk threshold and return it with the exact count of units it flags."""
    run = build_linear_run(spark, sf_dir)
    scored = run.model.score(run.rows)
    estimates = (
        approximate_quantiles(scored, ["predicted"], [HIGH_RISK_QUANTILE])
        .first()
        .quantiles
    )
    threshold = estimates[0] if estimates else None
    return scored.agg(
        expr("count(*) AS selected_units"),
        lit(threshold).cast("double").alias("threshold"),
        count_if(flag_high_risk("predicted", threshold) == 1).alias("high_risk_units"),
    )


def approx_feature_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the medians used to impute missing feature values."""
    medians = approximate_quantiles(
        select_modelling_rows(build_city_features(spark, sf_dir)), FEATURES, [0.5]
    )
    return medians.selectExpr(
        "name AS feature", "present", "quantiles[0] AS median_value"
    )


def approx_bin_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the interior bin edges of the spatial blocks, in Web Mercator metres."""
    units = with_projected_centroid(
        load_city_units(spark, sf_dir).filter("population <> 0")
    )
    probabilities = [i / BINS_PER_AXIS for i in range(1, BINS_PER_AXIS)]
    return (
        approximate_quantiles(units, AXES, probabilities)
        .selectExpr("*", f"explode(sequence(1, {len(probabilities)})) AS edge_no")
        .selectExpr(
            "name AS axis",
            "edge_no",
            "present AS units",
            "quantiles[edge_no - 1] AS edge",
        )
    )


def approx_distinct_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each grid_id's incident row count and approximate distinct report count."""
    incidents, units = load_incidents_and_units(spark, sf_dir)
    return estimate_distinct_reports(incidents, UnitIndex.build(units))


def approx_hot_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find coordinates with at least 0.1% of all incidents, such as a geocoder default."""
    return find_hot_locations(clean_incidents(read_table(spark, sf_dir, "incidents")))
