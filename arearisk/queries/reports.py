"""Risk reports based on a linear regression run over the city dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from arearisk.functions.shapes import to_geojson
from arearisk.operators.risk import flag_high_risk, sweep_min_population
from arearisk.plans.explanation import explain_run
from arearisk.plans.report import RiskReport, dashboard, report
from arearisk.plans.saved_run import SavedRun
from arearisk.queries.common import build_linear_run, save_linear_run
from arearisk.runtime import new_scratch_dir
from arearisk.sources.exports import write_csv, write_geojson

ANALYST_MIN_POPULATION = 1000
ANALYST_THRESHOLD = 30
MIN_POPULATION_SWEEP = (0, 500, 1000, 2000, 5000, 10000)


def risk_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the units of a saved run and flag the top 20% by risk. Also writes a CSV export."""
    run_dir = save_linear_run(spark, sf_dir)
    return report(spark, run_dir, f"{run_dir}/report").units.drop("shape")


def risk_report_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the risk report for units that meet the minimum population.

    Units are flagged against both the filtered set's default threshold and a fixed threshold.
    """
    run_dir = save_linear_run(spark, sf_dir)
    filtered_report = RiskReport.build(
        SavedRun.load(spark, run_dir), ANALYST_MIN_POPULATION
    )
    report_df = filtered_report.units.select(
        "fid",
        "grid_id",
        "population",
        "crime_rate",
        "predicted_risk",
        lit(filtered_report.threshold).cast("double").alias("default_threshold"),
        "high_risk",
        flag_high_risk("predicted_risk", ANALYST_THRESHOLD).alias("high_risk_custom"),
    )
    write_csv(report_df, f"{run_dir}/report")
    return report_df


def risk_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all dashboard files for units that meet the minimum population.

    Returns the chart series with the headline metrics added as columns.
    """
    run_dir = save_linear_run(spark, sf_dir)
    dashboard_result = dashboard(
        spark, run_dir, f"{run_dir}/dashboard", ANALYST_MIN_POPULATION
    )
    metric_types = dict.fromkeys(("selected_units", "high_risk_units"), "long")
    metric_types |= dict.fromkeys(("threshold", "centre_lon", "centre_lat"), "double")
    metric_cols = [
        lit(dashboard_result.headline[name]).cast(dtype).alias(name)
        for name, dtype in metric_types.items()
    ]
    series_df = dashboard_result.report.series("fid", "high_risk")
    return series_df.select(
        "fid", "grid_id", "series", "value", "high_risk", *metric_cols
    )


def risk_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature contributions to each unit's risk in a saved run. Also writes a CSV export."""
    run_dir = save_linear_run(spark, sf_dir)
    explanation = explain_run(spark, run_dir)
    explanation.write(f"{run_dir}/explanation")
    return explanation.by_unit()


def risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report's summary metrics as a single row."""
    return RiskReport.build(build_linear_run(spark, sf_dir)).summary()


def risk_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual and predicted rates in long format for a comparison chart."""
    return RiskReport.build(build_linear_run(spark, sf_dir)).series("fid")


def risk_map_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return risk flags and GeoJSON geometries for units with polygons. Also writes a map layer."""
    layer_df = RiskReport.build(
        build_linear_run(spark, sf_dir, with_shapes=True)
    ).map_layer()
    property_columns = ("fid", "grid_id", "crime_rate", "predicted_risk", "high_risk")
    write_geojson(
        layer_df.select(*property_columns, "shape"), new_scratch_dir(spark, "risk_map")
    )
    return layer_df.select(
        *property_columns,
        "shape.kind",
        to_json(to_geojson("shape")).alias("geometry_json"),
    )


def population_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how the selected units, threshold and flagged units vary with the minimum population."""
    run = build_linear_run(spark, sf_dir)
    return sweep_min_population(
        run.model.score(run.rows, "predicted_risk"), MIN_POPULATION_SWEEP
    )
