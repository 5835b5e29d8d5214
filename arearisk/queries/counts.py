"""Queries that spatially join incidents and layer points to units and count them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from arearisk.operators import cleaning
from arearisk.operators.audit import audit_join_coverage
from arearisk.operators.features import (
    join_totals,
    count_by_month,
    count_incidents,
    count_layer_points,
    compute_incident_rates,
    summarise_months,
    with_lag,
    with_crime_rate,
)
from arearisk.operators.spatial_join import PREDICATES, ShapeIndex
from arearisk.operators.unit_index import UnitIndex
from arearisk.queries.common import build_city_features, load_incidents_and_units
from arearisk.runtime import new_scratch_dir
from arearisk.schema import INCIDENT_COLUMNS, LAYERS
from arearisk.sources.exports import write_table
from arearisk.sources.tables import CITY_TABLES, Area, read_table, read_tables

TOP_UNITS_LIMIT = 100


def _load_layers_and_index(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, ShapeIndex]:
    *layers, units = read_tables(spark, sf_dir, *LAYERS, "spatial_units")
    points = cleaning.union_layers(dict(zip(LAYERS, layers, strict=True)))
    return points, UnitIndex.build(cleaning.parse_units(units))


def _build_monthly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    incidents, units = load_incidents_and_units(spark, sf_dir)
    return count_by_month(incidents, UnitIndex.build(units))


def clean_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse incident dates and keep the rows with valid coordinates and a valid date."""
    incidents = read_table(spark, sf_dir, "incidents")
    return cleaning.clean_incidents(incidents).select(*INCIDENT_COLUMNS)


def locate_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join each cleaned incident to every unit that strictly contains it."""
    raw_incidents, units = read_tables(spark, sf_dir, "incidents", "spatial_units")
    index = ShapeIndex.build(
        cleaning.parse_units(units).select("fid", "grid_id", "shape")
    )
    incidents = cleaning.clean_incidents(raw_incidents).select(*INCIDENT_COLUMNS)
    return index.left_join(
        incidents, positions=cleaning.select_valid_coordinates(raw_incidents)
    )


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bars, streetlights and vacant buildings strictly inside each grid_id."""
    return count_layer_points(*_load_layers_and_index(spark, sf_dir)).drop("predicate")


def counts_by_predicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count layer points under each spatial predicate to show the effect of boundary points."""
    return count_layer_points(
        *_load_layers_and_index(spark, sf_dir), predicates=list(PREDICATES)
    )


def join_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the dropped, unmatched, boundary and double-counted points for each source."""
    raw_tables = read_tables(spark, sf_dir, *CITY_TABLES)
    city = Area.from_raw(*raw_tables)
    incidents = cleaning.cast_incident_columns(raw_tables[0]).selectExpr(
        "'incidents' AS source", "lat", "lon", "date IS NOT NULL AS dated"
    )
    points = incidents.union(
        city.layer_points.selectExpr("layer", "lat", "lon", "true")
    )
    return audit_join_coverage(
        points, UnitIndex.build(city.units), ("incidents", *LAYERS)
    )


def monthly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incidents per grid_id and month, with the previous non-empty month's count as lag."""
    return with_lag(_build_monthly_counts(spark, sf_dir))


def incident_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each grid_id's incident total, number of active months and mean lagged count."""
    return summarise_months(_build_monthly_counts(spark, sf_dir))


def top_rate_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 units by incidents per 1,000 residents."""
    sorted_rates = compute_incident_rates(
        *load_incidents_and_units(spark, sf_dir)
    ).orderBy(desc("crime_rate"), "fid")
    return sorted_rates.limit(TOP_UNITS_LIMIT).selectExpr(
        "row_number() OVER (ORDER BY crime_rate DESC, fid) AS place",
        "fid",
        "grid_id",
        "crime_count",
        "population",
        "crime_rate",
    )


def rates_by_crime_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unit's count and rate by crime type, after trimming and upper-casing the type."""
    incidents, units = load_incidents_and_units(spark, sf_dir)
    normalised = incidents.withColumn(
        "crime_type", expr("coalesce(upper(trim(crime_type)), '')")
    )
    counts = count_incidents(normalised, UnitIndex.build(units), "crime_type")
    rates = with_crime_rate(join_totals(units, counts, "inner"))
    return rates.select("fid", "grid_id", "crime_type", "crime_count", "crime_rate")


def feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one feature row per unit, with lag. Only the stored table has geometries."""
    path = new_scratch_dir(spark, "feature_table")
    return write_table(build_city_features(spark, sf_dir), path).drop("shape")
