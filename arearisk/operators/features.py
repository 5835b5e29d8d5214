"""Aggregate point counts per unit and build the feature table, with one row per unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arearisk.operators.skew import LookupTable
from arearisk.operators.spatial_join import predicate_sql
from arearisk.operators.unit_index import UnitIndex
from arearisk.schema import FEATURE_TABLE_COLUMNS, LAYER_COUNTS, LAYERS, ROW_KEYS

YEAR_MONTH = "trunc(CAST(date AS date), 'month')"


def join_totals(units: DataFrame, totals: DataFrame, how: str = "left") -> DataFrame:
    """Join totals to unit rows on grid_id, which may be shared by any number of rows."""
    return LookupTable(totals, ["grid_id"]).onto(units, how)


def with_crime_rate(units: DataFrame) -> DataFrame:
    """Add incidents per 1,000 residents. A population of 0 is replaced with null."""
    return units.withColumns(
        {
            "population": expr("nullif(population, 0)"),
            "crime_rate": expr("try_divide(crime_count, population) * 1000"),
        }
    )


def count_layer_points(
    points: DataFrame, index: UnitIndex, predicates: Sequence[str] = ("within",)
) -> DataFrame:
    """Count ``points`` per layer, predicate and grid_id using a single spatial join."""
    count_exprs = [
        expr(f"sum(IF({predicate_sql(name)}, points, 0))").alias(name)
        for name in predicates
    ]
    return (
        index.total(points, {"points": "1"}, ["layer", "position"], "intersects")
        .groupBy("layer", "grid_id")
        .agg(*count_exprs)
        .unpivot(["layer", "grid_id"], list(predicates), "predicate", "points")
        .filter("points > 0")
        .select("layer", "predicate", "grid_id", "points")
    )


def count_incidents(incidents: DataFrame, index: UnitIndex, *keys: str) -> DataFrame:
    """Compute ``crime_count`` per grid_id and any extra keys. Ids without incidents are omitted."""
    return index.total(incidents, {"crime_count": "1"}, keys)


def compute_incident_rates(incidents: DataFrame, units: DataFrame) -> DataFrame:
    """Return units with a non-zero population, adding ``crime_count`` and ``crime_rate``."""
    counts_df = count_incidents(incidents, UnitIndex.build(units))
    joined_df = join_totals(units.filter("population <> 0"), counts_df)
    return with_crime_rate(joined_df.fillna(0, ["crime_count"]))


def count_by_month(incidents: DataFrame, index: UnitIndex, **weights: str) -> DataFrame:
    """Compute the ``monthly_count`` of cleaned incidents per grid_id and ``year_month``.

    Each keyword argument adds a weighted count column, using its SQL expression as the weight.
    """
    with_month_df = incidents.withColumn("year_month", expr(YEAR_MONTH))
    return index.total(with_month_df, {"monthly_count": "1"} | weights, ["year_month"])


def with_lag(monthly_df: DataFrame) -> DataFrame:
    """Add ``lag1``, the count for the grid_id's previous month with incidents, skipping any gap."""
    lag_sql = "lag(nullif(monthly_count, 0)) IGNORE NULLS"
    window_sql = "OVER (PARTITION BY grid_id ORDER BY year_month)"
    return monthly_df.selectExpr("*", f"{lag_sql} {window_sql} AS lag1")


def _monthly_summary_aggs() -> list[Column]:
    """Return the aggregate expressions that summarise monthly counts.

    Every month except the latest is the lag of another month, so the mean lag needs no sort.
    """
    lag_sum = "sum(monthly_count) - max_by(monthly_count, year_month)"
    return [
        expr("coalesce(sum(monthly_count), 0) AS crime_count"),
        expr("int(count(year_month)) AS months"),
        expr(f"try_divide({lag_sum}, count(year_month) - 1) AS crime_lag1_mean"),
    ]


def summarise_months(monthly_df: DataFrame) -> DataFrame:
    """Compute ``crime_count``, the number of ``months`` and ``crime_lag1_mean`` per grid_id."""
    return monthly_df.groupBy("grid_id").agg(*_monthly_summary_aggs())


def build_feature_table(
    units: DataFrame,
    incidents: DataFrame,
    layer_points: DataFrame,
    use_lag: bool = False,
    index: UnitIndex | None = None,
) -> DataFrame:
    """Build one row per unit row with keys, census columns, four counts, rate, mean lag and shape.

    Cleaned incidents and tagged layer points share one spatial join and are pre-aggregated before
    any shuffle. Rows that share a grid_id each get that id's totals. ``crime_lag1_mean`` is null
    unless ``use_lag`` is set.
    """
    index = index or UnitIndex.build(units)
    null_month = "CAST(NULL AS date)"
    layer_cases = " ".join(
        f"WHEN '{layer}' THEN {source_id}" for source_id, layer in enumerate(LAYERS, 1)
    )
    points_df = incidents.selectExpr(
        "0 AS source",
        f"{YEAR_MONTH if use_lag else null_month} AS year_month",
        "lat",
        "lon",
    ).union(
        layer_points.selectExpr(
            f"CASE layer {layer_cases} END", null_month, "lat", "lon"
        )
    )
    count_columns = ("monthly_count", *LAYER_COUNTS)
    weights = {
        name: f"int(source = {source_id})"
        for source_id, name in enumerate(count_columns)
    }
    totals_df = (
        index.total(points_df, weights, ["year_month"])
        .groupBy("grid_id")
        .agg(
            *_monthly_summary_aggs(),
            *(expr(f"sum({name}) AS {name}") for name in LAYER_COUNTS),
        )
    )
    joined_df = join_totals(units, totals_df).fillna(0, ["crime_count", *LAYER_COUNTS])
    row_keys = [name for name in ROW_KEYS if name in units.columns]
    return with_crime_rate(joined_df).select(*row_keys, *FEATURE_TABLE_COLUMNS, "shape")
