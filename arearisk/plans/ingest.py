"""Ingestion job that builds the feature table from one path per input, for files of any size."""

from pyspark.sql import DataFrame, SparkSession

from arearisk.operators.features import build_feature_table
from arearisk.sources.delivery import Conventions, list_date_orders, read_paths
from arearisk.sources.exports import write_table
from arearisk.sources.tables import Area


def write_features(area: Area, output: str, use_lag: bool = False) -> DataFrame:
    """Write the area's feature table, including shapes, as Parquet under ``output/features``."""
    features_df = build_feature_table(
        area.units, area.incidents, area.layer_points, use_lag
    )
    return write_table(features_df, f"{output}/features")


def ingest(
    spark: SparkSession,
    incidents: str,
    bars: str,
    streetlights: str,
    vacant_buildings: str,
    units: str,
    output: str,
    conventions: Conventions = Conventions(),
    use_lag: bool = False,
) -> DataFrame:
    """Load the five inputs, then write and return the feature table.

    Raises an error listing any required columns missing from a file. A unit's ``feature_no`` is its
    position in its source file, regardless of how the file was split across tasks.
    """
    area = read_paths(
        spark, incidents, bars, streetlights, vacant_buildings, units, conventions
    )
    if area.date_orders:
        list_date_orders(area.date_orders, output)
    return write_features(area, output, use_lag)
