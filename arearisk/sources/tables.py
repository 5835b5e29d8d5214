"""An area's input datasets, and readers that load them from a directory of Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arearisk.operators.cleaning import clean_incidents, parse_units, union_layers
from arearisk.runtime import run_concurrently, ensure_min_partitions
from arearisk.schema import LAYERS

CITY_TABLES = ("incidents", *LAYERS, "spatial_units")

# Repartition keys for tables that are far more expensive to process than their size suggests.
_REPARTITION_KEYS = {"spatial_units": "grid_id", "point_files": "file_path"}


@dataclass(frozen=True)
class Area:
    """Validated inputs: units with parsed shapes, cleaned incidents, and points tagged by layer.

    ``date_orders`` holds the date field order inferred from the incident files, if inference ran.
    """

    units: DataFrame
    incidents: DataFrame
    layer_points: DataFrame
    date_orders: DataFrame | None = None

    @classmethod
    def from_raw(
        cls,
        incidents: DataFrame,
        bars: DataFrame,
        streetlights: DataFrame,
        vacant_buildings: DataFrame,
        units: DataFrame,
        date_formats: Sequence[str] = (),
    ) -> "Area":
        """Validate and clean the five inputs. Raises if any is missing a required column."""
        layers = dict(zip(LAYERS, (bars, streetlights, vacant_buildings), strict=True))
        return cls(
            parse_units(units),
            clean_incidents(incidents, date_formats),
            union_layers(layers),
        )


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    df = spark.read.parquet(table_path(folder, name))
    partition_key = _REPARTITION_KEYS.get(name)
    return (
        ensure_min_partitions(df, partition_key) if partition_key in df.columns else df
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``folder``, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in names]
    )


def read_city(spark: SparkSession, folder: str) -> Area:
    """Load an ``Area`` from the incident, layer and unit tables in ``folder``."""
    return Area.from_raw(*read_tables(spark, folder, *CITY_TABLES))
