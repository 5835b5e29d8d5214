"""Validate and cast the three input types: incidents, point layers and units."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType

from arearisk.functions import shapes
from arearisk.functions.values import (
    prevent_recomputation,
    finite_or_null,
    parse_number,
    parse_timestamp,
)
from arearisk.schema import (
    INCIDENT_COLUMNS,
    POINT_COLUMNS,
    UNIT_COLUMNS,
    require_columns,
)

# Spark orders NaN above infinity, and plain comparisons can be pushed down to the Parquet scan.
HAS_VALID_COORDINATES = " AND ".join(
    f"{axis} > double('-inf') AND {axis} < double('inf')" for axis in POINT_COLUMNS
)


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    dtypes = dict(df.dtypes)
    casts = {
        column: (
            parse_number(column)
            if _is_string_column(df, column)
            else finite_or_null(column)
        )
        for column in columns
        if dtypes[column] != "double"
    }
    return df.withColumns(casts) if casts else df


def _parse_date(incidents: DataFrame, formats: Sequence[str]) -> Column:
    if _is_string_column(incidents, "date"):
        return prevent_recomputation(parse_timestamp("date", formats))
    return expr("CAST(date AS timestamp_ntz)")


def cast_incident_columns(
    incidents: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast coordinates to double and parse ``date``. Unparseable values become null."""
    require_columns(incidents, INCIDENT_COLUMNS, "incidents")
    date = _parse_date(incidents, date_formats)
    return _cast_to_double(incidents, *POINT_COLUMNS).withColumn("date", date)


def clean_incidents(
    incidents: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return incidents with finite coordinates and a valid date. Duplicates are kept."""
    return cast_incident_columns(incidents, date_formats).filter(
        f"{HAS_VALID_COORDINATES} AND date IS NOT NULL"
    )


def select_valid_coordinates(points: DataFrame) -> DataFrame:
    """Select the finite coordinates of raw points, pruning other columns to keep the scan cheap."""
    return _cast_to_double(points.select(*POINT_COLUMNS), *POINT_COLUMNS).filter(
        HAS_VALID_COORDINATES
    )


def union_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union point layers into one table of ``layer``, ``lat`` and ``lon`` for a single join."""
    layer_dfs = []
    for name, points in layers.items():
        require_columns(points, POINT_COLUMNS, name)
        typed_df = _cast_to_double(points, *POINT_COLUMNS)
        layer_dfs.append(typed_df.select(lit(name).alias("layer"), *POINT_COLUMNS))
    return reduce(DataFrame.union, layer_dfs)


def parse_units(units: DataFrame) -> DataFrame:
    """Parse the WKT ``geometry`` into ``shape`` and cast census columns to finite doubles or null.

    Units that have a ``shape`` and no ``geometry``, such as those from a boundary file, keep it.
    """
    if "geometry" in units.columns or "shape" not in units.columns:
        require_columns(units, UNIT_COLUMNS, "units")
        units = units.withColumn("shape", shapes.from_wkt("geometry")).drop("geometry")
    census_columns = ("population", "median_income")
    require_columns(units, ("grid_id", *census_columns), "units")
    return _cast_to_double(units, *census_columns).withColumns(
        {name: finite_or_null(name) for name in census_columns}
    )
