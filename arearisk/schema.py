"""Required input columns and column names shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Required columns for each of the three input types.
INCIDENT_COLUMNS = ("crime_id", "crime_type", "date", "lat", "lon", "location_desc")
POINT_COLUMNS = ("lat", "lon")
UNIT_COLUMNS = ("grid_id", "population", "median_income", "geometry")

# Point layers that describe a unit's environment, and their count columns.
LAYERS = ("bars", "streetlights", "vacant_buildings")
LAYER_COUNTS = tuple(f"{layer}_count" for layer in LAYERS)

# Model features in their stored order, and the supported target columns.
FEATURES = (
    "crime_count",
    *LAYER_COUNTS,
    "population",
    "median_income",
    "crime_lag1_mean",
)
TARGETS = ("crime_rate", "crime_count")

# Key columns of a unit row: ``fid`` for table inputs, the other two for raw file inputs.
ROW_KEYS = ("fid", "file_path", "feature_no")

# Feature table columns, excluding the row keys and ``shape``.
FEATURE_TABLE_COLUMNS = (
    "grid_id",
    "population",
    "median_income",
    "crime_count",
    *LAYER_COUNTS,
    "crime_rate",
    "crime_lag1_mean",
)


def require_columns(df: DataFrame, required_columns: Iterable[str], name: str) -> None:
    """Raise ValueError listing any missing required columns, sorted. Matching is case-sensitive."""
    missing_columns = sorted(set(required_columns).difference(df.columns))
    if missing_columns:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing_columns)}")


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(columns: Iterable[str], base_name: str) -> str:
    """Return a temporary column name that does not collide with ``columns``, ignoring case."""
    existing_names = {column.lower() for column in columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
