"""Queries that validate and load the delivered point files and boundary files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arearisk.functions.shapes import describe_shapes
from arearisk.queries.common import load_towns_from_files, build_area_features
from arearisk.runtime import run_concurrently, new_scratch_dir
from arearisk.sources.declared_systems import units_in_any_system
from arearisk.sources.delivery import list_rejected
from arearisk.sources.exports import write_table
from arearisk.sources.point_files import INCIDENT_LAYER, PointFiles, check_point_files
from arearisk.sources.tables import read_table
from arearisk.sources.unit_files import FORMATS, UnitFiles


def _store_with_rejected_files(
    df: DataFrame, rejected: DataFrame, table_name: str
) -> DataFrame:
    """Write the loaded rows as a table, alongside the list of rejected files."""
    spark = df.sparkSession
    output_dir = new_scratch_dir(spark, table_name)
    write_task = partial(write_table, df, f"{output_dir}/{table_name}")
    return run_concurrently(
        spark, [write_task, partial(list_rejected, rejected, output_dir)]
    )[0]


def _decode_unit_files(spark: SparkSession, sf_dir: str, *formats: str) -> UnitFiles:
    return UnitFiles.decode(read_table(spark, sf_dir, "unit_files"), formats or FORMATS)


def _store_units(units: DataFrame, rejected: DataFrame) -> DataFrame:
    stored = _store_with_rejected_files(units, rejected, "units")
    return describe_shapes(stored, *stored.drop("shape").columns)


def _load_units_by_format(spark: SparkSession, sf_dir: str, *formats: str) -> DataFrame:
    decoded = _decode_unit_files(spark, sf_dir, *formats)
    return _store_units(decoded.units(), decoded.rejected())


def point_file_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each point file for its required columns and count its records."""
    return check_point_files(read_table(spark, sf_dir, "point_files"))


def read_incident_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load cleaned, typed incidents from all accepted files, regardless of column order."""
    files = read_table(spark, sf_dir, "point_files")
    parsed = PointFiles.parse(files.filter(files["layer"] == INCIDENT_LAYER))
    return _store_with_rejected_files(
        parsed.incidents(), parsed.rejected(), "incidents"
    )


def infer_date_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each incident file's date order from its values and count the records that load."""
    files = read_table(spark, sf_dir, "point_files")
    parsed = PointFiles.parse(
        files.filter(files["layer"] == INCIDENT_LAYER), infer_date_order=True
    )
    _store_with_rejected_files(parsed.incidents(), parsed.rejected(), "incidents")
    return parsed.date_summary()


def read_layer_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all records from accepted bar, streetlight and vacant-building files, tagged by layer."""
    files = read_table(spark, sf_dir, "point_files")
    parsed = PointFiles.parse(files.filter(files["layer"] != INCIDENT_LAYER))
    list_rejected(parsed.rejected(), new_scratch_dir(spark, "layers"))
    return parsed.layer_points()


def unit_file_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each boundary file can be loaded, with the reason for any rejection."""
    return _decode_unit_files(spark, sf_dir).check()


def read_units_wkt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load units from CSV files with well-known text (WKT) polygons."""
    return _load_units_by_format(spark, sf_dir, "csv").drop("feature_no")


def read_units_geojson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load units from GeoJSON files, with coordinates in degrees."""
    return _load_units_by_format(spark, sf_dir, "geojson", "json")


def read_units_gpkg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load units from each GeoPackage's first feature layer, with coordinates in degrees."""
    return _load_units_by_format(spark, sf_dir, "gpkg")


def read_units_shp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load units from shapefiles and their sidecar files, with coordinates in degrees."""
    return _load_units_by_format(spark, sf_dir, "shp")


def read_units_any_crs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load units from all formats in degrees, reprojecting those in a local projected CRS."""
    return _store_units(*units_in_any_system(_decode_unit_files(spark, sf_dir)))


def feature_table_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the towns' feature table directly from the delivered files, with lag disabled."""
    towns, rejected = load_towns_from_files(spark, sf_dir)
    stored = _store_with_rejected_files(
        build_area_features(towns, use_lag=False), rejected, "feature_table"
    )
    return stored.drop("feature_no", "shape")
