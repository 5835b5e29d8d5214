"""Test boundary file I/O. All data written here, including malformed data, is synthetic."""

import json
import math
import struct
from collections import Counter

import pytest

from arearisk.queries import files
from arearisk.queries.common import load_towns_from_files
from arearisk.schema import LAYERS
from arearisk.sources.exports import read_geojson, write_geojson
from arearisk.sources.storage import latest_version
from tests.plain_geometry import locate_point
from tests.support import as_pandas, box, to_sorted_tuples, make_units_df, to_wkt

POLYGON_WITH_HOLE = [box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)]
ISLAND = [box(6, 0, 7, 1)[::-1]]


def test_geojson_export_writes_valid_part_files_and_supersedes_previous_version(
    spark, tmp_path
):
    high_precision_wkt = (
        "POLYGON ((0.1 1e-9, -179.99999999999997 0, 1 0.30000000000000004, 0.1 1e-9))"
    )
    units_df = make_units_df(
        spark, [to_wkt([POLYGON_WITH_HOLE, ISLAND]), high_precision_wkt, None] * 10
    )
    units_df = units_df.selectExpr("*", "double(NULL) AS gap")
    path = tmp_path / "layer"
    properties_schema = units_df.drop("shape").schema

    def read_latest_export():
        return read_geojson(spark, latest_version(spark, str(path)), properties_schema)

    path.mkdir()
    (path / "notes.txt").write_text("not the library's")
    write_geojson(units_df, str(path), file_bytes=2000)
    collections = [json.loads(file.read_text()) for file in path.glob("v0001/*.json")]
    assert len(collections) > 2
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    assert all(
        f["properties"]["gap"] is None
        for collection in collections
        for f in collection["features"]
    )
    assert to_sorted_tuples(
        read_latest_export(), *units_df.columns
    ) == to_sorted_tuples(units_df)
    (path / "v0002").mkdir()
    assert read_latest_export().count() == 30
    write_geojson(units_df.limit(0), str(path))
    assert [
        json.loads(file.read_text())["features"] for file in path.glob("v0003/*.json")
    ] == [[]]
    assert read_latest_export().isEmpty()
    assert (path / "notes.txt").exists()


def test_loaded_unit_counts_match_file_validation_report(spark, tables):
    validation = as_pandas(files.unit_file_check(spark, tables)).set_index("file_path")
    readers = (files.read_units_wkt, files.read_units_geojson)
    readers += (files.read_units_gpkg, files.read_units_shp)
    loaded_counts = Counter(
        row.file_path for reader in readers for row in reader(spark, tables).collect()
    )
    assert loaded_counts == validation.units[validation.status == "ok"].to_dict()
    assert (validation.status == "ok").groupby(validation.suffix).mean().drop(
        "kml"
    ).min() > 0.7


def test_reprojected_unit_bounds_cover_town_points_for_each_crs(spark, tables):
    units = as_pandas(files.read_units_any_crs(spark, tables))
    points = (
        as_pandas(files.read_layer_files(spark, tables))
        .dropna()
        .reset_index(names="point")
    )
    for pdf in (units, points):
        pdf["town"] = pdf.pop("file_path").str.rpartition("/")[0]
    pairs = points.merge(units, on="town")
    in_bbox = pairs.eval("min_lon <= lon <= max_lon and min_lat <= lat <= max_lat")
    coverage_by_crs = (
        in_bbox.groupby([pairs.source_crs, pairs.point])
        .any()
        .groupby("source_crs")
        .mean()
    )
    assert len(coverage_by_crs) == 3
    assert coverage_by_crs.min() > 0.9


def test_town_feature_table_counts_points_within_each_unit(spark, small_tables):
    towns, _ = load_towns_from_files(spark, small_tables)
    units = towns.units.collect()
    points = towns.incidents.selectExpr("'crime'", "lon", "lat").collect()
    points += towns.layer_points.select("layer", "lon", "lat").dropna().collect()
    expected_counts = Counter(
        (unit.grid_id, layer)
        for unit in units
        for layer, *coord in points
        if unit.shape and locate_point(coord, unit.shape.polygons) == "inside"
    )
    sources = ("crime", *LAYERS)
    features_df = files.feature_table_from_files(spark, small_tables)
    assert to_sorted_tuples(
        features_df, "grid_id", *(f"{source}_count" for source in sources)
    ) == sorted(
        (unit.grid_id, *(expected_counts[unit.grid_id, source] for source in sources))
        for unit in units
    )
    assert features_df.where("crime_lag1_mean IS NOT NULL").isEmpty()
