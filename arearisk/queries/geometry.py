"""Queries on unit geometries."""

from pyspark.sql import DataFrame, SparkSession

from arearisk.functions.mercator import WGS84, WEB_MERCATOR, reproject_vertex
from arearisk.functions.shapes import centroid, describe_shapes
from arearisk.operators.folds import (
    assign_blocks,
    assign_folds,
    compute_fold_border_contact,
    with_projected_centroid,
)
from arearisk.operators.graph import build_adjacency
from arearisk.operators.overlap import find_overlapping_pairs
from arearisk.operators.risk import compute_mean_centre
from arearisk.queries.common import load_city_units


def unit_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unit's geometry type, polygon, hole and vertex counts, and bounding box."""
    return describe_shapes(
        load_city_units(spark, sf_dir), "fid", "grid_id", "shape.kind"
    )


def reproject_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every vertex of the source geometries, in degrees and in Web Mercator metres."""
    vertex_keys = ("fid", "polygon_no", "ring_no", "vertex_no")
    return (
        load_city_units(spark, sf_dir)
        .selectExpr("fid", "posexplode(shape.polygons) AS (polygon_no, rings)")
        .selectExpr(*vertex_keys[:2], "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(*vertex_keys[:3], "posexplode(ring) AS (vertex_no, vertex)")
        .withColumn("metres", reproject_vertex("vertex", WGS84, WEB_MERCATOR))
        .selectExpr(
            *vertex_keys, "vertex.x AS lon", "vertex.y AS lat", "metres.x", "metres.y"
        )
    )


def unit_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unit's centroid, in degrees for maps and in metres for spatial blocking."""
    units = with_projected_centroid(load_city_units(spark, sf_dir)).withColumn(
        "at", centroid("shape")
    )
    return units.selectExpr("fid", "grid_id", "at.x AS lon", "at.y AS lat", "x", "y")


def map_centre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean centre of the populated units, used to centre the map."""
    return compute_mean_centre(load_city_units(spark, sf_dir).filter("population > 0"))


def overlapping_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of overlapping units. Points in the overlap are double-counted."""
    return find_overlapping_pairs(load_city_units(spark, sf_dir))


def unit_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the symmetric adjacency graph of units with different grid_ids that share a vertex."""
    return build_adjacency(load_city_units(spark, sf_dir))


def spatial_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a spatial block to each unit with a crime rate."""
    units = with_projected_centroid(
        load_city_units(spark, sf_dir).filter("population <> 0")
    )
    return assign_blocks(units.select("fid", "grid_id", "x", "y"))


def group_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a cross-validation fold to each unit with a crime rate. No block spans two folds."""
    fold_assignments, _ = assign_folds(spatial_groups(spark, sf_dir))
    return fold_assignments.select("fid", "spatial_group", "group_size", "fold")


def fold_border_contact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure spatial separation by counting each fold's units that are adjacent to another fold."""
    return compute_fold_border_contact(
        group_folds(spark, sf_dir), unit_adjacency(spark, sf_dir)
    )
