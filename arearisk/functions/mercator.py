"""Conversion between degrees (EPSG:4326) and Web Mercator metres (EPSG:3857)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"

# Radius of the sphere used by Web Mercator.
EARTH_RADIUS_METERS = 6378137


def _reproject_vertex_sql(vertex: str, source_crs: str, target_crs: str) -> str:
    for crs in (source_crs, target_crs):
        if crs not in (WGS84, WEB_MERCATOR):
            raise ValueError(f"Unsupported system {crs}: use {WGS84} or {WEB_MERCATOR}")
    if source_crs == target_crs:
        return vertex
    if target_crs == WEB_MERCATOR:
        return f"""IF(abs({vertex}.y) < 90, named_struct(
            'x', {EARTH_RADIUS_METERS} * radians({vertex}.x),
            'y', {EARTH_RADIUS_METERS} * ln(tan(pi() / 4 + radians({vertex}.y) / 2))), NULL)"""
    return f"""named_struct(
        'x', degrees({vertex}.x / {EARTH_RADIUS_METERS}),
        'y', degrees(2 * atan(exp({vertex}.y / {EARTH_RADIUS_METERS})) - pi() / 2))"""


def reproject_vertex(vertex: str, source_crs: str, target_crs: str) -> Column:
    """Reproject an ``x``, ``y`` struct. The poles are undefined in Web Mercator and become null."""
    return expr(_reproject_vertex_sql(vertex, source_crs, target_crs))


def reproject(shape: str, source_crs: str, target_crs: str) -> Column:
    """Reproject every vertex of a shape to the target CRS."""
    return expr(
        f"""IF({shape} IS NULL, NULL, named_struct('kind', {shape}.kind, 'polygons',
            transform({shape}.polygons, rings -> transform(rings, ring ->
                transform(ring, v -> {_reproject_vertex_sql("v", source_crs, target_crs)})))))"""
    )
