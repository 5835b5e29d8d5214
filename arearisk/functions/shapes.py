"""Polygon shapes as nested Spark values, and the expressions that parse and measure them.

A shape is a struct of ``kind`` ('Polygon' or 'MultiPolygon') and ``polygons``. A polygon is a list
of closed rings: the exterior ring, then the holes, in any winding order. Anything other than a
well-formed, non-empty polygonal geometry is represented as null.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from arearisk.functions.values import DECIMAL_PATTERN

_VERTEX_PATTERN = rf"\s*+{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}\s*+"


def _list_pattern(item: str) -> str:
    return rf"\s*+\({item}(?:,{item})*+\)\s*+"


_POLYGON_PATTERN = _list_pattern(_list_pattern(_VERTEX_PATTERN))
_POLYGON_WKT_PATTERN = rf"(?i)^\s*+(?:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON{_list_pattern(_POLYGON_PATTERN)})\z"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _validated_shape_sql(kind: str, polygons: str) -> str:
    """Build SQL for a shape, null unless every ring is closed with at least four finite vertices."""
    is_valid_ring = """size(ring) >= 4 AND get(ring, 0) = try_element_at(ring, -1)
        AND forall(ring, v -> abs(v.x) < double('inf') AND abs(v.y) < double('inf'))"""
    return _let_sql(
        "parsed",
        polygons,
        f"""IF(size(parsed) > 0
               AND forall(parsed, rings -> size(rings) > 0 AND forall(rings, ring -> {is_valid_ring})),
               named_struct('kind', {kind}, 'polygons', parsed), NULL)""",
    )


def from_wkt(text: str) -> Column:
    """Parse two-dimensional POLYGON or MULTIPOLYGON well-known text (WKT) into a shape."""
    polygons = rf"""transform(split({text}, r'\)\s*\)\s*,'), polygon ->
        transform(split(polygon, r'\)\s*,'), ring ->
            zip_with(regexp_extract_all(ring, r'[(,]\s*+({DECIMAL_PATTERN})'),
                     regexp_extract_all(ring, r'[\d.]\s++({DECIMAL_PATTERN})'),
                     (a, b) -> named_struct('x', double(a), 'y', double(b)))))"""
    kind = rf"IF({text} RLIKE r'(?i)^\s*MULTI', 'MultiPolygon', 'Polygon')"
    return expr(
        f"IF({text} RLIKE r'{_POLYGON_WKT_PATTERN}', {_validated_shape_sql(kind, polygons)}, NULL)"
    )


def from_positions(kind: str, positions: str) -> Column:
    """Build a shape from ``[x, y]`` positions nested by polygon and ring, dropping Z values."""
    polygons = f"""transform({positions}, rings -> transform(rings, ring ->
        transform(ring, v -> named_struct('x', get(v, 0), 'y', get(v, 1)))))"""
    return expr(_validated_shape_sql(kind, polygons))


def from_geojson(geometry: str) -> Column:
    """Parse a GeoJSON geometry struct of ``type`` and raw ``coordinates`` into a shape."""
    positions = f"""from_json(
        CASE {geometry}.type
            WHEN 'Polygon' THEN concat('[', {geometry}.coordinates, ']')
            WHEN 'MultiPolygon' THEN {geometry}.coordinates END,
        'array<array<array<array<double>>>>')"""
    return from_positions(f"{geometry}.type", positions)


def to_geojson(shape: str) -> Column:
    """Convert a shape to a struct that Spark's JSON writer serializes as a GeoJSON geometry."""
    positions = f"""transform({shape}.polygons, rings ->
        transform(rings, ring -> transform(ring, v -> array(v.x, v.y))))"""
    coordinates = f"""IF({shape}.kind = 'Polygon',
        CAST({positions}[0] AS variant), CAST({positions} AS variant))"""
    return expr(f"""IF({shape} IS NULL, NULL,
               named_struct('type', {shape}.kind, 'coordinates', {coordinates}))""")


def digest(shape: str) -> Column:
    """Return the 32-byte SHA-256 hash of a shape, without normalizing its geometry."""
    return expr(f"unhex(sha2(to_json({shape}), 256))")


def centroid(shape: str) -> Column:
    """Return the area-weighted centroid as ``x`` and ``y``, or null unless the area is positive.

    Each ring is measured relative to its first vertex, because products of raw Mercator
    coordinates would lose most of their precision to cancellation.
    """
    a_x = "(ring[i - 1].x - ring[0].x)"
    a_y = "(ring[i - 1].y - ring[0].y)"
    b_x = "(ring[i].x - ring[0].x)"
    b_y = "(ring[i].y - ring[0].y)"
    cross = f"({a_x} * {b_y} - {b_x} * {a_y})"
    zero = "named_struct('area', 0D, 'x', 0D, 'y', 0D)"
    sign = "signum(m.area) * IF(ring_no = 0, 1, -1)"
    ring_moments = f"""aggregate(sequence(1, size(ring) - 1), {zero},
        (m, i) -> named_struct('area', m.area + {cross},
                               'x', m.x + {cross} * ({a_x} + {b_x}),
                               'y', m.y + {cross} * ({a_y} + {b_y})),
        m -> named_struct('area', {sign} * m.area,
                          'x', {sign} * (m.x / 3 + m.area * ring[0].x),
                          'y', {sign} * (m.y / 3 + m.area * ring[0].y)))"""
    return expr(f"""aggregate(
            flatten(transform({shape}.polygons, rings ->
                transform(rings, (ring, ring_no) -> {ring_moments}))),
            {zero},
            (m, part) -> named_struct('area', m.area + part.area,
                                      'x', m.x + part.x, 'y', m.y + part.y),
            m -> IF(m.area > 0 AND m.area < double('inf'),
                    named_struct('x', m.x / m.area, 'y', m.y / m.area), NULL))""")


def describe_shapes(units: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus each ``shape``'s polygon, hole and vertex counts and bounding box."""
    return units.withColumn(
        "corners", expr("flatten(flatten(shape.polygons))")
    ).selectExpr(
        *columns,
        "coalesce(array_size(shape.polygons), 0) AS polygons",
        "coalesce(array_size(flatten(shape.polygons)) - array_size(shape.polygons), 0) AS holes",
        "coalesce(array_size(corners), 0) AS vertices",
        "array_min(corners.x) AS min_lon",
        "array_min(corners.y) AS min_lat",
        "array_max(corners.x) AS max_lon",
        "array_max(corners.y) AS max_lat",
    )
