"""Split shapes into grid tiles so that spatial queries become equi-joins on a cell.

A tile represents one shape within one cell. It stores only the edges near that cell, plus one
parity bit per ring that summarises all other edges. A point test therefore checks only a few edges,
even for a district with thousands of vertices, and none for cells in the shape's interior.

The test uses ray casting: it counts a ring's crossings of a ray running east from the point. An
edge entirely east of the cell's grid column is crossed when exactly one endpoint is north of the
point. Consecutive edges share endpoints, so these terms cancel except at endpoints shared with an
edge that extends into the column. Those edges store the remaining parity: in ``under`` and
``beside`` if they are near the cell, or in the ring's ``start`` bit if they are entirely north of
it. Coordinates are never clipped or rounded.
"""

from pyspark.sql import DataFrame

from arearisk.runtime import materialise_with_metrics, compute_num_tasks

CELL_COLUMNS = ("cell_x", "cell_y", "cell_size")
TILE_COLUMNS = (
    *CELL_COLUMNS,
    "tile_west",
    "tile_south",
    "tile_east",
    "tile_north",
    "tile_polygons",
)
EDGE_FIELDS = ("x1", "y1", "x2", "y2", "under", "beside")

# Possible results of the ``position_sql`` expression.
OUTSIDE, INSIDE, ON_BOUNDARY = 0, 1, 2

# Each grid's cells are 2**6 times as wide as those of the next finer grid. A shape is assigned to
# the grid closest to its own resolution, which bounds both tiles per shape and tiles per cell.
_LOG2_GRID_STEP = 6
_VERTICES_PER_TILE = 8

_BBOXES_SQL = """transform(transform(shape.polygons, rings -> flatten(rings)), v -> named_struct(
    'west', array_min(v.x), 'south', array_min(v.y),
    'east', array_max(v.x), 'north', array_max(v.y)))"""

# Log2 of the cell size that would give the shape about ``_VERTICES_PER_TILE`` vertices per tile.
_LOG2_RESOLUTION_SQL = f"""log2(
    aggregate(boxes, 0D, (side, b) ->
        least(hypot(side, greatest(b.east - b.west, b.north - b.south)), 1e306))
    / sqrt(greatest(vertex_count / {_VERTICES_PER_TILE}, 1)))"""

# Orient every edge northwards so that shapes sharing an edge get identical floating-point results.
_EDGES_SQL = """transform(shape.polygons, rings -> transform(rings, ring ->
    zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) ->
        IF(a.y <= b.y, named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y),
                       named_struct('x1', b.x, 'y1', b.y, 'x2', a.x, 'y2', a.y)))))"""

_COLUMN_EDGES_SQL = """transform(outline, rings -> transform(rings, edges ->
    filter(edges, e -> (e.x1 >= west OR e.x2 >= west) AND (e.x1 < east OR e.x2 < east))))"""

# A ring's state is 1 when it excludes the point: outside an exterior ring, or inside a hole.
_EXTENDS_EAST_SQL = "(e.x1 >= east OR e.x2 >= east)"
_TILE_RING_SQL = f"""named_struct(
    'start', (size(filter(edges, e -> e.y1 >= north AND {_EXTENDS_EAST_SQL})) + int(ring_no = 0)) % 2,
    'edges', transform(filter(edges, e -> e.y2 >= south AND e.y1 < north), e ->
        named_struct('x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2,
                     'under', int({_EXTENDS_EAST_SQL}), 'beside', int(e.x2 >= east))))"""

# Drop holes and polygons that do not intersect the cell.
_TILE_POLYGONS_SQL = f"""filter(
    transform(outline, rings -> filter(
        transform(rings, (edges, ring_no) -> {_TILE_RING_SQL}),
        (ring, ring_no) -> ring_no = 0 OR ring.start = 1 OR size(ring.edges) > 0)),
    rings -> exists(rings, ring -> size(ring.edges) > 0) OR array_max(rings.start) = 0)"""


def crossing_sql(x: str, y: str, prefix: str) -> str:
    """Build SQL for whether an edge flips its ring's state: 0 or 1, or null if the point is on it.

    ``prefix`` is prepended to each name in ``EDGE_FIELDS`` to reference the edge's fields.
    """
    x1, y1, x2, y2, under, beside = (prefix + field for field in EDGE_FIELDS)
    cross_lhs = f"({x2} - {x1}) * ({y} - {y1})"
    cross_rhs = f"({y2} - {y1}) * ({x} - {x1})"
    return f"""CASE
        WHEN {y} < {y1} THEN {under}
        WHEN {y} > {y2} THEN 0
        WHEN {cross_lhs} = {cross_rhs} AND ({x} - {x1}) * ({x} - {x2}) <= 0 THEN NULL
        WHEN {y} = {y2} THEN 0
        ELSE {beside} ^ int({cross_lhs} > {cross_rhs}) END"""


def position_sql(x: str, y: str, polygons: str = "tile_polygons") -> str:
    """Build SQL that classifies a point in the tile's cell as OUTSIDE, INSIDE or ON_BOUNDARY."""
    ring_state_sql = f"""coalesce(
        aggregate(ring.edges, ring.start, (state, e) -> state ^ {crossing_sql(x, y, "e.")}),
        {ON_BOUNDARY})"""
    return f"""least({ON_BOUNDARY}, aggregate({polygons}, {OUTSIDE}, (best, rings) -> greatest(
        best, 1 ^ aggregate(rings, 0, (worst, ring) -> greatest(worst, {ring_state_sql})))))"""


def _with_cell_size(shapes: DataFrame, log2_cell_size: int | None) -> DataFrame:
    """Drop null shapes and add per-polygon bounding ``boxes`` and the grid's ``cell_size``."""
    vertex_count_sql = "array_size(flatten(flatten(shape.polygons)))"
    shape_stats_df = shapes.selectExpr(
        "*", f"{_BBOXES_SQL} AS boxes", f"{vertex_count_sql} AS vertex_count"
    )
    shapes, metrics = materialise_with_metrics(
        shape_stats_df.selectExpr("*", f"{_LOG2_RESOLUTION_SQL} AS log2_grain"),
        vertices="sum(vertex_count)",
        typical="percentile_approx(log2_grain, 0.5, 100)",
    )
    log2_main_size = (
        round(metrics["typical"] or 0) if log2_cell_size is None else log2_cell_size
    )
    grid_level_sql = (
        f"coalesce(rint((log2_grain - {log2_main_size}) / {_LOG2_GRID_STEP}), 0)"
    )
    num_tasks = compute_num_tasks(
        shapes.sparkSession, metrics["vertices"] or 0, least=5_000, most=1_000_000
    )
    if 2 * shapes.rdd.getNumPartitions() <= num_tasks:
        shapes = shapes.repartition(num_tasks)
    cell_size_sql = (
        f"pow(2, least({log2_main_size} + {_LOG2_GRID_STEP} * {grid_level_sql}, 1020))"
    )
    return shapes.filter("shape IS NOT NULL").selectExpr(
        "*", f"{cell_size_sql} AS cell_size"
    )


def _explode_strips_sql(index_column: str, low: str, high: str) -> str:
    """Build SQL that emits the index and bounds of each grid column or row the boxes overlap."""
    indices_sql = f"""array_distinct(flatten(transform(boxes, b ->
        sequence(floor(b.{low} / cell_size), floor(b.{high} / cell_size)))))"""
    strips_sql = f"transform({indices_sql}, no -> struct(no, no * cell_size, (no + 1D) * cell_size))"
    return f"inline({strips_sql}) AS ({index_column}, {low}, {high})"


def tile_shapes(shapes: DataFrame, log2_cell_size: int | None = None) -> DataFrame:
    """Split each ``shape`` into tiles, returning the other columns followed by ``TILE_COLUMNS``.

    The main grid is sized for the median shape unless ``log2_cell_size`` is given. Cell sizes are
    powers of two, so coordinates map to cells without rounding error.
    """
    passthrough_columns = [f"`{name}`" for name in shapes.columns if name != "shape"]
    return (
        _with_cell_size(shapes, log2_cell_size)
        .selectExpr(
            *passthrough_columns, "cell_size", "boxes", f"{_EDGES_SQL} AS outline"
        )
        .selectExpr("*", _explode_strips_sql("cell_x", "west", "east"))
        .selectExpr(
            "* EXCEPT (boxes, outline)",
            "filter(boxes, b -> b.east >= west AND b.west < east) AS boxes",
            f"{_COLUMN_EDGES_SQL} AS outline",
        )
        .selectExpr("*", _explode_strips_sql("cell_y", "south", "north"))
        .selectExpr(
            *passthrough_columns,
            *CELL_COLUMNS,
            "greatest(array_min(boxes.west), west) AS tile_west",
            "greatest(array_min(boxes.south), south) AS tile_south",
            "least(array_max(boxes.east), east) AS tile_east",
            "least(array_max(boxes.north), north) AS tile_north",
            f"explode(array({_TILE_POLYGONS_SQL})) AS tile_polygons",
        )
        .filter("size(tile_polygons) > 0")
    )
