"""Find pairs of units whose interiors overlap.

Two shapes are compared only within the grid cells they share, using the few edges in their tiles.
These edges decompose the intersection of the tiles' bounding boxes into trapezoids, each entirely
inside or outside either shape. The shapes overlap if any trapezoid's midpoint is inside both. This
handles identical shapes, enclaves, shared edges and self-intersecting rings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arearisk.functions.shapes import digest
from arearisk.functions.values import prevent_recomputation, sql_doubles
from arearisk.operators.skew import join_in_blocks
from arearisk.operators.tiles import CELL_COLUMNS, INSIDE, tile_shapes, position_sql
from arearisk.runtime import materialise, materialise_with_metrics, compute_num_tasks

# Trapezoids thinner than this many degrees are rounding noise between coincident edges.
_SLIVER_TOLERANCE = 1e-11

# Orientation tests for whether edges e and f cross between their endpoints, and at which y.
_ORIENTATION_EXPRS = [
    f"(({p}.x2 - {p}.x1) * ({q}.y{end} - {p}.y1) - ({p}.y2 - {p}.y1) * ({q}.x{end} - {p}.x1))"
    for p, q in ("ef", "fe")
    for end in (1, 2)
]
_EDGES_CROSS_SQL = f"""e.y1 < f.y2 AND f.y1 < e.y2
    AND {_ORIENTATION_EXPRS[0]} * {_ORIENTATION_EXPRS[1]} < 0 AND {_ORIENTATION_EXPRS[2]} * {_ORIENTATION_EXPRS[3]} < 0"""
_INTERSECTION_Y_SQL = f"f.y1 + (f.y2 - f.y1) * {_ORIENTATION_EXPRS[0]} / ({_ORIENTATION_EXPRS[0]} - {_ORIENTATION_EXPRS[1]})"

# The distinct edges that enter the shared bounding box, plus the box's west and east sides.
_EDGES_SQL = """array_union(
    transform(
        filter(flatten(flatten(concat(a.tile_polygons, b.tile_polygons)).edges), e ->
            e.y2 > south AND e.y1 < north
            AND greatest(e.x1, e.x2) > west AND least(e.x1, e.x2) < east),
        e -> named_struct('x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2)),
    transform(array(west, east), x -> named_struct('x1', x, 'y1', south, 'x2', x, 'y2', north)))"""

_EVENT_YS_SQL = f"""array_sort(array_distinct(filter(
    concat(edges.y1, edges.y2, flatten(transform(edges, (e, no) ->
        transform(filter(slice(edges, 1, no), f -> {_EDGES_CROSS_SQL}), f -> {_INTERSECTION_Y_SQL})))),
    y -> y >= south AND y <= north)))"""


def _middles(values: str) -> str:
    """Return SQL for the midpoints of a sorted array's gaps wider than ``_SLIVER_TOLERANCE``."""
    return f"""array_compact(transform({values}, (v, no) ->
        IF(get({values}, no + 1) - v > {_SLIVER_TOLERANCE}, (v + get({values}, no + 1)) / 2, NULL)))"""


_SCANLINE_XS_SQL = """sort_array(filter(
    transform(filter(edges, e -> e.y1 < y AND y < e.y2),
              e -> e.x1 + (y - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1)),
    cut -> cut >= west AND cut <= east))"""

_INTERIORS_OVERLAP_SQL = f"""exists({_middles("heights")}, y -> exists(array({_SCANLINE_XS_SQL}), cuts ->
    exists({_middles("cuts")}, x ->
        {position_sql("x", "y", "a.tile_polygons")} = {INSIDE}
        AND {position_sql("x", "y", "b.tile_polygons")} = {INSIDE})))"""


def _find_overlapping_shapes(shapes: DataFrame) -> DataFrame:
    """Return distinct overlapping ``shape_id`` pairs. A duplicated shape is paired with itself."""
    tiles_df, metrics = materialise_with_metrics(
        tile_shapes(shapes), sizes="collect_set(cell_size)", tiles="count(*)"
    )
    cell_sizes_sql = sql_doubles(metrics["sizes"] or [1])
    # Match each tile against tiles in its own cell and in that cell's ancestors on coarser grids.
    finer_df = (
        tiles_df.selectExpr("struct(*) AS a", f"explode({cell_sizes_sql}) AS size")
        .filter("size >= a.cell_size")
        .selectExpr(
            "a",
            "size AS cell_size",
            "floor(a.cell_x * a.cell_size / size) AS cell_x",
            "floor(a.cell_y * a.cell_size / size) AS cell_y",
        )
    )
    coarser_df = tiles_df.selectExpr("struct(*) AS b", *CELL_COLUMNS)
    num_tasks = compute_num_tasks(
        tiles_df.sparkSession, metrics["tiles"], least=500, most=100_000
    )
    return (
        join_in_blocks(finer_df, coarser_df, CELL_COLUMNS, "b.shape_id")
        .filter("""a.cell_size < b.cell_size OR a.shape_id < b.shape_id
               OR (a.shape_id = b.shape_id AND a.copies > 1)""")
        .selectExpr(
            "a",
            "b",
            "greatest(a.tile_west, b.tile_west) AS west",
            "greatest(a.tile_south, b.tile_south) AS south",
            "least(a.tile_east, b.tile_east) AS east",
            "least(a.tile_north, b.tile_north) AS north",
        )
        .filter("west < east AND south < north")
        .repartition(num_tasks)
        .selectExpr("*", f"{_EDGES_SQL} AS edges")
        .selectExpr("*", f"{_EVENT_YS_SQL} AS heights")
        .withColumn("hit", prevent_recomputation(expr(_INTERIORS_OVERLAP_SQL)))
        .filter("hit")
        .selectExpr("a.shape_id AS shape_a", "b.shape_id AS shape_b")
        .distinct()
    )


def find_overlapping_pairs(units: DataFrame) -> DataFrame:
    """Return one row per pair of unit rows whose interiors overlap, with ``fid_a`` < ``fid_b``.

    Shapes are deduplicated before comparison and then joined back to their rows. Pairs from a
    skewed cell or a heavily duplicated shape are distributed across tasks.
    """
    shapes_df = units.select(
        "fid", "grid_id", "shape", digest("shape").alias("shape_id")
    )
    shapes_df = materialise(shapes_df).filter("shape IS NOT NULL")
    distinct_shapes_df = shapes_df.groupBy("shape_id", "shape").agg(
        expr("count(*) AS copies")
    )
    pairs_df = _find_overlapping_shapes(distinct_shapes_df)
    for side in "ab":
        members_df = shapes_df.selectExpr(
            f"shape_id AS shape_{side}", f"struct(fid, grid_id) AS {side}"
        )
        pairs_df = join_in_blocks(
            pairs_df, members_df, [f"shape_{side}"], f"{side}.fid"
        )
    return (
        pairs_df.filter("shape_a <> shape_b OR a.fid < b.fid")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .selectExpr(
            "a.fid AS fid_a",
            "b.fid AS fid_b",
            "a.grid_id AS grid_id_a",
            "b.grid_id AS grid_id_b",
        )
    )
