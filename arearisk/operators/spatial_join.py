"""Point-in-polygon join: an equi-join on grid cells, followed by an exact geometry test."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from arearisk.functions.values import prevent_recomputation, sql_doubles
from arearisk.operators.cleaning import HAS_VALID_COORDINATES
from arearisk.operators.skew import BROADCAST_BYTES, row_bytes_sql, build_salt_exprs
from arearisk.operators.tiles import (
    CELL_COLUMNS,
    EDGE_FIELDS,
    INSIDE,
    ON_BOUNDARY,
    TILE_COLUMNS,
    crossing_sql,
    tile_shapes,
    position_sql,
)
from arearisk.runtime import materialise_with_metrics
from arearisk.schema import POINT_COLUMNS, quote_identifier, require_columns

# The positions of a point relative to a shape that satisfy each predicate.
PREDICATES = {
    "within": (INSIDE,),
    "touches": (ON_BOUNDARY,),
    "intersects": (INSIDE, ON_BOUNDARY),
    "covered_by": (INSIDE, ON_BOUNDARY),
}

# Spark interprets higher-order array functions. Nearly all tiles are simple (one ring, few edges),
# so their edges are flattened into columns and tested within the join's whole-stage codegen. More
# edges would push the generated method past the JVM's 8,000-byte limit for JIT compilation.
_SIMPLE_TILE_EDGE_PREFIXES = tuple(f"tile_edge{i}_" for i in range(4))
_SIMPLE_TILE_COLUMNS = (
    "tile_start",
    *(prefix + field for prefix in _SIMPLE_TILE_EDGE_PREFIXES for field in EDGE_FIELDS),
)
_SIMPLE_TILE_CROSSINGS_SQL = " ^ ".join(
    crossing_sql("lon", "lat", prefix) for prefix in _SIMPLE_TILE_EDGE_PREFIXES
)
_SIMPLE_TILE_POSITION_SQL = f"""IF(tile_start IS NULL, NULL,
    coalesce(1 ^ tile_start ^ {_SIMPLE_TILE_CROSSINGS_SQL}, {ON_BOUNDARY}))"""
_GENERAL_POSITION_SQL = position_sql("lon", "lat")

_IN_TILE_BBOX_SQL = (
    "lon >= tile_west AND lon <= tile_east AND lat >= tile_south AND lat <= tile_north"
)
_TEMP_COLUMNS = (
    "point_grid",
    "point_key",
    "tile_key",
    *TILE_COLUMNS,
    *_SIMPLE_TILE_COLUMNS,
)

_TILE_BYTES_SQL = """256 + 64 * coalesce(array_size(flatten(tile_polygons))
    + array_size(flatten(flatten(tile_polygons).edges)), 0)"""


def predicate_sql(predicate: str, position: str = "position") -> str:
    """Build SQL that tests a position against the predicate. Raise if it is unsupported."""
    if predicate not in PREDICATES:
        raise ValueError(
            f"Unsupported predicate {predicate!r}: use one of {sorted(PREDICATES)}"
        )
    return f"{position} IN ({', '.join(map(str, PREDICATES[predicate]))})"


@dataclass(frozen=True)
class ShapeIndex:
    """A reusable spatial index for joining points to shapes.

    A point matches a shape in at most one cell, so pairs need no deduplication and duplicate
    points are preserved. Grids whose measured tile data is small are broadcast to avoid a shuffle.
    All other grids use a shuffle join with hot cells salted. ``cell_sizes`` lists the grids in
    descending order of tile data size.

    The join key is a 64-bit hash of the cell; the tile's bounding box check filters out hash
    collisions. ``crowding`` is the approximate maximum number of tiles in one cell.
    """

    tiles: DataFrame
    cell_sizes: tuple[float, ...]
    broadcast_sizes: tuple[float, ...]
    crowding: int

    @classmethod
    def build(
        cls,
        shapes: DataFrame,
        log2_cell_size: int | None = None,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> "ShapeIndex":
        """Index the ``shape`` column. All other columns of ``shapes`` appear in join results."""
        tiles = tile_shapes(shapes, log2_cell_size).selectExpr(
            "* EXCEPT (cell_x, cell_y)",
            f"xxhash64({', '.join(CELL_COLUMNS)}) AS tile_key",
        )
        total_bytes_sql = f"coalesce(sum({_TILE_BYTES_SQL} + {row_bytes_sql(shapes.drop('shape'))}), 0)"
        tiles, metrics = materialise_with_metrics(
            _flatten_simple_tiles(tiles),
            finest="coalesce(min(cell_size), 1)",
            coarsest="coalesce(max(cell_size), 1)",
            bytes=total_bytes_sql,
            crowding="coalesce(get(approx_top_k(tile_key, 1, 1000), 0).count, 0)",
        )
        bytes_by_grid = {metrics["finest"]: metrics["bytes"]}
        if metrics["finest"] < metrics["coarsest"]:
            bytes_by_grid = dict(
                tiles.groupBy("cell_size").agg(expr(total_bytes_sql)).collect()
            )
        cell_sizes = broadcast_sizes = tuple(
            sorted(bytes_by_grid, key=bytes_by_grid.get, reverse=True)
        )
        while sum(map(bytes_by_grid.get, broadcast_sizes)) > broadcast_bytes:
            broadcast_sizes = broadcast_sizes[1:]
        return cls(tiles, cell_sizes, broadcast_sizes, metrics["crowding"])

    @property
    def shuffled_sizes(self) -> tuple[float, ...]:
        """Cell sizes of the grids that are too large to broadcast."""
        return tuple(
            size for size in self.cell_sizes if size not in self.broadcast_sizes
        )

    def join(self, points: DataFrame, predicate: str = "within") -> DataFrame:
        """Return one row per point-shape pair that satisfies the predicate, with its ``position``.

        Point columns whose names collide with shape columns get the suffix ``_left``. If a grid is
        shuffled, ``points`` is scanned more than once, so materialise it first if it is expensive.
        """
        match_sql = predicate_sql(predicate)
        points = self._own_names(points).filter(HAS_VALID_COORDINATES)
        candidate_dfs = []
        for sizes in filter(None, (self.broadcast_sizes, self.shuffled_sizes)):
            keyed_df, tiles, join_condition = self._sides(
                _assign_grid_cells(points, sizes), sizes
            )
            # Recompute the join key from the coordinates to avoid shuffling the key column.
            size_sql = (
                sql_doubles(sizes[0])
                if len(sizes) == 1
                else f"{sql_doubles(sizes)}[point_grid]"
            )
            join_condition = join_condition.replace(
                "point_key", _cell_key_sql(size_sql)
            )
            candidate_dfs.append(
                keyed_df.join(tiles, expr(join_condition)).drop(
                    "point_salt", "tile_salt"
                )
            )
        return (
            reduce(DataFrame.union, candidate_dfs)
            .withColumn(
                "position", prevent_recomputation(expr(_SIMPLE_TILE_POSITION_SQL))
            )
            .withColumn(
                "position", expr(f"coalesce(position, {_GENERAL_POSITION_SQL})")
            )
            .filter(match_sql)
            .drop(*_TEMP_COLUMNS)
        )

    def left_join(
        self,
        points: DataFrame,
        predicate: str = "within",
        positions: DataFrame | None = None,
    ) -> DataFrame:
        """Return all matches, plus one row with null shape columns for each unmatched point.

        The join makes a single pass over the points. An unmatched point is represented by its row
        on the main grid, so the sparse grids are checked for matches first. Hot cells in a shuffled
        grid are detected from ``positions``, which can be any cheaper table with a similar
        coordinate distribution.
        """
        match_sql = predicate_sql(
            predicate, f"coalesce({_SIMPLE_TILE_POSITION_SQL}, {_GENERAL_POSITION_SQL})"
        )
        points = df = self._own_names(points)
        grid_filters = ["true"]
        for grid_index, size in enumerate(self.cell_sizes[1:], 1):
            df, tiles, join_condition = self._sides(
                _assign_grid_cells(df, [size]), [size], positions
            )
            exists_sql = f"EXISTS(SELECT 1 FROM {{tiles}} WHERE {join_condition} AND {match_sql}) AS on_grid{grid_index}"
            df = df.sparkSession.sql(
                f"SELECT *, {exists_sql} FROM {{rows}}", rows=df, tiles=tiles
            )
            df = df.drop(*_TEMP_COLUMNS, "point_salt")
            grid_filters.append(f"on_grid{grid_index}")
        df = _assign_grid_cells(df, self.cell_sizes).filter(
            f"array({', '.join(grid_filters)})[point_grid]"
        )
        df = df.withColumn("tile_match", lit(None))
        shape_attributes = struct(
            *(name for name in self.tiles.columns if name not in _TEMP_COLUMNS)
        )
        for sizes in filter(None, (self.broadcast_sizes, self.shuffled_sizes)):
            keyed_df, tiles, join_condition = self._sides(df, sizes, positions)
            joined_df = keyed_df.join(
                tiles, expr(f"{join_condition} AND {match_sql}"), "left"
            )
            match = coalesce(
                "tile_match", when(isnotnull("tile_key"), shape_attributes)
            )
            df = joined_df.withColumn("tile_match", match).select(
                *map(quote_identifier, df.columns)
            )
        sparse_match_sql = " OR ".join(["false", *grid_filters[1:]])
        result_df = df.filter(f"tile_match IS NOT NULL OR NOT ({sparse_match_sql})")
        return result_df.select(*map(quote_identifier, points.columns), "tile_match.*")

    def _own_names(self, points: DataFrame) -> DataFrame:
        require_columns(points, POINT_COLUMNS, "points")
        conflicting_columns = {*self.tiles.columns, "position"}.intersection(
            points.columns
        )
        return points.withColumnsRenamed(
            {name: f"{name}_left" for name in conflicting_columns}
        )

    def _sides(
        self,
        keyed_df: DataFrame,
        sizes: Sequence[float],
        positions: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame, str]:
        """Return the point side, tile side and SQL condition of the join for the given grids."""
        tiles = self.tiles.filter(f"array_contains({sql_doubles(sizes)}, cell_size)")
        join_condition = f"point_key = tile_key AND {_IN_TILE_BBOX_SQL}"
        if set(sizes) <= set(self.broadcast_sizes):
            return keyed_df, broadcast(tiles), join_condition
        proxy_df = None if positions is None else _assign_grid_cells(positions, sizes)
        salt_sql, explode_salts_sql = build_salt_exprs(
            keyed_df, "point_key", "tile_key", proxy_df
        )
        return (
            keyed_df.selectExpr("*", f"{salt_sql} AS point_salt"),
            tiles.selectExpr("*", f"{explode_salts_sql} AS tile_salt").hint("merge"),
            f"{join_condition} AND point_salt = tile_salt",
        )


def _cell_key_sql(size_sql: str) -> str:
    return f"xxhash64(floor(lon / {size_sql}), floor(lat / {size_sql}), {size_sql})"


def _assign_grid_cells(points: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """Explode each point into one row per grid, with the grid index and cell key."""
    cell_keys_sql = ", ".join(_cell_key_sql(sql_doubles(size)) for size in sizes)
    return points.selectExpr(
        "*", f"posexplode(array({cell_keys_sql})) AS (point_grid, point_key)"
    )


def _flatten_simple_tiles(tiles: DataFrame) -> DataFrame:
    """Flatten simple tiles' rings into columns, padding with no-op edges at infinite latitude."""
    is_simple_sql = f"""size(tile_polygons) = 1 AND size(tile_polygons[0]) = 1
        AND size(tile_polygons[0][0].edges) <= {len(_SIMPLE_TILE_EDGE_PREFIXES)}"""
    padding_edge = dict.fromkeys(EDGE_FIELDS, "0") | {"y1": "double('inf')"}
    edge_exprs = [
        f"coalesce(get(tile_ring.edges, {i}).{field}, {padding_edge[field]}) AS {prefix}{field}"
        for i, prefix in enumerate(_SIMPLE_TILE_EDGE_PREFIXES)
        for field in EDGE_FIELDS
    ]
    return tiles.selectExpr(
        "*", f"IF({is_simple_sql}, tile_polygons[0][0], NULL) AS tile_ring"
    ).selectExpr(
        "* EXCEPT (tile_polygons, tile_ring)",
        "IF(tile_ring IS NULL, tile_polygons, NULL) AS tile_polygons",
        "tile_ring.start AS tile_start",
        *edge_exprs,
    )
