"""Aggregate points by unit ID without join fan-out from duplicate shapes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arearisk.functions.shapes import digest
from arearisk.operators.skew import BROADCAST_BYTES, LookupTable
from arearisk.operators.spatial_join import ShapeIndex
from arearisk.runtime import materialise
from arearisk.schema import POINT_COLUMNS

# Non-overlapping shapes never produce this many tiles in one cell.
_MAX_CELL_DENSITY = 256


@dataclass(frozen=True)
class UnitIndex:
    """A spatial index of deduplicated unit shapes, with each shape's row count in ``copies``.

    Rows with the same ID and shape are indexed once, by ``grid_id``. If many different IDs share
    one shape, such as a placeholder polygon, each distinct shape is indexed once by ``shape_id``
    instead, and ``owners`` maps the per-shape sums back to the IDs.
    """

    shapes: ShapeIndex
    owners: DataFrame | None = None

    @classmethod
    def build(
        cls, units: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> "UnitIndex":
        """Index the units with a non-null grid_id."""
        grouped = units.filter("grid_id IS NOT NULL").groupBy("grid_id", "shape")
        unit_shapes_df = grouped.agg(expr("count(*) AS copies"))
        index_by_id = ShapeIndex.build(unit_shapes_df, broadcast_bytes=broadcast_bytes)
        if index_by_id.crowding <= _MAX_CELL_DENSITY:
            return cls(index_by_id)
        unit_shapes_df = materialise(
            unit_shapes_df.withColumn("shape_id", digest("shape"))
        )
        distinct_shapes_df = unit_shapes_df.groupBy("shape_id", "shape").agg(
            expr("sum(copies) AS copies")
        )
        return cls(
            ShapeIndex.build(distinct_shapes_df, broadcast_bytes=broadcast_bytes),
            unit_shapes_df.drop("shape"),
        )

    def total(
        self,
        points: DataFrame,
        weights: Mapping[str, str],
        keys: Sequence[str] = (),
        predicate: str = "within",
        sketches: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Sum each named SQL weight over matching (point, unit row) pairs, by grid_id and ``keys``.

        ``sketches`` defines HyperLogLog aggregates over the same points. ``keys`` may include the
        point's ``position`` in the unit. If the join needs a shuffle, the points are materialised
        with their weights so that they are read and shuffled only once; the join salts hot
        locations. Duplicate points are pre-aggregated only when sketches are requested.
        """
        sketches = sketches or {}
        merge_exprs = {name: name for name in weights}, {
            n: f"hll_union_agg({n})" for n in sketches
        }
        if self.shapes.shuffled_sizes:
            point_keys = [*(key for key in keys if key != "position"), *POINT_COLUMNS]
            weighted_df = points.selectExpr(
                *point_keys, *(f"{sql} AS {n}" for n, sql in weights.items())
            )
            prepared_df = (
                _aggregate(points, point_keys, "1", weights, sketches)
                if sketches
                else weighted_df
            )
            points = materialise(prepared_df)
            weights, sketches = merge_exprs
        joined_df = self.shapes.join(points, predicate)
        if self.owners is not None:
            shape_totals_df = _aggregate(
                joined_df, ["shape_id", *keys], "1", weights, sketches
            )
            joined_df = LookupTable(shape_totals_df, ["shape_id"]).onto(self.owners)
            weights, sketches = merge_exprs
        return _aggregate(joined_df, ["grid_id", *keys], "copies", weights, sketches)


def _aggregate(
    df: DataFrame,
    keys: Sequence[str],
    multiplier: str,
    weights: Mapping[str, str],
    sketches: Mapping[str, str],
) -> DataFrame:
    agg_exprs = {
        name: f"sum({multiplier} * ({weight}))" for name, weight in weights.items()
    } | sketches
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
