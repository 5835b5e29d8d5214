"""Test the tiled spatial join and overlap detection against brute-force references."""

import math
import random

import pytest

from arearisk.operators.overlap import find_overlapping_pairs
from arearisk.operators.skew import BROADCAST_BYTES
from arearisk.operators.spatial_join import ShapeIndex
from arearisk.queries import counts, geometry
from arearisk.queries.common import load_city_units
from arearisk.runtime import create_literal_df
from tests.plain_geometry import shapes_overlap, locate_point, random_shape
from tests.support import box, to_sorted_tuples, make_units_df, to_wkt

POINT_SCHEMA = "no int, lon double, lat double"
POSITIONS_BY_PREDICATE = {
    "within": {"inside"},
    "touches": {"boundary"},
    "covered_by": {"inside", "boundary"},
}


@pytest.fixture(scope="module")
def scene(spark):
    """Return shapes of widely varying size, points on a finer grid, and each pair's spatial relation."""
    rng = random.Random(7)
    shapes = [
        random_shape(rng, rng.randint(-6, 2), rng.randint(-6, 2), 1) for _ in range(30)
    ]
    shapes += [random_shape(rng, -8, -8, 0.5, corners=60, side=32) for _ in range(3)]
    shapes += [random_shape(rng, -2048, -2048, 1024) for _ in range(3)]
    shapes += [random_shape(rng, 0, 0, 1 / 1024) for _ in range(3)]
    shapes += [
        [[box(0, 0, 1, 1)], [box(9000, 9000, 9001, 9001)]],
        [[[(2, 2)] * 4]],
        shapes[0],
    ]
    coords = [(x / 4, y / 4) for x in range(-26, 27) for y in range(-26, 27)]
    coords += [(x / 4096, y / 4096) for x in range(17) for y in range(17)]
    coords += [(9000.5, 9000.5), (1e15, -1e15), (-0.0, -0.0)]
    coords += [(0.25, 0.5)] * (len(coords) // 2)
    positions = {
        coord: [locate_point(coord, shape) for shape in shapes] for coord in set(coords)
    }
    pairs = [
        (i, *fid_position)
        for i, coord in enumerate(coords)
        for fid_position in enumerate(positions[coord])
    ]
    coords += [(None, 1.0), (math.nan, 0.5), (math.inf, 0.5), (1e308, 1e308)]
    points_df = create_literal_df(
        spark, [(i, *coord) for i, coord in enumerate(coords)], POINT_SCHEMA
    )
    units_df = make_units_df(spark, [*map(to_wkt, shapes), None]).select("fid", "shape")
    return units_df, points_df.repartition(4), pairs


@pytest.mark.parametrize(
    ("predicate", "log2_cell_size", "broadcast_bytes"),
    [
        ("within", None, BROADCAST_BYTES),
        ("touches", None, BROADCAST_BYTES),
        ("within", -1, BROADCAST_BYTES),
        ("covered_by", 0, BROADCAST_BYTES),
        ("within", 4, BROADCAST_BYTES),
        ("within", None, 0),
        ("within", None, 20_000),
    ],
)
def test_join_matches_brute_force(scene, predicate, log2_cell_size, broadcast_bytes):
    units_df, points_df, pairs = scene
    index = ShapeIndex.build(units_df, log2_cell_size, broadcast_bytes)
    assert len(index.cell_sizes) > 1
    assert bool(index.broadcast_sizes) == (broadcast_bytes > 0)
    assert (index.broadcast_sizes == index.cell_sizes) == (
        broadcast_bytes == BROADCAST_BYTES
    )
    expected = [
        (point_id, fid)
        for point_id, fid, position in pairs
        if position in POSITIONS_BY_PREDICATE[predicate]
    ]
    assert to_sorted_tuples(index.join(points_df, predicate), "no", "fid") == expected
    left_join_pairs = to_sorted_tuples(
        index.left_join(points_df, predicate), "no", "fid"
    )
    assert [pair for pair in left_join_pairs if pair[1] is not None] == expected
    unmatched_ids = set(range(points_df.count())) - {
        point_id for point_id, _ in expected
    }
    assert [point_id for point_id, fid in left_join_pairs if fid is None] == sorted(
        unmatched_ids
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_left_join_suffixes_conflicting_point_column(spark, broadcast_bytes):
    units_df = make_units_df(
        spark, [to_wkt([[box(0, 0, 2, 2)]]), to_wkt([[box(2, 0, 4, 2)]])]
    )
    index = ShapeIndex.build(
        units_df.select("grid_id", "shape"), broadcast_bytes=broadcast_bytes
    )
    rows = [("A-1", 1.0, 1.0), ("A-2", 2.0, 1.0)]
    joined_df = index.left_join(
        create_literal_df(spark, rows, "grid_id string, lon double, lat double")
    )
    assert to_sorted_tuples(joined_df, "grid_id_left", "grid_id") == [
        ("A-1", "000"),
        ("A-2", None),
    ]


@pytest.mark.parametrize(("partitions", "hot"), [(32, "0.5D"), (1, "0.5D + id / 1e6")])
def test_skewed_cell_is_split_across_tasks(spark, partitions, hot):
    units_df = make_units_df(
        spark, [to_wkt([[box(x, 0, x + 1, 1)]]) for x in range(100)]
    )
    index = ShapeIndex.build(units_df.select("fid", "shape"), broadcast_bytes=0)
    points_df = spark.range(0, 30_000, 1, partitions).selectExpr(
        f"IF(id % 2 = 0, {hot}, id % 99 + 1.5D) AS lon", "0.5D AS lat"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        task_ids_df = index.join(points_df).selectExpr(
            "fid", "spark_partition_id() AS task"
        )
        assert task_ids_df.filter("fid = 0").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_units_without_valid_geometry_match_no_points(spark):
    index = ShapeIndex.build(
        make_units_df(spark, [None, "POINT (1 1)"]).select("fid", "shape")
    )
    points_df = create_literal_df(spark, [(0, 1.0, 1.0)], POINT_SCHEMA)
    assert to_sorted_tuples(index.left_join(points_df), "no", "fid") == [(0, None)]
    with pytest.raises(ValueError, match="dwithin"):
        index.join(points_df, "dwithin")


def test_monthly_counts_plan_avoids_python_udfs_and_prunes_columns(
    spark, small_tables, capsys
):
    counts.monthly_counts(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<date:string,lat:double,lon:double>" in plan
    assert "LessThan(lat,Infinity)" in plan
    assert not any(
        slow_operator in plan
        for slow_operator in ("NestedLoop", "Cartesian", "Python", "Arrow")
    )


def reference_overlapping_pairs(shapes):
    bboxes = {}
    for fid, shape in shapes.items():
        xs, ys = zip(
            *(v for rings in shape for ring in rings for v in ring), strict=True
        )
        bboxes[fid] = (min(xs), min(ys), max(xs), max(ys))
    return sorted(
        (a, b)
        for a, bbox_a in bboxes.items()
        for b, bbox_b in bboxes.items()
        if a < b
        and all(
            bbox_a[axis] < bbox_b[axis + 2] and bbox_b[axis] < bbox_a[axis + 2]
            for axis in (0, 1)
        )
        and shapes_overlap(shapes[a], shapes[b])
    )


def test_random_shape_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    shapes = [random_shape(rng, *rng.choices(range(13), k=2), 1, 4) for _ in range(70)]
    shapes += [random_shape(rng, -512, -512, 256, 4), random_shape(rng, 5, 5, 1 / 512)]
    shapes.append(shapes[0])
    overlaps_df = find_overlapping_pairs(
        make_units_df(spark, list(map(to_wkt, shapes)))
    )
    assert to_sorted_tuples(
        overlaps_df, "fid_a", "fid_b"
    ) == reference_overlapping_pairs(dict(enumerate(shapes)))


def test_touching_shapes_do_not_overlap(spark):
    degenerate_polygon = [[[(20, 0), (21, 1), (22, 2), (20, 0)]]]
    shapes = [
        [[box(0, 0, 4, 4), box(1, 1, 2, 2)]],
        [[box(1, 1, 2, 2)[::-1]]],
        [[box(4, 1, 5, 2)]],
        [[box(4, 4, 5, 5)]],
        [[box(1, 1, 2, 2)]],
        [[box(5 - 1e-8, 1, 6, 2)]],
        [[[(10.1, 0.1), (10.7, 0.4), (10.1, 0.9), (10.1, 0.1)]]],
        [[[(10.1, 0.1), (10.3, 0.2), (10.7, 0.4), (10.7, 0.1), (10.1, 0.1)]]],
        degenerate_polygon,
        degenerate_polygon,
    ]
    overlaps_df = find_overlapping_pairs(
        make_units_df(spark, [*map(to_wkt, shapes), None, None])
    )
    assert to_sorted_tuples(overlaps_df) == [(1, 4, "001", "004"), (2, 5, "002", "005")]


def test_city_unit_overlaps_match_brute_force(spark, tables):
    shapes = dict(
        load_city_units(spark, tables)
        .select("fid", "shape.polygons")
        .dropna()
        .collect()
    )
    small_shapes = {
        fid: s for fid, s in shapes.items() if sum(len(r) for p in s for r in p) < 40
    }
    actual_pairs = to_sorted_tuples(
        geometry.overlapping_units(spark, tables), "fid_a", "fid_b"
    )
    small_shape_pairs = [
        (a, b) for a, b in actual_pairs if a in small_shapes and b in small_shapes
    ]
    assert small_shape_pairs == reference_overlapping_pairs(small_shapes)
    # Exact arithmetic is too slow for long rings, but a vertex strictly inside proves an overlap.
    for large_fid in shapes.keys() - small_shapes.keys():
        for fid, shape in small_shapes.items():
            if locate_point(shape[0][0][0], shapes[large_fid]) == "inside":
                assert (min(large_fid, fid), max(large_fid, fid)) in actual_pairs
