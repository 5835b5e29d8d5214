"""Tests for graph statistics with one hub adjacent to nearly all units, checked against dense matrices."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from arearisk.operators import graph
from arearisk.operators.skew import BROADCAST_BYTES, SaltedDataFrame
from arearisk.runtime import create_literal_df, with_sql_conf
from tests.support import to_sorted_tuples

NUM_UNITS = 300
VALUES = np.random.default_rng(3).lognormal(size=NUM_UNITS)
# Unit 0 is the hub. The last unit's only neighbour has no row, and the second-to-last is isolated.
PAIRS = [(0, fid) for fid in range(1, NUM_UNITS - 4)] + [
    (fid, fid + 1) for fid in range(2, 297, 7)
]
DANGLING_PAIRS = [(NUM_UNITS - 1, NUM_UNITS), (0, NUM_UNITS)]

parametrize_join_strategy = pytest.mark.parametrize(
    "most", [BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)


@pytest.fixture(scope="module")
def star(spark):
    symmetric_edges = [
        edge for pair in PAIRS + DANGLING_PAIRS for edge in (pair, pair[::-1])
    ]
    vertices_df = create_literal_df(spark, enumerate(VALUES), "fid long, value double")
    return vertices_df, create_literal_df(
        spark, symmetric_edges, "fid long, neighbour_fid long"
    )


@pytest.fixture(scope="module")
def matrix():
    adjacency = np.zeros((NUM_UNITS, NUM_UNITS))
    adjacency[tuple(zip(*PAIRS, strict=True))] = 1
    return adjacency + adjacency.T


@parametrize_join_strategy
def test_neighbour_means(star, matrix, most):
    result_df = graph.with_neighbour_means(
        *star, {"around": "value"}, broadcast_bytes=most
    )
    assert to_sorted_tuples(result_df, "fid", "neighbours", "around") == [
        (fid, row.sum(), pytest.approx(row @ VALUES / row.sum()) if row.any() else None)
        for fid, row in enumerate(matrix)
    ]


@parametrize_join_strategy
def test_smoothing(star, matrix, most):
    weights = matrix + np.diag(~matrix.any(axis=1))
    expected = VALUES
    for _ in range(9):
        expected = 0.3 * VALUES + 0.7 * (weights @ expected) / weights.sum(axis=1)
    result_df = graph.smooth_over_neighbours(
        *star, "value", steps=9, own_share=0.3, broadcast_bytes=most
    )
    assert [
        row[1] for row in to_sorted_tuples(result_df, "fid", "smoothed")
    ] == pytest.approx(expected, 1e-12)


@parametrize_join_strategy
def test_morans_i(star, matrix, most):
    z_scores = (VALUES - VALUES.mean()) / VALUES.std()
    expected = pytest.approx(z_scores @ matrix @ z_scores / matrix.sum())
    result_df = graph.morans_i(*star, ["value"], most)
    assert to_sorted_tuples(result_df) == [("value", NUM_UNITS, matrix.sum(), expected)]


@parametrize_join_strategy
def test_connected_components(star, most):
    actual = to_sorted_tuples(
        graph.connected_components(*star, most), "fid", "cluster_id"
    )
    assert [row[1] for row in actual] == [0] * (NUM_UNITS - 4) + [296, 296, 298, 299]


def test_salted_join_spreads_hub_edges_across_partitions(spark):
    skewed_df = spark.range(0, 80_000, 1, 2).selectExpr(
        "id AS fid", "id % 2 * id AS neighbour_fid"
    )
    edges_df = with_sql_conf(skewed_df, {"spark.sql.adaptive.enabled": False})
    joined_df = SaltedDataFrame(edges_df, ["neighbour_fid"]).join(
        edges_df.selectExpr("fid AS neighbour_fid")
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 0.35 * 80_000
