"""Test input scan counts and the distribution of skewed keys across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from arearisk.operators.features import count_incidents
from arearisk.operators.graph import build_adjacency
from arearisk.operators.overlap import find_overlapping_pairs
from arearisk.operators.skew import BROADCAST_BYTES, join_in_blocks
from arearisk.operators.unit_index import UnitIndex
from tests.support import box, to_sorted_tuples, make_units_df, to_wkt


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 5000, 0])
def test_points_are_scanned_once_with_two_cell_sizes(spark, broadcast_bytes):
    shapes = [to_wkt([[box(x, 0, x + 1, 1)]]) for x in range(50)] + [
        to_wkt([[box(25, 0, 75, 50)]])
    ]
    index = UnitIndex.build(make_units_df(spark, shapes), broadcast_bytes)
    assert len(index.shapes.cell_sizes) == 2
    positions_df = spark.range(1000).selectExpr("id % 100 + 0.5D AS lon", "0.5D AS lat")
    points_df, rows_read = with_read_counter(positions_df)
    joined_df = index.shapes.left_join(points_df, positions=positions_df)
    assert to_sorted_tuples(joined_df, "count(grid_id)", "count(*)") == [(1000, 1250)]
    assert rows_read.value == 1000
    assert to_sorted_tuples(count_incidents(points_df, index), "sum(crime_count)") == [
        (1000,)
    ]
    assert rows_read.value == 2000


def measure_task_skew(df):
    """Return the total row count and the fraction of rows in the largest partition."""
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return sum(partition_sizes), max(partition_sizes) / sum(partition_sizes)


def test_skewed_join_key_is_split_across_tasks(spark):
    left_df = spark.range(0, 3000, 1, 1).selectExpr("id DIV 3000 AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    pair_count, max_task_fraction = measure_task_skew(
        join_in_blocks(left_df, right_df, ["key"], "b")
    )
    assert pair_count == 3000 * 3000
    assert max_task_fraction < 0.35


def test_duplicate_polygons_produce_all_pairs_without_skew(spark):
    duplicates_df = make_units_df(
        spark, [to_wkt([[[(0, 0), (1, 0), (0, 1), (0, 0)]]])] * 3000
    )
    pair_count, max_task_fraction = measure_task_skew(
        find_overlapping_pairs(duplicates_df)
    )
    assert pair_count == 3000 * 2999 // 2
    assert max_task_fraction < 0.35
    edge_counts_df = (
        build_adjacency(duplicates_df.filter("fid < 600"))
        .groupBy("shared_vertices")
        .count()
    )
    assert to_sorted_tuples(edge_counts_df) == [(3, 600 * 599)]
