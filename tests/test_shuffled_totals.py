"""Test the shuffle cost of aggregating points when the units are too large to broadcast."""

from arearisk.operators.unit_index import UnitIndex
from tests.support import (
    box,
    to_sorted_tuples,
    make_units_df,
    track_job_metrics,
    to_wkt,
)


def test_points_are_shuffled_once(spark):
    units_df = make_units_df(spark, [to_wkt([[box(i, 0, i + 1, 1)]]) for i in range(4)])
    index = UnitIndex.build(units_df, broadcast_bytes=0)
    points_df = spark.range(20_000).selectExpr(
        "(id + 0.5D) / 5000 AS lon", "0.5D AS lat"
    )
    with track_job_metrics(spark) as metrics:
        totals = to_sorted_tuples(index.total(points_df, {"points": "2"}))
    assert totals == [(f"{i:03d}", 10_000) for i in range(4)]
    assert metrics.shuffled_rows < 21_000
