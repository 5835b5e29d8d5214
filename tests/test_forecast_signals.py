"""Tests for the graph forecast's features, checked against dense matrices, and their shuffle size."""

import numpy as np
import pytest

from arearisk.models import graph_forecast
from arearisk.runtime import create_literal_df
from arearisk.schema import FEATURES
from tests.support import as_pandas, track_job_metrics


@pytest.mark.parametrize("span", [7, 32])
def test_neighbour_aggregation_batches_months(spark, monkeypatch, span):
    monkeypatch.setattr(graph_forecast, "_SPAN_MONTHS", span)
    counts = np.random.default_rng(0).poisson(0.7, (40, 24))
    counts[:, 9] = counts[3] = 0
    rows = [
        (str(fid), month, int(n)) for (fid, month), n in np.ndenumerate(counts) if n
    ]
    monthly_df = create_literal_df(
        spark, rows, "grid_id string, month int, incidents long"
    ).coalesce(1)
    units_df = spark.range(40, numPartitions=1).selectExpr(
        "id AS fid", "string(id) AS grid_id", *(f"id AS {name}" for name in FEATURES)
    )
    ring_expr = "explode(array((fid + 1) % 39, (fid + 38) % 39)) AS neighbour_fid"
    edges_df = units_df.where("fid < 39").selectExpr("fid", ring_expr)
    totals = counts.sum(axis=0).tolist()
    with track_job_metrics(spark) as metrics:
        actual = as_pandas(
            graph_forecast._build_unit_month_features(
                units_df, monthly_df, edges_df, totals
            )
        )
    assert metrics.shuffled_rows < counts.size

    months = np.setdiff1d(range(1, 25), [9])
    normalised_adjacency = np.eye(40)
    normalised_adjacency[:39, :39] = (
        np.roll(np.eye(39), 1, 0) + np.roll(np.eye(39), -1, 0)
    ) / 2
    running_mean = (1 + counts.cumsum(axis=1)) / counts.any(axis=0).cumsum()
    actual = actual.sort_values(["fid", "month"])
    assert (
        actual.incidents.tolist()
        == np.pad(counts, ((0, 0), (0, 1)))[:, months].ravel().tolist()
    )
    for hop in range(3):
        for name, signal in (("previous", counts), ("usual", running_mean)):
            expected = (
                np.linalg.matrix_power(normalised_adjacency, hop)
                @ signal[:, months - 1]
            )
            assert actual[f"hop{hop}_{name}"].tolist() == pytest.approx(
                expected.ravel()
            )
