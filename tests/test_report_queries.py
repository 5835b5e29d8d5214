"""Test reports, graph diagnostics and approximate queries against NumPy reference results."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from arearisk.plans.forecast import forecast_next_month
from arearisk.queries import estimates, neighbours, reports
from arearisk.queries.counts_sql import CLEAN_INCIDENTS, LOCATED_INCIDENTS
from arearisk.queries.geometry_sql import (
    REPROJECTED_VERTICES,
    UNIT_ADJACENCY,
    UNIT_CENTROIDS,
    UNIT_SHAPES,
)
from arearisk.schema import FEATURES
from arearisk.sources.tables import read_city
from tests import plain_models as plain
from tests.support import as_pandas, assert_same_rows, run_duckdb_query

TOLERANCE = 1e-8


@pytest.fixture
def report(tables):
    return plain.build_linear_report(tables)


def assert_near_rank(estimate, values, probability):
    rank_tolerance = 0.001 * len(values) + 1
    assert (values < estimate - 1e-6).sum() <= probability * len(
        values
    ) + rank_tolerance
    assert (values <= estimate + 1e-6).sum() >= probability * len(
        values
    ) - rank_tolerance


def test_risk_report(spark, tables, report):
    assert_same_rows(reports.risk_report(spark, tables), report, TOLERANCE)


def test_risk_dashboard(spark, tables, report):
    filtered = report[report.population >= 1000]
    filtered = filtered.assign(high_risk=plain.flag_high_risk(filtered.predicted_risk))
    centre = (
        run_duckdb_query(tables, UNIT_CENTROIDS)
        .merge(filtered[["fid"]])
        .filter(regex="lon|lat")
        .mean()
    )
    series = filtered.melt(
        ["fid", "grid_id", "high_risk"], ["crime_rate", "predicted_risk"], "series"
    )
    expected = series[["fid", "grid_id", "series", "value", "high_risk"]].assign(
        selected_units=len(filtered),
        high_risk_units=filtered.high_risk.sum(),
        threshold=filtered.predicted_risk.quantile(0.8),
        centre_lon=centre.iloc[0],
        centre_lat=centre.iloc[1],
    )
    assert_same_rows(reports.risk_dashboard(spark, tables), expected, TOLERANCE)


def test_threshold_is_computed_after_population_filter(spark, tables, report):
    filtered = report[report.population >= 1000]
    expected = filtered[
        ["fid", "grid_id", "population", "crime_rate", "predicted_risk"]
    ].assign(
        default_threshold=filtered.predicted_risk.quantile(0.8),
        high_risk=plain.flag_high_risk(filtered.predicted_risk),
        high_risk_custom=(filtered.predicted_risk >= 30).astype(int),
    )
    assert_same_rows(reports.risk_report_filtered(spark, tables), expected, TOLERANCE)


def test_risk_summary(spark, tables, report):
    (summary,) = reports.risk_summary(spark, tables).collect()
    threshold = pytest.approx(report.predicted_risk.quantile(0.8))
    assert summary == (
        len(report),
        report.high_risk.sum(),
        threshold,
        int(report.population.max()),
    )


def test_risk_series(spark, tables, report):
    expected = report.melt(
        ["fid", "grid_id"], ["crime_rate", "predicted_risk"], "series"
    )
    assert_same_rows(reports.risk_series(spark, tables), expected, TOLERANCE)


def test_map_layer_preserves_all_vertices(spark, tables, report):
    layer = as_pandas(reports.risk_map_layer(spark, tables))
    expected = report.merge(run_duckdb_query(tables, UNIT_SHAPES).dropna(subset="kind"))
    assert_same_rows(
        layer.drop(columns="geometry_json"), expected[layer.columns[:-1]], TOLERANCE
    )
    layer_vertices = [
        (fid, polygon_idx, ring_idx, vertex_idx, *vertex)
        for fid, shape in zip(
            layer.fid, map(json.loads, layer.geometry_json), strict=True
        )
        for polygon_idx, rings in enumerate(
            [shape["coordinates"]]
            if shape["type"] == "Polygon"
            else shape["coordinates"]
        )
        for ring_idx, ring in enumerate(rings)
        for vertex_idx, vertex in enumerate(ring)
    ]
    expected_vertices = run_duckdb_query(tables, REPROJECTED_VERTICES).drop(
        columns=["x", "y"]
    )
    layer_vertices = pd.DataFrame(layer_vertices, columns=expected_vertices.columns)
    assert_same_rows(
        layer_vertices, expected_vertices[expected_vertices.fid.isin(layer.fid)]
    )


def test_population_sweep(spark, tables, report):
    expected = []
    for min_population in (0, 500, 1000, 2000, 5000, 10000):
        risks = report.predicted_risk[report.population >= min_population]
        expected.append(
            (
                min_population,
                len(risks),
                risks.quantile(0.8),
                plain.flag_high_risk(risks).sum(),
            )
        )
    actual_df = reports.population_sweep(spark, tables)
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), TOLERANCE
    )


def test_residual_autocorrelation(spark, tables, report):
    edges = run_duckdb_query(tables, UNIT_ADJACENCY)
    edges = edges[edges.fid.isin(report.fid) & edges.neighbour_fid.isin(report.fid)]
    report_by_fid = report.set_index("fid").eval(
        "residual = crime_rate - predicted_risk"
    )
    expected = []
    for variable in ("crime_rate", "residual"):
        z = report_by_fid[variable] - report_by_fid[variable].mean()
        cross_product_sum = z[edges.fid].to_numpy() @ z[edges.neighbour_fid].to_numpy()
        morans_i = len(z) / len(edges) * cross_product_sum / (z @ z)
        expected.append((variable, len(z), len(edges), morans_i))
    actual_df = neighbours.residual_autocorrelation(spark, tables)
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), TOLERANCE
    )


def test_high_risk_clusters(spark, tables, report):
    high_risk_units = report[report.high_risk == 1]
    components = {fid: {fid} for fid in high_risk_units.fid}
    for src, dst, _ in run_duckdb_query(tables, UNIT_ADJACENCY).itertuples(index=False):
        if src in components and dst in components:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    cluster_id = high_risk_units.fid.map(lambda fid: min(components[fid]))
    risks_by_cluster = high_risk_units.predicted_risk.groupby(cluster_id)
    expected = high_risk_units[["fid", "grid_id"]].assign(
        cluster_id=cluster_id,
        cluster_units=risks_by_cluster.transform("size"),
        cluster_risk=risks_by_cluster.transform("mean"),
    )
    assert_same_rows(neighbours.high_risk_clusters(spark, tables), expected, TOLERANCE)


def test_graph_forecast_beats_naive_baselines_on_holdout_month(spark, tables):
    forecast = as_pandas(neighbours.graph_network_forecast(spark, tables))
    assert len(forecast) == 2 * len(run_duckdb_query(tables, UNIT_SHAPES))
    assert (forecast.predicted > 0).all()
    holdout, next_month = (group for _, group in forecast.groupby("year_month"))
    assert next_month.actual.isna().all()
    mae = np.abs(holdout.actual - holdout.predicted).mean()
    assert mae < np.abs(holdout.actual - holdout.previous_count).mean()
    assert mae < np.abs(holdout.actual - holdout.actual.median()).mean()


def test_graph_forecast_beats_previous_month_baseline_on_rolling_origins(spark, tables):
    city = read_city(spark, tables)
    for month in (3, 6, 9):
        forecast_df = forecast_next_month(city, date(2023, 1, 1), date(2024, month, 1))
        holdout = as_pandas(forecast_df).dropna()
        mae = np.abs(holdout.actual - holdout.predicted).mean()
        assert mae < np.abs(holdout.actual - holdout.previous_count).mean()


def test_approx_risk_threshold(spark, tables, report):
    ((unit_count, threshold, flagged_count),) = estimates.approx_risk_threshold(
        spark, tables
    ).collect()
    assert unit_count == len(report)
    assert_near_rank(threshold, report.predicted_risk, 0.8)
    assert flagged_count == (report.predicted_risk >= threshold - 1e-9).sum()


def test_approx_feature_medians(spark, tables, report):
    medians = estimates.approx_feature_medians(spark, tables).collect()
    assert [row.feature for row in medians] == list(FEATURES)
    for feature, non_null_count, median in medians:
        assert non_null_count == report[feature].count()
        assert_near_rank(median, report[feature].dropna(), 0.5)


def test_approx_bin_edges(spark, tables, report):
    centroids = (
        run_duckdb_query(tables, UNIT_CENTROIDS)
        .merge(report[["fid"]])
        .dropna(subset="x")
    )
    edges = estimates.approx_bin_edges(spark, tables).collect()
    assert sorted(row[:2] for row in edges) == [
        (axis, i) for axis in "xy" for i in range(1, 5)
    ]
    for axis, edge_no, unit_count, edge in edges:
        assert unit_count == len(centroids)
        assert_near_rank(edge, centroids[axis], edge_no / 5)


def test_approx_distinct_incidents(spark, tables):
    actual = as_pandas(estimates.approx_distinct_incidents(spark, tables)).set_index(
        "grid_id"
    )
    ids_by_unit = (
        run_duckdb_query(tables, LOCATED_INCIDENTS).groupby("grid_id").crime_id
    )
    assert actual.crime_count.to_dict() == ids_by_unit.size().to_dict()
    abs_error = (actual.distinct_reports - ids_by_unit.nunique()).abs()
    assert (abs_error <= np.maximum(0.05 * ids_by_unit.nunique(), 1)).all()


def test_approx_hot_locations(spark, tables):
    incidents = run_duckdb_query(tables, CLEAN_INCIDENTS)
    counts = incidents.groupby(["lat", "lon"]).size().rename("estimated_count")
    expected = (
        counts[counts >= len(incidents) / 1000]
        .reset_index()
        .assign(total=len(incidents))
    )
    assert_same_rows(estimates.approx_hot_locations(spark, tables), expected)
