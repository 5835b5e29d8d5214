"""Test helpers for building small inputs and comparing DataFrames."""

import uuid
from contextlib import contextmanager
from functools import cache
from types import SimpleNamespace

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from arearisk.models.design import FULL_DATA_SPLIT, Design
from arearisk.operators.cleaning import parse_units
from arearisk.runtime import create_literal_df
from arearisk.sources.tables import CITY_TABLES

UNIT_SCHEMA = (
    "fid long, grid_id string, population double, median_income double, geometry string"
)


@cache
def run_duckdb_query(folder: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement in DuckDB against the Parquet tables in the folder."""
    with duckdb.connect() as connection:
        for name in (*CITY_TABLES, "incident_revisions"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pandas()


def as_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles within the tolerance."""
    actual, expected = as_pandas(actual), as_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual,
        expected,
        check_dtype=False,
        check_exact=False,
        rtol=tolerance,
        atol=tolerance,
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_wkt(polygons) -> str:
    """Format vertices, nested by polygon and ring, as MULTIPOLYGON WKT."""

    def format_coordinates(coordinates) -> str:
        if hasattr(coordinates[0], "__len__"):
            return f"({', '.join(map(format_coordinates, coordinates))})"
        return f"{float(coordinates[0])!r} {float(coordinates[1])!r}"

    return f"MULTIPOLYGON {format_coordinates(polygons)}"


def box(west, south, east, north) -> list[tuple]:
    """Return a bounding box as a closed, counter-clockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_units_df(spark, geometries, grid_ids=None) -> DataFrame:
    """Build a DataFrame of parsed units from WKT geometries, with fids starting at 0."""
    grid_ids = grid_ids or [f"{fid:03d}" for fid in range(len(geometries))]
    rows = [
        (fid, grid_ids[fid], 1000.0, 50000.0, wkt) for fid, wkt in enumerate(geometries)
    ]
    return parse_units(create_literal_df(spark, rows, UNIT_SCHEMA))


def make_design(
    spark, pdf: pd.DataFrame, features, splits=(FULL_DATA_SPLIT,)
) -> Design:
    """Fit a ``Design`` on a small pandas DataFrame whose target column is ``y``."""
    return Design.fit(
        spark.createDataFrame(pdf).coalesce(2).checkpoint(), splits, features, "y"
    )


@contextmanager
def track_job_metrics(spark):
    """Yield an object that, on exit, holds the block's Spark job count and shuffle write metrics."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = list(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    # In a long session Spark evicts skipped stages immediately. Every stage that ran must be present.
    assert len(stage_ids) - len(stages) <= sum(
        store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    metrics.jobs = len(job_ids)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)


def fail_on_call(call_number: int, func):
    """Wrap a function to raise ``InterruptedError`` on the given call. ``calls`` holds the call count."""

    def wrapper(*args, **kwargs):
        wrapper.calls += 1
        if wrapper.calls == call_number:
            raise InterruptedError
        return func(*args, **kwargs)

    wrapper.calls = 0
    return wrapper
