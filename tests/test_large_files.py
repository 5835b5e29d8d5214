"""Tests that chunked reads match whole-file reads. All file contents are synthetic."""

import csv
import gzip
import io
import json
import random

import pandas as pd
import pytest

from arearisk.__main__ import main
from arearisk.plans.ingest import ingest
from arearisk.queries.counts_sql import FEATURE_TABLE
from arearisk.runtime import create_literal_df
from arearisk.schema import FEATURE_TABLE_COLUMNS
from arearisk.sources.storage import latest_version
from arearisk.sources.tables import CITY_TABLES
from tests.boundary_files import make_geojson
from tests.support import assert_same_rows, box, run_duckdb_query, to_sorted_tuples

BOM = "\N{BYTE ORDER MARK}"


def write_files(spark, folder, contents):
    """Write the files and return a DataFrame with the path and full content of each non-empty one."""
    rows = []
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        rows += [(f"file:{folder / name}", (folder / name).read_bytes())] * bool(
            content
        )
    return create_literal_df(spark, rows, "file_path string, content binary")


def assert_evenly_partitioned(chunks_df, max_bytes):
    partition_count_expr = "count(DISTINCT task)"
    sizes_df = chunks_df.selectExpr(
        "spark_partition_id() AS task", "length(content) AS size"
    )
    ((num_partitions, max_chunk_size),) = to_sorted_tuples(
        sizes_df, partition_count_expr, "max(size)"
    )
    assert num_partitions > 1 and max_chunk_size < max_bytes


@pytest.fixture(scope="module")
def city_files(small_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("city")
    for name in CITY_TABLES:
        table = pd.read_parquet(f"{small_tables}/{name}.parquet")
        table.to_csv(folder / f"{name}.csv", index=False)
    return [f"{folder}/{name}.csv" for name in CITY_TABLES]


def assert_is_feature_table(actual_df, tables):
    columns = list(FEATURE_TABLE_COLUMNS)
    assert_same_rows(
        actual_df.select(columns), run_duckdb_query(tables, FEATURE_TABLE)[columns]
    )
    assert not actual_df.where("shape IS NOT NULL").isEmpty()


def test_cli_builds_feature_table(spark, small_tables, city_files, tmp_path):
    option_names = [
        name.removeprefix("spatial_").replace("_", "-") for name in CITY_TABLES
    ]
    input_args = [
        f"--{name}={path}" for name, path in zip(option_names, city_files, strict=True)
    ]
    main(["features", *input_args, "--lag", "--standard-dates", f"--output={tmp_path}"])
    features_df = spark.read.parquet(latest_version(spark, f"{tmp_path}/features"))
    assert_is_feature_table(features_df, small_tables)


@pytest.mark.parametrize(
    ("place", "name", "content", "message"),
    [
        (
            0,
            "crime.csv",
            "lat,lon,crime_type,location_desc\n",
            "columns: crime_id, date",
        ),
        (1, "bars.csv", "", "columns: lat, lon"),
        (4, "units.json", make_geojson(None, grid_id="1"), "median_income,population"),
        (4, "units.csv", "", "no units"),
    ],
)
def test_ingest_fails_on_missing_required_columns(
    spark, small_tables, tmp_path, place, name, content, message
):
    (tmp_path / name).write_text(content)
    paths = [f"{small_tables}/{table}.parquet" for table in CITY_TABLES]
    paths[place] = f"{tmp_path}/{name}"
    with pytest.raises(ValueError, match=message):
        ingest(spark, *paths, f"{tmp_path}/out")
