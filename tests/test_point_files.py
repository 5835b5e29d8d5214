"""Tests for reading source CSV files. All contents written here, including edge cases, are synthetic."""

import csv
import io
import random
from collections import Counter
from contextlib import suppress
from datetime import datetime

import pandas as pd

from arearisk.queries import files
from arearisk.runtime import create_literal_df
from arearisk.schema import INCIDENT_COLUMNS, POINT_COLUMNS
from tests.support import to_sorted_tuples

BOM = "\N{BYTE ORDER MARK}"


def make_point_files_df(spark, *contents, layer="crime"):
    rows = [(f"{index}.csv", layer, content) for index, content in enumerate(contents)]
    return create_literal_df(
        spark, rows, "file_path string, layer string, content string"
    )


def reference_parse_timestamp(text):
    with suppress(ValueError):
        return datetime.fromisoformat(text.strip()).replace(tzinfo=None)
    with suppress(ValueError):
        return datetime.strptime(text.strip(), "%m/%d/%Y %I:%M:%S %p")
    return None


def reference_parse_number(text):
    with suppress(ValueError):
        return float(text)
    return None


def test_point_file_parsing_matches_python_csv_reader(spark, tables):
    expected_checks = []
    layer_rows = Counter()
    incident_rows = Counter()
    for path, layer, content in pd.read_parquet(f"{tables}/point_files.parquet").values:
        reader = csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
        header, *records = [record for record in reader if record] or [[]]
        missing_columns = sorted(
            set(INCIDENT_COLUMNS if layer == "crime" else POINT_COLUMNS) - set(header)
        )
        expected_checks.append(
            (path, layer, not missing_columns, ",".join(missing_columns), len(records))
        )
        for record in [] if missing_columns else records:
            row = dict(zip(header, record, strict=False))
            lat, lon = (
                reference_parse_number(row.get(name, "")) for name in POINT_COLUMNS
            )
            if layer != "crime":
                layer_rows[path, layer, lat, lon] += 1
            elif None not in (
                lat,
                lon,
                timestamp := reference_parse_timestamp(row.get("date", "")),
            ):
                crime_id, crime_type, *_, location_desc = (
                    row.get(name) or None for name in INCIDENT_COLUMNS
                )
                incident_rows[
                    path, crime_id, crime_type, timestamp, lat, lon, location_desc
                ] += 1
    assert to_sorted_tuples(files.point_file_check(spark, tables)) == sorted(
        expected_checks
    )
    assert (
        Counter(to_sorted_tuples(files.read_layer_files(spark, tables))) == layer_rows
    )
    assert (
        Counter(to_sorted_tuples(files.read_incident_files(spark, tables)))
        == incident_rows
    )
