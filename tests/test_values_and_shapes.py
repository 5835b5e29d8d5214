"""Test value parsing and geometry measurements. The malformed input strings are synthetic."""

import math
from datetime import datetime

import pytest

from arearisk.functions.mercator import WGS84, WEB_MERCATOR, reproject
from arearisk.functions.shapes import centroid, describe_shapes, from_wkt
from arearisk.functions.values import parse_number, parse_timestamp
from arearisk.operators.cleaning import clean_incidents, parse_units, union_layers
from arearisk.operators.folds import with_projected_centroid
from arearisk.runtime import create_literal_df
from tests.support import box, to_sorted_tuples, make_units_df, to_wkt

DATE_CASES = {
    "2024-03-09": datetime(2024, 3, 9),
    "  2024-03-09 21:15:00 ": datetime(2024, 3, 9, 21, 15),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-09T21:15:00.25Z": datetime(2024, 3, 9, 21, 15, 0, 250000),
    "2024-03-31T23:15:00-09:00": datetime(2024, 3, 31, 23, 15),
    "1582-10-10": datetime(1582, 10, 10),
    "03/10/2024 02:30:00 AM": datetime(2024, 3, 10, 2, 30),
    " 12/09/2024 12:12:00 AM ": datetime(2024, 12, 9, 0, 12),
    "03/09/2024 12:15:00 PM": datetime(2024, 3, 9, 12, 15),
    "03/09/2024 09:12:00 PM": datetime(2024, 3, 9, 21, 12),
} | dict.fromkeys(
    [
        *(
            None,
            "",
            "unknown",
            "2024",
            "2024-03",
            "2024-3-9",
            "2023-02-29",
            "0000-01-01",
        ),
        *(
            "2024-03-09Z",
            "2024-03-09 21:15",
            "2024-03-09 24:00:00",
            "2024-03-09 23:59:60",
        ),
        *(
            "2024-03-09t21:15:00",
            "2024-03-09 21:15:00.1234567",
            "2024-03-09\n",
            "\t2024-03-09",
        ),
        *("31/01/2024 09:00:00 AM", "03/09/2024 13:00:00 PM", "03/09/2024 00:10:00 AM"),
        *("03/09/2024 09:15:00 pm", "03/09/2024", "202\N{FULLWIDTH DIGIT FOUR}-03-09"),
    ]
)

NUMBER_CASES = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, " 1e3 ": 1000.0} | dict.fromkeys(
    [None, "", "n/a", "NaN", "inf", "1e999", "1d", "0x1p3", "1,5", "****", "."]
)

SHAPE_CASES = {
    "POLYGON ((0 0, 1 0, 1 1, 0 0))": ("Polygon", 1, 0, 4),
    " polygon(( 0 0 ,1e0\t0,+1. .5,\n-0 0 ) ) ": ("Polygon", 1, 0, 4),
    "MultiPolygon (((0 0, 1 0, 1 0, 1 1, 0 0)))": ("MultiPolygon", 1, 0, 5),
    to_wkt([[box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(10, 0, 11, 1)]]): (
        "MultiPolygon",
        2,
        1,
        15,
    ),
} | dict.fromkeys(
    [
        *(None, "", "POLYGON EMPTY", "POINT (1 1)", "LINESTRING (0 0, 1 0, 1 1, 0 0)"),
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "POLYGON ((0 0, 1 1, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)) x",
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
        "POLYGON (((0 0, 1 0, 1 1, 0 0)))",
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
        "POLYGON ((0 0, 9 0, 9 9, 0 0), (1 1, 2 1, 2 2, 1 2))",
    ],
    (None, 0, 0, 0),
)


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def make_text_df(spark, values):
    return create_literal_df(
        spark, [(value,) for value in values], "text string"
    ).repartition(1)


def test_parse_timestamp(spark, any_ansi_mode):
    assert (
        dict(
            make_text_df(spark, DATE_CASES)
            .select("text", parse_timestamp("text"))
            .collect()
        )
        == DATE_CASES
    )


def test_parse_number(spark, any_ansi_mode):
    assert (
        dict(
            make_text_df(spark, NUMBER_CASES)
            .select("text", parse_number("text"))
            .collect()
        )
        == NUMBER_CASES
    )


def test_from_wkt(spark, any_ansi_mode):
    parsed_df = make_text_df(spark, SHAPE_CASES).withColumn("shape", from_wkt("text"))
    shape_stats = describe_shapes(parsed_df, "text", "shape.kind").collect()
    assert {row.text: row[1:5] for row in shape_stats} == SHAPE_CASES


def test_long_ring_is_parsed_without_truncation(spark):
    ring = [(math.cos(i / 10_000), math.sin(i / 10_000)) for i in range(60_000)]
    units_df = make_units_df(spark, [to_wkt([[[*ring, ring[0]]]])])
    assert describe_shapes(units_df).first().vertices == 60_001


def test_clean_incidents_keeps_duplicates_and_drops_invalid_rows(spark):
    valid_row = (1, None, "2024-01-05", 95.0, 0.0, "")
    invalid_rows = [(2, "x", "junk", 1.0, 1.0, "x")] + [
        (3, "x", "2024-01-05", lat, lon, "x")
        for lat, lon in [
            (None, 1.0),
            (1.0, math.nan),
            (math.inf, 1.0),
            (1.0, -math.inf),
        ]
    ]
    schema = """crime_id int, crime_type string, date string, lat double, lon double,
        location_desc string"""
    cleaned_df = clean_incidents(
        create_literal_df(spark, [valid_row, valid_row, *invalid_rows], schema)
    )
    assert (
        to_sorted_tuples(cleaned_df)
        == [(1, None, datetime(2024, 1, 5), 95.0, 0.0, "")] * 2
    )


def test_schema_error_lists_missing_columns_in_order(spark):
    invalid_df = create_literal_df(
        spark, [], "crime_id int, LAT int, lon int, population int"
    )
    with pytest.raises(ValueError, match="crime_type, date, lat, location_desc$"):
        clean_incidents(invalid_df)
    with pytest.raises(ValueError, match="geometry, grid_id, median_income$"):
        parse_units(invalid_df)
    with pytest.raises(ValueError, match="bars lacks required columns: lat$"):
        union_layers({"bars": invalid_df})


def test_centroid_subtracts_holes_regardless_of_winding_order(spark):
    with_hole = [box(0, 2, 4, 6), box(1, 3, 2, 4)]
    multipolygon = [[box(5, 0, 6, 1)], [[(7, 0), (7, 2), (9, 0), (7, 0)]]]
    degenerate_polygon = [[[(0, 0), (1, 1), (2, 2), (0, 0)]]]
    shapes = [
        [with_hole],
        [[with_hole[0][::-1], with_hole[1]]],
        multipolygon,
        degenerate_polygon,
    ]
    centroids = (
        make_units_df(spark, [*map(to_wkt, shapes), None])
        .select(centroid("shape"))
        .collect()
    )
    assert centroids[0][0] == centroids[1][0] == pytest.approx((61 / 30, 121 / 30))
    assert centroids[2][0] == pytest.approx((125 / 18, 11 / 18))
    assert centroids[3][0] is centroids[4][0] is None


def test_web_mercator_round_trip(spark):
    units_df = make_units_df(spark, [to_wkt([[box(-160, -28, 180, 45)]])])
    projected_df = units_df.withColumn("shape", reproject("shape", WGS84, WEB_MERCATOR))
    round_trip_df = projected_df.withColumn(
        "shape", reproject("shape", WEB_MERCATOR, WGS84)
    )
    max_corner = describe_shapes(projected_df).first()[5:]
    assert max_corner == pytest.approx((20037508.343, 5621521.486), abs=1e-3)
    assert describe_shapes(round_trip_df).first()[3:] == pytest.approx(
        (-160, -28, 180, 45), abs=1e-9
    )
    with pytest.raises(ValueError, match="EPSG:27700"):
        reproject("shape", "EPSG:27700", WGS84)


def test_projected_centroid_is_null_for_shape_at_pole(spark):
    units_df = make_units_df(spark, [to_wkt([[box(0, 80, 10, 90)]])])
    assert to_sorted_tuples(with_projected_centroid(units_df), "x", "y") == [
        (None, None)
    ]


def make_clarke_1866_prj(projection, unit=1.0, **parameters):
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return (
        'PROJCS["test",GEOGCS["g",DATUM["d",SPHEROID["Clarke 1866",6378206.4,294.9786982]],'
        'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]],'
        f'PROJECTION["{projection}"],{parameters_wkt}UNIT["length",{unit}]]'
    )
