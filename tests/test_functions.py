"""Tests for row-level expressions against hand-computed values."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoloom.functions import geo, parsing, times
from geoloom.functions.expressions import literal
from geoloom.operators.drawing import with_outline
from tests.building import epoch_ms, evaluate_expr, make_df
from tests.odd_rows import SPECIAL_CHARS_TEXT

PARSER_CASES = {
    parsing.comma_number: {
        **{"12,5": 12.5, "-0,3": -0.3, " +7.25 ": 7.25, "4": 4.0},
        **dict.fromkeys(
            ["Ip", "NaN", "", "1.013,2", "1e3", ",5", "5,", "5\n", "\t5", "٥", None]
        ),
    },
    parsing.point_number: {" -38.5": -38.5, "1,5": None, "Infinity": None},
    parsing.whole_number: {
        " +012 ": 12,
        "-999999999": -999999999,
        "1234567890": None,
        "1.0": None,
    },
    parsing.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024-02-09T", " 2024-02-09", "0000-01-01"]
        ),
    },
    parsing.compact_date: {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(["20230229", "2024229", "202402290", "2024-2-9", "", None]),
    },
    parsing.dms_degrees: {
        "413000N": 41.5,
        "003600W": -0.6,
        "413000n": None,
        "1413000E": None,
    },
    parsing.is_clock_time: {
        **dict.fromkeys(["7:05:00", "25:10:00"], True),
        **dict.fromkeys(["7:60:00", "107:05:00"], False),
    },
    parsing.clock_seconds: {"7:05:01": 25501, "25:10:00": 90600},
}


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parser_returns_expected_values(spark, reader):
    cases = PARSER_CASES[reader]
    assert evaluate_expr(spark, reader("x"), list(cases)) == list(cases.values())


def test_literal_round_trips_special_characters(spark):
    texts = [SPECIAL_CHARS_TEXT, "' OR '1' = '1", "\\", "${spark.app.name}"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_kml_times_are_formatted_in_utc(spark):
    # The first timestamp's wall-clock time falls in a DST gap in the session time zone.
    timestamps_ms = [epoch_ms("2024-03-10T02:30:09.012"), -1]
    assert evaluate_expr(
        spark, times.format_kml_time("x"), timestamps_ms, "bigint"
    ) == [
        "2024-03-10T02:30:09.012000Z",
        "1969-12-31T23:59:59.999000Z",
    ]


def test_grid_cell_boundaries(spark):
    lon_cases = {
        -181: 0,
        -180: 7,
        -150: 8,
        -30: 12,
        -0.01: 12,
        0: 1,
        30: 2,
        150: 6,
        180: 6,
        1e300: 0,
    }
    lat_cases = {
        -90: 8,
        -80: 8,
        -60: 7,
        -20: 5,
        -0.01: 5,
        0: 4,
        20: 3,
        60: 1,
        80: 1,
        -1e300: 8,
    }
    for grid_fn, cases in ((geo.grid_x, lon_cases), (geo.grid_y, lat_cases)):
        assert evaluate_expr(spark, grid_fn("x"), [*cases, None], "double") == [
            *cases.values(),
            None,
        ]


def test_great_circle_distances(spark):
    equator_distance_expr = geo.great_circle_km("0", "0", "0", "x", radius_km=6373)
    distances = evaluate_expr(spark, equator_distance_expr, [0, 1, 180, 359], "double")
    assert distances == pytest.approx([0, 111.230, 6373 * math.pi, 111.230], abs=1e-3)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.floats(-85, 85), st.floats(-200, 200), st.floats(1, 300_000)),
        min_size=20,
        max_size=20,
    )
)
def test_rings_are_closed_and_have_expected_radius(spark, circles):
    num_vertices = 12
    centres_df = make_df(spark, circles, "lat0 double, lon0 double, radius double")
    lat_expr, lon_expr = geo.ring_vertex("lat0", "lon0", "radius", "i", num_vertices)
    distance_expr = geo.great_circle_km("lat0", "lon0", lat_expr, lon_expr)
    rings_df = with_outline(
        centres_df, "lat0", "lon0", "radius", num_vertices
    ).selectExpr(
        "radius",
        "outline",
        f"transform(sequence(0, {num_vertices}), i -> array({lon_expr}, {lat_expr}, {distance_expr}))",
        *geo.ring_latitude_range("lat0", "radius", num_vertices),
    )
    for radius, outline, ring, min_lat, max_lat in rings_df.collect():
        assert ring[0] == ring[-1]
        assert (min_lat, max_lat) == (min(v[1] for v in ring), max(v[1] for v in ring))
        for (x, y, km), vertex_text in zip(ring, outline.split(), strict=True):
            outline_x, outline_y = map(float, vertex_text.split(","))
            assert km * 1000 == pytest.approx(radius, abs=1e-4)
            assert -180 <= x <= 180
            assert (
                abs((outline_x - x + 180) % 360 - 180) < 1e-7
                and abs(outline_y - y) < 1e-7
            )
