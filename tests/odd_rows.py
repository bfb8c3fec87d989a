"""Edge-case rows for every feed. All data is synthetic, including the corrupted text."""

from datetime import datetime

from geoloom.sources import feeds
from tests.building import epoch_ms, make_feature

SPECIAL_CHARS_TEXT = ' A & <B> "quoted", \\ it\'s ${x} ]]> ñ 🚉\tand\r\nmore '


def _make_rows(columns, *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row)) for row in rows]


def gtfs_lines(file_name: str, feed_id: int, *rows: tuple) -> list[dict]:
    """Build rows for a GTFS file from values in `GTFS_COLUMNS` order. Omitted trailing values are null."""
    return _make_rows(
        ("feed_id", *feeds.GTFS_COLUMNS[file_name]), *((feed_id, *row) for row in rows)
    )


STATIONS = _make_rows(
    feeds.STATION_INVENTORY.fields,
    ("ODD1", "Old name", "North", "1", "100000N", "100000E", "5"),
    ("ODD1", SPECIAL_CHARS_TEXT, "", "", "413000N", "003600W", " -12 "),
    ("ODD2", None, None, None, "4130N", "003600W\n", "1.5"),
    ("ODD3", None, "North", None, "895959S", "995959E", "1234567890"),
    ("odd1 ", "🚉", "north", None, "000000N", "000000W", None),
    ("SILENT", "￦", "North", None, "400000N", "010000E", "0"),
    ("", "No id"),
    (None, "No id"),
)

DAILY = [
    *_make_rows(
        ("indicativo", "fecha", "tmax", "tmed", "tmin", "presmax", "prec", "dir"),
        ("ODD1", "2024-02-13", "10,0", "-1,5", "-20", None, "Ip", ""),
        ("ODD1", "2024-02-14", " +20.0 ", "-2,5", "-30", "1.013,2", "0,1"),
        ("ODD1", "2024-02-15", "99", "99", "99", "99", "99", "99"),
        ("ODD1", "2024-02-15", None, "-3,7", "-25", "NaN", "1e3"),
        ("ODD1", "2023-02-29", "1"),
        ("ODD1", "2024-2-16", "1"),
        ("ODD1", "2024-02-16\n", "1"),
        ("ODD1", "0000-01-01", "1"),
        ("ODD2", "2024-02-15"),
        ("ODD2", "1899-02-15"),
        ("ODD2", "9999-02-15"),
        ("ODD3", "2024-02-15", "0,4", "0", "-0,4"),
        ("odd1", "2024-02-15", "1"),
        (None, None),
    ),
    # An out-of-order record (earlier batch, higher load_seq), delivered three times.
    *[
        {
            "load_seq": 2 * 10**15,
            "landed_at": datetime(2024, 2, 20),
            "indicativo": "ODD1",
            "fecha": "2024-02-13",
            "tmax": "10,0",
            "tmin": "-21",
        }
    ]
    * 3,
]

MONTHLY = _make_rows(
    ("indicativo", "fecha", "e", "p_max"),
    ("ODD1", "2023-1", "1,5", " 3.0(01) "),
    ("ODD1", "2023-01", None, ""),
    ("ODD1", "2023-13", "2.5"),
    ("ODD1", "2022-0", "x"),
    ("ODD1", "2023-123", "1"),
    ("ODD1", "0000-01", "1"),
    ("ODD1", "03/2023", "1"),
    ("ODD1", None, "1"),
    ("NOWHERE", "2023-02", "1"),
)

OBSERVATIONS = _make_rows(
    ("idema", "ubi", "fint", "lat", "lon", "ta", "tamax", "tamin"),
    (
        "ODD1",
        SPECIAL_CHARS_TEXT,
        "2024-03-10T02:30:00",
        41.5,
        -0.6,
        float("nan"),
        float("inf"),
        1.0,
    ),
    ("ODD1", "Late", "2024-03-09T10:00:00", 41.5, -0.6, 1.0, 2.0, 1.0),
    ("ODD1", "Revised", "2024-03-09T10:00:00", 41.5, -0.6, 1.0, 4.0, float("-inf")),
    ("ODD2", "Placed", "2024-03-09T10:00:00", 1.0, 1.0),
    ("ODD2", "Unplaced", "2024-03-09T11:00:00", None, 1.0),
    ("ODD3", None, "2024-03-09T24:00:00", 1.0, 1.0),
    ("ODD3", None, "2024-03-09 10:00:00", 1.0, 1.0),
    ("", None, "2024-03-09T10:00:00", 1.0, 1.0),
)

_AUGUST_MS = epoch_ms("2023-08-01T00:00:00.007")
QUAKES = [
    make_feature("moved", epoch_ms("2022-12-31T23:59:59.999")),
    make_feature(
        "moved",
        epoch_ms("2023-01-01"),
        lon=-130,
        lat=60,
        mag=-2.5,
        place=SPECIAL_CHARS_TEXT,
    ),
    make_feature("moved", _AUGUST_MS, place=""),
    make_feature("new-year", epoch_ms("2024-01-01"), lon=-100, lat=30),
    make_feature("end-day", epoch_ms("2024-03-07"), lon=175, lat=0),
    make_feature("dst-gap", epoch_ms("2024-03-10T02:30:00"), lon=175, lat=0),
    make_feature('<"&>', _AUGUST_MS, lon=-60, lat=20, depth=None, mag=None, place=None),
    make_feature("date-line", _AUGUST_MS, lon=180, lat=-20, mag=5),
    make_feature("past-180", _AUGUST_MS, lon=181.5, lat=0, mag=2),
    make_feature("near-pole", _AUGUST_MS, lon=-180, lat=89.5, mag=9),
    make_feature("before-1970", -1, depth="deep", mag="4.5"),
    make_feature("text-time", str(_AUGUST_MS)),
    make_feature("fraction-time", _AUGUST_MS + 0.5),
    make_feature("text-position", _AUGUST_MS, lon="10"),
    make_feature("", _AUGUST_MS),
    {"feature": make_feature("cut-off", _AUGUST_MS)["feature"][:-1]},
    {"feature": make_feature("trailing", _AUGUST_MS)["feature"] + "}"},
    {"feature": make_feature("single-quotes", _AUGUST_MS)["feature"].replace('"', "'")},
    {"feature": f"[{make_feature('in-array', _AUGUST_MS)['feature']}]"},
    {"feature": None},
]

_WEEKDAY_FLAGS = ("1", "1", "1", "1", "1", "0", "0")
TRANSIT = {
    "agency": [
        *gtfs_lines(
            "agency",
            1,
            ("a/../b", "https://a.example", SPECIAL_CHARS_TEXT, "UTC"),
            ("a/../b", "", "Incomplete", "UTC"),
            ("A/../B", "https://b.example", "Other", "UTC"),
            ("lost", None, "Incomplete", "UTC"),
        ),
        *gtfs_lines("agency", -2, ("only", "https://c.example", "No routes", "UTC")),
    ],
    "calendar": gtfs_lines(
        "calendar",
        1,
        ("WORK", *_WEEKDAY_FLAGS, "20241231", "20240101"),
        ("work", *_WEEKDAY_FLAGS, "20230229", "20240101"),
        ("flag", " 1", *_WEEKDAY_FLAGS[1:], "20240101", "20241231"),
    ),
    "calendar_dates": gtfs_lines(
        "calendar_dates",
        1,
        ("work", "20240101", "1"),
        ("work", "20240101", "2"),
        ("work", "20240102", "2"),
        ("work", "20240102", "3"),
        ("WORK", "202401011", "1"),
    ),
    "stops": gtfs_lines(
        "stops",
        1,
        ("a", SPECIAL_CHARS_TEXT, "0", "-0.0000001", " 1 "),
        ("b", "B", " 0 ", "+1"),
        ("a>b", "AB", "3", "1", "x"),
        ("b>a", "BA", "10", "179.9"),
        ("alone", "Alone", "1", "1"),
        ("bad", "Bad", "1,5", "1"),
    ),
    "routes": gtfs_lines(
        "routes",
        1,
        ("r", "3", "", None, "a/../b"),
        ("r", "2", "Ignored", None, "lost"),
        ("s", "tram", "S", SPECIAL_CHARS_TEXT, "A/../B"),
        ("t", "3", "T", None, None),
    ),
    "trips": gtfs_lines(
        "trips",
        1,
        *((trip_id, "r", "WORK", "") for trip_id in ("1", "2", "10", "empty")),
        ("single", "s", "work", SPECIAL_CHARS_TEXT),
        ("orphan", "t", "flag"),
    ),
    "stop_times": [
        *gtfs_lines(
            "stop_times",
            1,
            (
                "1",
                "a",
                "25:10:00",
                "99:59:59",
                "10",
                SPECIAL_CHARS_TEXT,
                " 2",
                "x",
                "1.5",
                "0",
            ),
            ("1", "a>b", "7:05:00", "07:05:00", "9"),
            ("2", "b", "7:00:00", "7:00:00", "1"),
            ("2", "a", "7:00:00", "7:00:00", "+01"),
            ("2", "b", "7:60:00", "7:00:00", "2"),
            ("2", "bad", "7:00:00", "7:00:00", "3"),
            ("2", "b>a", "7:00:00", "7:00:00", "4"),
            *(("10", stop_id, "8:00:00", "8:00:00", None) for stop_id in "abba"),
            ("10", "b", "8:00:00", "8:00:00", "-5"),
            ("single", "alone", "8:00:00", "8:00:00", "1"),
            ("orphan", "", "8:00:00", None, "1"),
        ),
        *gtfs_lines("stop_times", 3, ("1", "a", "7:00:00", "7:00:00", "1")),
    ],
}

ROWS_BY_FEED = {
    feeds.STATION_INVENTORY: STATIONS,
    feeds.DAILY_RECORDS: DAILY,
    feeds.MONTHLY_RECORDS: MONTHLY,
    feeds.STATION_OBSERVATIONS: OBSERVATIONS,
    feeds.QUAKE_FEATURES: QUAKES,
    **{feeds.GTFS_FEEDS[file_name]: rows for file_name, rows in TRANSIT.items()},
}
