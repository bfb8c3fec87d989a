"""Tests for reading uploaded GTFS feeds. The corrupt archives and lines are synthetic."""

import csv
import io
import os
import random
import tarfile
import zipfile

import pytest
from pyspark.sql.functions import expr, lit
from geoloom.sources import archives, byte_ranges
from geoloom.sources.csv_files import read_csv
from geoloom.sources.gtfs_uploads import select_file_records, read_uploads
from geoloom.sources.listing import list_entries
from geoloom.storage import tables
from tests.building import get_physical_plan, collect_sorted_tuples
from tests.odd_rows import SPECIAL_CHARS_TEXT

AGENCY_CSV_TEMPLATE = (
    "agency_id,agency_url,agency_name,agency_timezone\nA,https://a.example,{},UTC\n"
)


def to_csv_bytes(*records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue().encode()


def write_zip(path, members: dict[str, bytes | str]):
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def write_tar(path, members: dict[str, bytes], mode="w:gz"):
    path.parent.mkdir(exist_ok=True)
    with tarfile.open(path, mode) as archive:
        for name, content in members.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))


def parse(
    spark, folder, files: dict[str, bytes], columns: list[str]
) -> dict[str, list]:
    """Write the files to `folder`, parse them as CSV and return each file's records in order."""
    for name, content in files.items():
        (folder / name).write_bytes(content)
    files_df = list_entries(spark, str(folder)).withColumn("wanted", lit(columns))
    rows = collect_sorted_tuples(read_csv(files_df, ["name"]))
    return {
        name: [fields for file, _, fields in rows if file == name] for name in files
    }


@pytest.mark.parametrize("split_bytes", [9, 700, 1 << 20])
def test_random_text_round_trips_at_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", split_bytes)
    rng = random.Random(1)

    def make_random_field() -> str | None:
        return "".join(rng.choices('ab ,,""\r\n\n#\\ñ🚉', k=rng.randrange(6))) or None

    records = [
        [make_random_field(), make_random_field(), make_random_field()]
        for _ in range(1500)
    ]
    parsed = parse(
        spark, tmp_path, {"any": to_csv_bytes("xyz", *records)}, ["x", "y", "z"]
    )
    assert parsed["any"] == records


@pytest.mark.parametrize("split_bytes", [1, 1 << 20])
def test_handles_malformed_and_empty_csv(spark, tmp_path, monkeypatch, split_bytes):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", split_bytes)
    files = {
        "ragged": b'\xef\xbb\xbf"b", a \n1,2\n\n3\n4,5,6\n7" pipe,caf\xe9',
        "late header": b'\r\n\n"x,y",a\r\n1,2\r\n',
        "returns only": b"a,b\r1,2\r3,4\r",
        "open quotes": b'a,b\n1,"x\n2,"y"\n3,"x\n4,"two\nlines"\n5,"x',
        "empty": b"",
        "header only": b"a,b\n",
    }
    assert list(parse(spark, tmp_path, files, ["a", "b"]).values()) == [
        [["2", "1"], [None, "3"], ["5", "4"], ["caf\ufffd", '7" pipe']],
        [["2", None]],
        [["1", "2"], ["3", "4"]],
        [None, ["2", "y"], None, ["4", "two\nlines"], None],
        [],
        [],
    ]


def test_unbalanced_quotes_parse_consistently_across_split_sizes(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    lines = ['a,"b', 'c",d', '"', '","', 'e"f', "g,h", ',"', '"i"', ""]
    files = {
        str(i): "\n".join(["x,y", *rng.choices(lines, k=40)]).encode()
        for i in range(30)
    }
    unsplit_result = parse(spark, tmp_path, files, ["x", "y"])
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 7)
    assert parse(spark, tmp_path, files, ["x", "y"]) == unsplit_result


def test_parses_records_with_any_number_of_fields(spark, tmp_path):
    commas = "," * 50_000
    content = f'a,b\n1,"{commas}"\n2,3{commas}\n'.encode()
    assert parse(spark, tmp_path, {"wide": content}, ["b"]) == {
        "wide": [[commas], ["3"]]
    }


def test_detects_archive_format_by_content_and_maps_columns_by_header(spark, tmp_path):
    header = ("stop_lat", "colour", "stop_name", "stop_id")
    stops_csv = to_csv_bytes(header, ("1", "red", SPECIAL_CHARS_TEXT, "007"))
    ignored_members = {"shapes.txt": stops_csv, "old/stops.txt": "x\n1"}
    write_zip(tmp_path / "1.tar", {**ignored_members, "stops.txt": stops_csv})
    write_tar(tmp_path / "2.zip", {"../../feed/stops.txt": stops_csv})
    write_tar(tmp_path / "3.tar.bz2", {"./stops.txt": stops_csv}, "w:bz2")
    write_tar(tmp_path / "4", {"old/stops.txt": b"x\n1", "stops.txt": stops_csv}, "w")
    for unpacked_folder in ("5", "5/1", "6/feed/of 2024"):
        (tmp_path / unpacked_folder).mkdir(parents=True)
        (tmp_path / unpacked_folder / "stops.txt").write_bytes(stops_csv)

    records_df = read_uploads(spark, str(tmp_path)).records
    stops_df = select_file_records(records_df, "stops").drop("load_seq", "landed_at")
    assert collect_sorted_tuples(stops_df) == [
        (feed_id, "007", SPECIAL_CHARS_TEXT, "1", None, None) for feed_id in range(1, 7)
    ]


def test_large_member_is_parsed_in_parallel_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 10_000)
    trips = [(f"trip {i}", None if i % 7 else "two\nlines") for i in range(9000)]
    write_tar(
        tmp_path / "a+b c.tgz",
        {"trips.txt": to_csv_bytes(("trip_id", "trip_headsign"), *trips)},
    )
    records_df = read_uploads(spark, str(tmp_path)).records
    assert "Window" not in get_physical_plan(records_df)
    rows = collect_sorted_tuples(
        records_df.selectExpr(
            "load_seq", "fields[0]", "fields[3]", "spark_partition_id()"
        )
    )
    assert [row[1:3] for row in rows] == trips
    assert len({row[0] for row in rows}) == len(trips)
    assert len({row[3] for row in rows}) > 4


@pytest.mark.parametrize("second", ["42_2.zip", "42_1709251200000.zip"])
def test_uploads_are_ordered_by_name_not_modification_time(spark, tmp_path, second):
    for name in ("42.zip", second):
        write_zip(tmp_path / name, {"agency.txt": AGENCY_CSV_TEMPLATE.format(name)})

    def read_agencies() -> list[tuple]:
        agencies_df = select_file_records(
            read_uploads(spark, str(tmp_path)).records, "agency"
        )
        return collect_sorted_tuples(agencies_df, "load_seq", "feed_id", "agency_name")

    initial_rows = read_agencies()
    os.utime(tmp_path / "42.zip", (2_000_000_000, 2_000_000_000))
    assert [row[1:] for row in initial_rows] == [
        (42, "42.zip"),
        (42, second),
    ] and read_agencies() == initial_rows


def test_rejects_ambiguously_ordered_uploads_without_blocking_others(spark, tmp_path):
    names = ("42.tgz", "42.zip", "43.zip", "43_20240230.zip")
    for name in names:
        write_zip(tmp_path / name, {"agency.txt": AGENCY_CSV_TEMPLATE.format(name)})
    outcomes_df, records_df = read_uploads(spark, str(tmp_path))
    expected = ("unordered", "unordered", "imported", "unordered")
    assert collect_sorted_tuples(outcomes_df, "upload", "outcome") == list(
        zip(names, expected)
    )
    assert collect_sorted_tuples(records_df, "upload") == [("43.zip",)]


def test_corrupt_archives_do_not_crash_reader_or_import_partially(spark, tmp_path):
    stops_csv = to_csv_bytes(("stop_id",), *([stop_id] for stop_id in range(30)))
    members = {
        "shapes.txt": stops_csv,
        "agency.txt": AGENCY_CSV_TEMPLATE.format("A").encode(),
        "stops.txt": stops_csv,
    }
    uploads_path = tmp_path / "gtfs"
    rng = random.Random(7)
    cases = []
    uploads_path.mkdir()
    write_zip(tmp_path / "zip", members)
    for mode in ("gz", "bz2", "xz", "tar"):
        write_tar(tmp_path / mode, members, f"w:{mode}")
    for archive_format, step in (
        ("zip", 1),
        ("gz", 3),
        ("bz2", 9),
        ("xz", 9),
        ("tar", 256),
    ):
        archive_bytes = (tmp_path / archive_format).read_bytes()
        for offset in range(0, len(archive_bytes), 3 * step):
            cases += (
                [("damaged", archive_bytes[:offset])]
                if archive_format != "tar" or offset < 3072
                else []
            )
            cases += [("either", archive_bytes[:offset] + archive_bytes[offset + 10 :])]
        # An uncompressed tar has no checksum for member content.
        for offset in range(
            0, len(archive_bytes), 1024 if archive_format == "tar" else step
        ):
            flipped_byte = bytes([archive_bytes[offset] ^ 1 << rng.randrange(8)])
            cases += [
                (
                    "either",
                    archive_bytes[:offset] + flipped_byte + archive_bytes[offset + 1 :],
                )
            ]
        cases += [("imported", archive_bytes)]
    for feed_id, (_, content) in enumerate(cases):
        (uploads_path / str(feed_id)).write_bytes(content)

    outcomes_df, records_df = read_uploads(spark, str(uploads_path))
    records_agg = expr("sort_array(collect_list(concat(file_name, string(fields))))")
    records_by_feed = dict(
        collect_sorted_tuples(records_df.groupBy("feed_id").agg(records_agg))
    )
    outcome_rows = collect_sorted_tuples(outcomes_df, "feed_id", "outcome", "reason")
    for (feed_id, outcome, reason), (expected, _) in zip(
        outcome_rows, cases, strict=True
    ):
        assert outcome in (
            ("damaged", "imported") if expected == "either" else (expected,)
        )
        assert (reason is None) == (outcome == "imported")
        assert records_by_feed.get(feed_id) == (
            None if reason else records_by_feed[len(cases) - 1]
        )


def test_storage_error_is_not_reported_as_corruption(tmp_path, monkeypatch):
    class FailingFile:
        def size(self):
            return 1000

        def read_at(self, count, offset):
            if offset:
                raise ConnectionError("timed out")
            return b"PK\x03\x04"

    source = archives._Source(FailingFile())
    monkeypatch.setattr(archives, "_Source", lambda file: source)
    (tmp_path / "1.zip").touch()
    work_item = {
        "name": "1.zip",
        "path": str(tmp_path / "1.zip"),
        "member": "stops.txt",
    }
    with pytest.raises(archives._StorageReadError, match="timed out"):
        archives._extract_members(str(tmp_path), work_item, ["stops.txt"])
