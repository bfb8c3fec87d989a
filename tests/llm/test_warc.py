"""Tests for WARC reading, writing and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from io import BytesIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoloom.llm import queries
from geoloom.llm.arrays import sizes_to_offsets
from geoloom.llm.warc import read_warc, write_warc
from geoloom.llm.warc_records import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
)
from tests.building import make_df, to_local_path, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, prose, write_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [prose(n, 40).encode() for n in range(6)]


def record(payload: bytes, **fields) -> bytes:
    required = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-03-10",
    }
    return serialize_record(required | fields, payload)


def read_entries(content: bytes) -> list[Record | CorruptRange]:
    return list(recover_records(BytesIO(content), len(content)))


def summarize_entries(content: bytes) -> list:
    return [entry[-1] for entry in read_entries(content)]


@settings(deadline=None, database=None, max_examples=400)
@given(st.booleans(), st.integers(0, 2500), st.integers(0, 700), st.binary(max_size=30))
def test_recovers_all_records_outside_corrupt_range(
    compressed, start, removed, inserted
):
    parts = [gzip.compress(raw) if compressed else raw for raw in map(record, PAYLOADS)]
    offsets = sizes_to_offsets([len(part) for part in parts])
    archive = b"".join(parts)
    corrupted = archive[:start] + inserted + archive[start + removed :]
    entries = read_entries(corrupted)

    spans = zip(PAYLOADS, offsets, offsets[1:])
    intact = {
        payload
        for payload, begin, end in spans
        if end <= start or begin >= start + removed
    }
    assert (
        intact
        <= {entry.payload for entry in entries if isinstance(entry, Record)}
        <= {*PAYLOADS}
    )
    boundaries = sizes_to_offsets([entry.length for entry in entries]).tolist()
    assert boundaries == [*(entry.offset for entry in entries), len(corrupted)]


@pytest.mark.parametrize(
    ("broken", "problem"),
    [
        (b"junk WARC/1.1\r\njunk \x1f\x8b\x08 junk" * 900, "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (
            record(b"abc", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "wrong payload digest",
        ),
        (record(b"abc").replace(b"Length: 3", b"Length: 2"), "wrong length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 99999"), "truncated record"),
        (record(b"abc").replace(b"Length: 3", b"Length: -3"), "unreadable length"),
        (record(b"abc", **{"WARC-Date": None}), "missing required field"),
        (record(b"abc")[:25], "malformed header"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_offset_length_and_reason(broken, problem):
    before = record(b"before")
    after = gzip.compress(record(b"after"))
    first, corrupt_range, last = read_entries(before + broken + after)
    assert (first.payload, last.payload) == (b"before", b"after")
    assert corrupt_range == CorruptRange(len(before), len(broken), problem)


def test_reads_format_variants_from_other_writers():
    nested = record(record(b"inner"))
    assert summarize_entries(nested) == [record(b"inner")]
    assert summarize_entries(gzip.compress(record(b"a") + record(b"b"))) == [b"a", b"b"]
    hex_digest_header = {
        "warc-payload-digest": f"sha256:{hashlib.sha256(b'a').hexdigest()}"
    }
    (folded,) = read_entries(
        record(b"a", Note="two\r\n\tlines", **hex_digest_header).replace(
            b"/1.1", b"/1.0"
        )
    )
    assert folded.fields["note"] == "two lines"


@pytest.mark.parametrize("window_bytes", [1, 97, len(record(PAYLOADS[0]))])
def test_recovery_is_independent_of_window_size(window_bytes):
    records = [record(payload) for payload in PAYLOADS]
    member = gzip.compress(b"".join([*records[:3], b"junk", *records[3:]]))
    content = member + gzip.compress(records[0]) + member[:-60]
    assert list(
        recover_records(BytesIO(content), len(content), window_bytes)
    ) == read_entries(content)


@settings(deadline=None, database=None, max_examples=200)
@given(st.sampled_from([0, 1, 9]), st.integers(9, 2500))
def test_recovers_leading_records_from_truncated_single_member_gzip(
    level, truncated_bytes
):
    archive = gzip.compress(b"".join(map(record, PAYLOADS)), level)
    content = archive[: max(3, len(archive) - truncated_bytes)]
    n_record_starts = (
        zlib.decompressobj(wbits=31).decompress(content).count(b"WARC/1.1\r\n")
    )
    entries = read_entries(content)

    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    assert (
        payloads == PAYLOADS[: len(payloads)] and len(payloads) >= n_record_starts - 1
    )
    assert "truncated gzip member" in summarize_entries(content)
    byte_ranges = sorted({entry[:2] for entry in entries})
    boundaries = sizes_to_offsets([length for _, length in byte_ranges]).tolist()
    assert boundaries == [*(offset for offset, _ in byte_ranges), len(content)]


def test_recovers_only_digest_verified_records_from_corrupt_member():
    no_digest_record = record(b"b").replace(b"WARC-Block-Digest", b"Note")
    member = gzip.compress(
        record(b"a") + no_digest_record + record(b"c") + record(b"d")
    )
    assert summarize_entries(member) == [b"a", b"b", b"c", b"d"]
    assert summarize_entries(member[:-4]) == [
        b"a",
        "truncated gzip member",
        b"c",
        "truncated gzip member",
    ]


def test_large_member_is_streamed_with_bounded_memory():
    content = gzip.compress(record(bytes(100_000)) * 600)
    tracemalloc.start()
    try:
        sizes = [
            len(entry.payload)
            for entry in recover_records(BytesIO(content), len(content), 1 << 20)
        ]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [100_000] * 600 and peak < sum(sizes) / 5


@pytest.mark.parametrize("compressed", [True, False])
def test_pages_round_trip(spark, tmp_path, compressed):
    htmls = [*EDGE_CASE_TEXTS[1:], "\r\n\r\nWARC/1.1\r\n", prose(1, 300_000)]
    rows = [(n, f"https://example.org/ü/{n}", html) for n, html in enumerate(htmls)]
    pages = make_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "0 AS payload", "0 AS salt", "0 AS original"
    )
    output_dir = str(tmp_path / "crawl 100%")
    write_warc(pages, output_dir, compressed=compressed, file_bytes=900)
    actual = collect_sorted_tuples(
        read_warc(spark, output_dir), "page_id", "url", "payload"
    )
    assert actual == [(n, url, html.encode()) for n, url, html in rows]


def test_duplicate_payloads_become_revisits_of_largest_page_id(spark, tmp_path):
    rows = [(n, f"u{n}", "long enough" if n % 3 else "tiny") for n in range(60)]
    write_warc(make_df(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=11)
    records = collect_by_id(read_warc(spark, str(tmp_path)), "page_id")
    assert [n for n in range(60) if records[n].record_type == "response"] == [
        *range(0, 60, 3),
        59,
    ]
    for revisit in (row for row in records.values() if row.record_type == "revisit"):
        assert (revisit.refers_to, revisit.refers_to_record) == (
            59,
            records[59].record_id,
        )
        assert (revisit.payload, revisit.payload_bytes) == (b"", 11)
        assert revisit.payload_digest == records[59].payload_digest


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(None, None, None), (1, "a b\r\nWARC-Type: x", ""), *[(2, "u", "é")] * 2]
    archived = queries.archived_pages(
        spark,
        write_table(make_df(spark, rows, PAGES_SCHEMA), tmp_path, "pages"),
        str(tmp_path / "warc"),
    )
    digests = (hashlib.sha1(text.encode()).digest() for text in ("", "é"))
    empty_digest, accent_digest = (
        base64.b32encode(digest).decode() for digest in digests
    )
    assert collect_sorted_tuples(archived) == [
        (None, 0, empty_digest, "revisit", 1),
        (1, 0, empty_digest, "response", None),
        *[(2, 2, accent_digest, "response", None)] * 2,
    ]
    urls = collect_sorted_tuples(read_warc(spark, str(tmp_path / "warc")), "url")
    assert urls[:2] == [("a%20b%0D%0AWARC-Type:%20x",), ("about:blank",)]


def test_corrupt_file_yields_intact_records_and_corrupt_range(spark, tmp_path):
    pages = make_df(spark, [(n, "u", prose(n)) for n in range(40)], PAGES_SCHEMA)
    write_warc(pages, str(tmp_path))
    target = collect_by_id(read_warc(spark, str(tmp_path)), "page_id")[17]
    content = bytearray(to_local_path(target.file_path).read_bytes())
    content[target.offset + target.length - 6] ^= 0xFF
    to_local_path(target.file_path).write_bytes(content)

    df = read_warc(spark, str(tmp_path))
    assert set(collect_by_id(df.filter("problem IS NULL"), "page_id")) == set(
        range(40)
    ) - {17}
    corrupt_ranges = collect_sorted_tuples(
        df.filter("problem IS NOT NULL"), "file_path", "offset", "length", "problem"
    )
    assert corrupt_ranges == [(*target[:3], "corrupt gzip member")]


def test_handles_empty_input_and_rejects_non_empty_directory(spark, tmp_path):
    assert (
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new")).count() == 0
    )
    assert read_warc(spark, str(tmp_path / "new")).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_archived_pages_match_python_reference(spark, tables_dir, tmp_path):
    sample = queries.read_table(spark, tables_dir, "pages")
    htmls = [html for (html,) in collect_sorted_tuples(sample, "html")]
    htmls += [*htmls[::3], *htmls[::6], *EDGE_CASE_TEXTS]
    pages = make_df(
        spark,
        [(page_id, "u", html) for page_id, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    payloads = [(html or "").encode() for html in htmls]
    expected = []
    response_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    for page_id, payload in enumerate(payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response_id = response_ids[payload]
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert (
        collect_sorted_tuples(
            queries.archived_pages(spark, write_table(pages, tmp_path, "pages"))
        )
        == expected
    )


def test_oversized_and_invalid_utf8_urls_are_readable(spark, tmp_path):
    url_expr = f"if(id = 0, repeat('a', {17 << 20}), concat('b', string(X'FF'))) AS url"
    write_warc(
        spark.range(2).selectExpr("id AS page_id", url_expr, "'same' AS html"),
        str(tmp_path),
    )
    result = read_warc(spark, str(tmp_path)).selectExpr(
        "length(url)", "right(url, 1)", "problem"
    )
    assert collect_sorted_tuples(result) == [
        (2, "\N{REPLACEMENT CHARACTER}", None),
        (17 << 20, "a", None),
    ]


def test_persists_corrupt_ranges_of_existing_archives(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    output_dir = str(tmp_path / "out")
    first_record = record(PAYLOADS[0])
    archive_dir.mkdir()
    (archive_dir / "a.warc").write_bytes(first_record + b"junk" + record(PAYLOADS[1]))
    corrupt_ranges = queries.archive_gaps(spark, str(archive_dir), output_dir)
    assert collect_sorted_tuples(corrupt_ranges.drop("file_path")) == [
        (len(first_record), 4, "no version line")
    ]
    assert spark.read.parquet(f"{output_dir}/entry=record").count() == 2
