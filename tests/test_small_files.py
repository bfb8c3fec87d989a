"""Tests that small files are batched together and their records pre-aggregated before any sort."""

import pyarrow as pa

from geoloom.operators.transit.records import profile_columns
from geoloom.sinks import documents
from geoloom.sources import byte_ranges
from geoloom.sources.feeds import GTFS_COLUMNS
from tests.building import make_df, get_physical_plan


def test_small_ranges_are_coalesced_into_bounded_batches(tmp_path, monkeypatch):
    paths = [tmp_path / str(size) for size in range(40)]
    for size, path in enumerate(paths):
        path.write_bytes(bytes(range(size)))
    range_batch = pa.record_batch({"path": [*map(str, paths)], "size": range(40)})
    reader = byte_ranges.RangeReader(
        lambda file, _: {"at": [*file.read()]}, pa.schema({"at": pa.int64()})
    )
    assert len(list(byte_ranges._read(reader, ["size"], [range_batch]))) == 1

    monkeypatch.setattr(byte_ranges, "_GATHERED_BYTES", 800)
    batches = list(byte_ranges._read(reader, ["size"], [range_batch]))
    assert max(map(len, batches)) < 140
    expected = [
        {"size": size, "at": offset} for size in range(40) for offset in range(size)
    ]
    assert pa.Table.from_batches(batches).to_pylist() == expected


def test_written_files_are_listed_in_one_batch(tmp_path):
    names = [*"abcde"]
    input_batch = pa.record_batch(
        dict(document=names, is_large=[False] * 5, label=names, line=names)
    )
    (output_batch,) = documents._write_files(
        documents.DocumentLayout(str(tmp_path), 9, "txt"), "", [input_batch]
    )
    assert output_batch["file_name"].to_pylist() == [f"{name}.txt" for name in names]


def test_profile_columns_merges_statistics_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    # Synthetic data: malformed records, short records, and text that sorts differently in UTF-16.
    fields = [None, None, ["🚉", "", None], ["\uffff", "é "], ["a\0", "007"], []]
    rows = [*((1, "agency", values) for values in fields), (2, "agency", ["z"])]
    schema = "feed_id bigint, file_name string, fields array<string>"
    profile_df = profile_columns(make_df(spark, rows, schema).coalesce(1))
    plan = get_physical_plan(profile_df)
    assert plan.index(") MapInArrow") < plan.index(") Sort")
    column_stats = {
        (row.feed_id, row.column_name): row[3:] for row in profile_df.collect()
    }
    column_names = GTFS_COLUMNS["agency"]
    assert [column_stats[1, name] for name in column_names] == [
        (6, 3, 4, "a\0", "🚉"),
        (6, 2, 5, "007", "é "),
        *[(6, 0, 0, None, None)] * 2,
    ]
    assert column_stats[2, column_names[0]] == (1, 1, 1, "z", "z")
