"""Tests that splitting unquoted records on commas yields the same fields as the CSV parser."""

from geoloom.sources.csv_files import read_csv
from tests.building import make_df, get_physical_plan


def test_splitting_unquoted_records_matches_csv_parser(spark, tmp_path):
    # Synthetic test data, including the invalid UTF-8.
    unquoted_lines = [
        b"1,2,3",
        b" a ,,\t",
        b",,",
        b"#x,\\,null",
        "é,🚉,'".encode(),
        b"\xff,b,c,d",
    ]
    path = tmp_path / "lines.txt"
    size = path.write_bytes(
        b"\r\n".join(
            [b"a,b,c", *unquoted_lines, *(line + b',"x"' for line in unquoted_lines)]
        )
    )
    schema = "path string, size bigint, wanted array<string>"
    records_df = read_csv(
        make_df(spark, [(str(path), size, ["c", "absent", "a", "b"])], schema), []
    )
    fields = [row.fields for row in sorted(records_df.collect())]
    assert fields[:2] == [["3", None, "1", "2"], ["\t", None, " a ", None]]
    assert fields[: len(unquoted_lines)] == fields[len(unquoted_lines) :]
    assert "split(" in get_physical_plan(records_df)
