"""Tests for the corpus jobs' command-line interface."""

from geoloom.llm import __main__ as command_line
from geoloom.llm import queries
from geoloom.llm.warc import read_warc


def test_job_writes_result_rows_and_output_files(
    spark, tables_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["archived_pages", "--tables", tables_dir, "--output", str(tmp_path)]
    )
    page_count = queries.read_table(spark, tables_dir, "pages").count()
    assert spark.read.parquet(f"{tmp_path}/rows").count() == page_count
    assert read_warc(spark, f"{tmp_path}/files").count() == page_count
