"""Tests that maps and other documents are rendered and written in small batches."""

import pyarrow as pa

from geoloom.operators import drawing
from geoloom.session import BATCH_BYTES
from geoloom.sinks import documents
from geoloom.sinks.documents import DocumentLayout, write_documents

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_outlines_are_computed_in_small_batches(spark, monkeypatch):
    def count_vertices(lats, lons, radii, vertices):
        return pa.array([str(len(lats) * vertices)] * len(lats))

    monkeypatch.setattr(drawing, "_ring_text", count_vertices)
    outlines_df = drawing.with_outline(
        spark.range(3000, numPartitions=1), "id", "id", "id", 100
    )
    outline_count, max_batch_vertices = outlines_df.selectExpr(
        "count(outline)", "max(int(outline))"
    ).first()
    assert outline_count == 3000 and max_batch_vertices <= 25_000


def test_write_documents_limits_arrow_batch_size(spark, configure, tmp_path):
    configure(ARROW_BATCH_BYTES_CONF, "1")
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    lines_df = spark.range(3).selectExpr(
        "id", "'map' AS document", "string(id) AS line"
    )
    write_documents(
        lines_df, ["id"], lambda df: df, DocumentLayout(str(tmp_path), 10, "txt")
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == str(BATCH_BYTES)


def test_sort_partitions_scale_with_row_count(spark, configure, monkeypatch, tmp_path):
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(documents, "SORTED_ROWS_PER_TASK", 100)
    write_documents(
        spark.range(400).selectExpr("id", "string(id % 40) AS document"),
        ["id"],
        lambda df: df.selectExpr("*", "string(spark_partition_id()) AS line"),
        DocumentLayout(str(tmp_path), 1000, "txt"),
    )
    partition_ids = [
        partition_id
        for path in tmp_path.glob("*.txt")
        for partition_id in path.read_text().split()
    ]
    assert (len(partition_ids), len(set(partition_ids))) == (400, 4)
