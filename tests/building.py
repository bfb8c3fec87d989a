"""Helpers that build test inputs and read test outputs."""

import contextlib
import io
import json
import os
import shutil
import zipfile
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoloom.sources.feeds import ARRIVAL_COLUMNS, Feed, with_arrival_order
from geoloom.storage.warehouse import Warehouse

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
FIRST_LOAD_SEQ = 10**15


def get_sample_dir(scale: str = "sf0.001") -> Path:
    """Return the directory of the sample tables for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, passing the rows as Arrow data to avoid Python worker tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_expr(
    spark: SparkSession, expression: str, values: list, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression with each value as column ``x``."""
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_feed_table(feed: Feed, rows: list[dict]) -> pa.Table:
    """Build an Arrow table of feed rows, which by default arrive in list order on 2024-03-11."""
    columns = {**ARRIVAL_COLUMNS, **feed.fields}
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        {
            "load_seq": FIRST_LOAD_SEQ + position,
            "landed_at": datetime(2024, 3, 11),
            **row,
        }
        for position, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def make_feed_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of feed rows."""
    return with_arrival_order(
        spark.createDataFrame(make_feed_table(feed, rows), feed.schema)
    )


def write_landing(
    folder: Path, rows_by_feed: dict[Feed, list[dict]], base_dir: Path | None = None
) -> str:
    """Write a landing directory, prepending each feed's rows from ``base_dir`` if given."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed, rows in rows_by_feed.items():
        table = make_feed_table(feed, rows)
        if base_dir:
            base = parquet.read_table(base_dir / f"{feed.name}.parquet")
            table = pa.concat_tables(
                [base.select(table.column_names).cast(table.schema), table]
            )
        parquet.write_table(table, folder / f"{feed.name}.parquet")
    return str(folder)


def make_feature(
    event_id, time_ms, lon=10.0, lat=45.0, depth=5.0, mag=3.0, place="Somewhere"
) -> dict:
    """Build a raw feed row containing a GeoJSON feature."""
    feature = {
        "type": "Feature",
        "id": event_id,
        "properties": {"mag": mag, "place": place, "time": time_ms},
        "geometry": {"type": "Point", "coordinates": [lon, lat, depth]},
    }
    return {"feature": json.dumps(feature)}


def epoch_ms(text: str) -> int:
    """Convert an ISO-format UTC timestamp to epoch milliseconds."""
    return round(
        (datetime.fromisoformat(text) - datetime(1970, 1, 1)).total_seconds() * 1000
    )


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_document(path: Path) -> ElementTree.Element:
    """Read the ``Document`` element of a KML or KMZ file, stripping namespaces from tags."""
    if path.suffix == ".kmz":
        with zipfile.ZipFile(path) as archive:
            assert archive.namelist() == ["doc.kml"]
            root = ElementTree.fromstring(archive.read("doc.kml"))
    else:
        root = ElementTree.parse(path).getroot()
    assert root.tag == "{http://www.opengis.net/kml/2.2}kml"
    for element in root.iter():
        element.tag = element.tag.partition("}")[2]
    return root.find("Document")


def read_placemarks(path: Path) -> list[ElementTree.Element]:
    """Read a file's placemarks, asserting that the file is self-contained."""
    document = read_document(path)
    assert {element.tag for element in document} <= {"Style", "Placemark"}
    placemarks = document.findall("Placemark")
    styles = {f"#{style.get('id')}" for style in document.findall("Style")}
    assert {placemark.findtext("styleUrl") for placemark in placemarks} <= styles | {
        None
    }
    return placemarks


def parse_coordinates(geometry: ElementTree.Element) -> list[tuple[float, ...]]:
    """Parse the first coordinate list within an element."""
    text = geometry.findtext(".//coordinates")
    return [tuple(map(float, position.split(","))) for position in text.split()]


class Site:
    """Runs jobs against a landing directory and warehouse, caching each job's default result."""

    def __init__(self, spark: SparkSession, landing_dir: str, warehouse_dir: str):
        self._arguments = (spark, landing_dir, warehouse_dir)
        self._results = {}
        self.warehouse = Warehouse(spark, warehouse_dir)

    def run(self, job, **options) -> DataFrame:
        return job(*self._arguments, **options)

    def result(self, job) -> pa.Table:
        if job not in self._results:
            self._results[job] = self.run(job).toArrow()
            if self.published(job).exists():
                shutil.copytree(self.published(job), self.export(job))
        return self._results[job]

    def rows(self, job) -> list[dict]:
        return self.result(job).to_pylist()

    def export(self, job) -> Path:
        """Return the path to a snapshot of the default run's export, unaffected by later runs."""
        self.result(job)
        return to_local_path(self.warehouse.folder.locate(f"copies/{job.__name__}"))

    def published(self, job) -> Path:
        """Return the stable path of the job's current export."""
        return to_local_path(
            self.warehouse.folder.locate(f"exports/{job.__name__}/current")
        )

    def exported_json(self, job) -> list[dict]:
        parts = sorted(self.export(job).glob("part-*"))
        return [
            json.loads(line)
            for part in parts
            for line in part.read_bytes().splitlines()
        ]
