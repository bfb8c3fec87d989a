"""Render a DataFrame with a map layer and write it as complete KML or KMZ documents."""

from pyspark.sql import DataFrame

from geoloom.functions.expressions import literal
from geoloom.operators.drawing import Layer
from geoloom.sinks.documents import DocumentLayout, write_documents

KML_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<kml xmlns="http://www.opengis.net/kml/2.2"><Document>\n'
)
KML_FOOTER = "</Document></kml>\n"
KMZ_MEMBER = "doc.kml"


def write_kml(
    df: DataFrame,
    layer: Layer,
    output_dir: str,
    *,
    zipped: bool = False,
    name: str = "map",
    document: str | None = None,
) -> DataFrame:
    """Write one map per value of ``document``, or by default a single map called ``name``.

    The single map is written even if ``df`` is empty. Names must be path-safe. Each map goes to
    one file regardless of size, with one placemark per line. Returns the file manifest described
    in :func:`geoloom.sinks.documents.write_documents`.
    """
    styles = "".join(f"{style.element()}\n" for style in layer.styles)
    layout = DocumentLayout(
        folder=output_dir,
        rows_per_task=layer.rows_per_task,
        extension="kmz" if zipped else "kml",
        head=KML_HEADER + styles,
        tail=KML_FOOTER,
        zip_member=KMZ_MEMBER if zipped else None,
        document_if_empty=None if document else name,
    )
    return write_documents(
        df.selectExpr("*", f"{document or literal(name)} AS document"),
        layer.order,
        lambda partitioned_df: layer.draw(partitioned_df).withColumnRenamed(
            "placemark", "line"
        ),
        layout,
    )


def with_file_path(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Replace the ``file_name`` column with the full ``file_path`` under ``output_dir``."""
    path_expr = f"concat({literal(output_dir.removeprefix('file:'))}, '/', file_name)"
    return files_df.selectExpr("* EXCEPT (file_name)", f"{path_expr} AS file_path")
