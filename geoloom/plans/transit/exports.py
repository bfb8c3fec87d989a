"""Jobs that export the stored transit tables as maps and GTFS feeds.

Each job overwrites the export of the same name.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.transit import lines, records, shapes
from geoloom.operators.versions import union_all
from geoloom.plans.transit import recipes
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.sinks.gtfs import write_feeds
from geoloom.sources.gtfs_uploads import read_uploads


def transit_network_kml(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
    long_haul: bool = False,
) -> DataFrame:
    """Export one KML document of stops and links per agency, with altitude based on length.

    With ``long_haul``, all shapes are drawn at the maximum altitude.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)
    run_concurrently(
        spark, partial(work.stored, recipes.stops), partial(work.stored, recipes.routes)
    )
    for table_def in (recipes.trips, recipes.stop_times):
        work.stored(table_def)
    shapes_df = recipes.network_shapes(work, feed_ids, agency_ids, long_haul)
    layer = shapes.network_layer(long_haul)
    work.export_maps("transit_network_kml", shapes_df, layer, shapes.AGENCY_DOCUMENT)
    return shapes_df


def export_gtfs(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the stored tables as one GTFS feed per feed id, and return the records read back.

    Raises ``ValueError`` before writing the export if the referential integrity check fails.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)
    stored_tables = recipes.get_stored_tables(work)
    orphan_sample = union_all(
        lines.find_broken_references(
            rules, stored_tables[rules.name], recipes.get_known_ids(work, rules)
        )
        for rules in recipes.ALL_RULES
        if rules.references
    ).take(5)
    if orphan_sample:
        raise ValueError(
            f"the transit tables hold broken references, such as {orphan_sample}"
        )

    export = work.warehouse.export("export_gtfs")
    with export.new_run() as output_dir:
        write_feeds(stored_tables, output_dir)
    return records.format_exported_records(read_uploads(spark, export.address).records)
