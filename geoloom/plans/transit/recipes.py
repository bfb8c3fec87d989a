"""Definitions of the seven transit tables, derived from raw GTFS lines and from each other."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from geoloom.operators.joins import shuffle_hash_lookup
from geoloom.operators.transit import lines, network, shapes, timetable
from geoloom.operators.transit.lines import FileRules
from geoloom.operators.versions import union_all
from geoloom.plans.workspace import TableDefinition, Workspace
from geoloom.session import run_concurrently
from geoloom.storage import tables
from geoloom.storage.bucketed import BucketedCopy
from geoloom.storage.scratch import materialize

# Rules for the parent files that each foreign key column references.
_PARENT_RULES_BY_COLUMN = {
    "agency_id": [lines.AGENCY],
    "service_id": [lines.CALENDAR, lines.CALENDAR_DATES],
    "route_id": [lines.ROUTES],
    "trip_id": [lines.TRIPS],
    "stop_id": [lines.STOPS],
}


def get_known_ids(work: Workspace, rules: FileRules) -> dict[str, DataFrame]:
    """Return the valid parent ids for each foreign key column of a file."""
    return {
        column: _ids(work, column, _PARENT_RULES_BY_COLUMN[column])
        for column in rules.references
    }


def get_expected_ids(work: Workspace, rules: FileRules) -> dict[str, DataFrame]:
    """Return the ids that :func:`get_known_ids` will return after the raw lines are imported."""
    expected_ids = {}
    for column in rules.references:
        sources = []
        for parent in _PARENT_RULES_BY_COLUMN[column]:
            raw_lines = work.landing.gtfs_lines(parent.name)
            sources.append(
                lines.get_valid_lines(parent, raw_lines, get_expected_ids(work, parent))
            )
            sources.append(work.warehouse.read(BY_FILE[parent.name].table))
        expected_ids[column] = _union_distinct_ids(column, sources)
    return expected_ids


def accepted_lines(work: Workspace, rules: FileRules) -> DataFrame:
    """Return a file's raw lines that pass validation and foreign key checks."""
    return lines.get_valid_lines(
        rules, work.landing.gtfs_lines(rules.name), get_known_ids(work, rules)
    )


def _ids(work: Workspace, column: str, parent_rules: Sequence[FileRules]) -> DataFrame:
    """Return the distinct ids defined by the parent files.

    Files that are not stored yet skip deduplication, since it does not change the set of ids.
    """
    return _union_distinct_ids(
        column, [work.rows(_ID_SOURCES[rules.name]) for rules in parent_rules]
    )


def _union_distinct_ids(column: str, sources: Sequence[DataFrame]) -> DataFrame:
    return union_all(df.select("feed_id", column) for df in sources).distinct()


def _get_latest_rows(rules: FileRules, work: Workspace) -> DataFrame:
    return lines.deduplicate_lines(rules, accepted_lines(work, rules))


def build_table_rows(
    work: Workspace, rules: FileRules, valid_lines: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Build a file's table rows from ``valid_lines``, the validated subset of ``raw_lines``."""
    if rules is lines.STOP_TIMES:
        return lines.order_stop_times(valid_lines, sized_by=raw_lines)
    latest_rows = lines.deduplicate_lines(rules, valid_lines)
    if rules is lines.TRIPS:
        return lines.with_service_source(
            latest_rows, _ids(work, "service_id", [lines.CALENDAR])
        )
    return latest_rows


def _derive_table_rows(rules: FileRules, work: Workspace) -> DataFrame:
    return build_table_rows(
        work, rules, accepted_lines(work, rules), work.landing.gtfs_lines(rules.name)
    )


agencies = TableDefinition(
    tables.GTFS_AGENCY, partial(_derive_table_rows, lines.AGENCY)
)
calendar = TableDefinition(
    tables.GTFS_CALENDAR, partial(_derive_table_rows, lines.CALENDAR)
)
calendar_dates = TableDefinition(
    tables.GTFS_CALENDAR_DATES, partial(_derive_table_rows, lines.CALENDAR_DATES)
)
stops = TableDefinition(tables.GTFS_STOPS, partial(_derive_table_rows, lines.STOPS))
routes = TableDefinition(tables.GTFS_ROUTES, partial(_derive_table_rows, lines.ROUTES))
trips = TableDefinition(tables.GTFS_TRIPS, partial(_derive_table_rows, lines.TRIPS))
stop_times = TableDefinition(
    tables.GTFS_STOP_TIMES, partial(_derive_table_rows, lines.STOP_TIMES)
)

# Read-only trips definition for jobs that do not need service_source.
routed_trips = TableDefinition(
    tables.GTFS_TRIPS, partial(_get_latest_rows, lines.TRIPS)
)

BY_FILE = {
    "agency": agencies,
    "calendar": calendar,
    "calendar_dates": calendar_dates,
    "stops": stops,
    "routes": routes,
    "trips": trips,
    "stop_times": stop_times,
}

# Parent tables load before child tables. Files within a step are independent of each other.
LOAD_ORDER = (
    (lines.AGENCY, lines.CALENDAR, lines.CALENDAR_DATES, lines.STOPS),
    (lines.ROUTES,),
    (lines.TRIPS,),
    (lines.STOP_TIMES,),
)
ALL_RULES = tuple(rules for step in LOAD_ORDER for rules in step)

_ID_SOURCES = {
    rules.name: TableDefinition(
        BY_FILE[rules.name].table, partial(accepted_lines, rules=rules)
    )
    for rules in ALL_RULES
}


def get_stored_tables(work: Workspace) -> dict[str, DataFrame]:
    """Return the seven stored tables keyed by file name, building any that are missing."""
    stored_tables = {}
    for step in LOAD_ORDER:
        names = [rules.name for rules in step]
        build_tasks = (partial(work.stored, BY_FILE[name]) for name in names)
        stored_tables.update(zip(names, run_concurrently(work.spark, *build_tasks)))
    return stored_tables


def get_timetable_copy(work: Workspace) -> BucketedCopy:
    """Return a handle to the stop times bucketed by trip. The copy may not be written yet."""
    return BucketedCopy(
        work.spark, work.warehouse, "timetable", [stop_times.table, stops.table]
    )


def is_timetable_stored(work: Workspace) -> bool:
    """Return whether the source tables of the bucketed timetable exist in the warehouse."""
    return work.warehouse.exists(stop_times.table) and work.warehouse.exists(
        stops.table
    )


def get_bucketed_timetable(work: Workspace) -> DataFrame:
    """Read the bucketed timetable, writing it first if needed.

    Reusing the bucketed copy means stop times are shuffled only once after each change.
    """
    stops_df = work.stored(stops)
    stop_times_df = work.stored(stop_times)
    bucketed_copy = get_timetable_copy(work)
    if not bucketed_copy.exists():
        blocks = timetable.in_blocks(stop_times_df, stops_df)
        bucketed_copy.write(
            blocks, timetable.BLOCK, ["stop_order"], stop_times_df.count()
        )
    return bucketed_copy.read()


def get_agency_trips(work: Workspace) -> DataFrame:
    """Return all trips with their route and agency."""
    return network.join_trip_agencies(work.rows(routed_trips), work.rows(routes))


def get_trip_stop_times(work: Workspace, selected_trips: DataFrame) -> DataFrame:
    """Return the stop times of the selected trips, including the trip columns.

    If stop times are not stored yet, a single join to the trips both validates and enriches them.
    """
    if work.warehouse.exists(stop_times.table):
        return shuffle_hash_lookup(
            work.rows(stop_times), selected_trips, lines.TRIP_KEY
        )
    return build_table_rows(
        work, lines.STOP_TIMES, *_get_stop_time_lines(work, selected_trips)
    )


def get_trip_segments(
    work: Workspace, selected_trips: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the segments of the selected trips, including the trip columns in ``keep``."""
    if work.warehouse.exists(stop_times.table):
        return network.segments(get_trip_stop_times(work, selected_trips), keep)
    return lines.build_segments(*_get_stop_time_lines(work, selected_trips), keep)


def get_all_segments(work: Workspace) -> DataFrame:
    """Return the segments of all trips."""
    if work.warehouse.exists(stop_times.table):
        return network.segments(work.rows(stop_times))
    return get_trip_segments(work, _ids(work, "trip_id", [lines.TRIPS]), keep=[])


def _get_stop_time_lines(
    work: Workspace, selected_trips: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the selected trips' valid stop time lines, and all raw stop time lines."""
    raw_lines = work.landing.gtfs_lines("stop_times")
    known_ids = {
        "stop_id": _ids(work, "stop_id", [lines.STOPS]),
        "trip_id": selected_trips,
    }
    return lines.get_valid_lines(lines.STOP_TIMES, raw_lines, known_ids), raw_lines


def get_agency_segments(
    work: Workspace,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the segments of the selected agencies' trips, each with its ``agency_id``."""
    selected_trips = network.filter_by_agency(
        get_agency_trips(work), feed_ids, agency_ids
    )
    if (bucketed_copy := get_timetable_copy(work)).exists():
        return timetable.segments(
            timetable.of_trips(bucketed_copy.read(), selected_trips), keep=["agency_id"]
        )
    return get_trip_segments(work, selected_trips, keep=["agency_id"])


def network_shapes(
    work: Workspace,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
    long_haul: bool = False,
) -> DataFrame:
    """Build the stop and link shapes for the selected agencies' maps."""
    links = network.build_links_with_first_segment(
        get_agency_segments(work, feed_ids, agency_ids)
    )
    enriched_links = materialize(
        network.with_segment_endpoints(links, work.settled(stops))
    )
    return materialize(shapes.network_shapes(enriched_links, long_haul))
