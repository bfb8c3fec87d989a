"""Validate, parse and deduplicate the raw lines of the seven GTFS files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns, literal
from geoloom.functions.parsing import (
    clock_seconds,
    compact_date,
    empty_to_null,
    is_clock_time,
    point_number,
    whole_number,
)
from geoloom.operators.joins import look_up, shuffle_hash_lookup
from geoloom.operators.ordering import (
    GROUP_ROWS_PER_TASK,
    find_skewed_keys,
    number_skewed_groups,
    with_lead_value,
)
from geoloom.operators.versions import get_latest_per_key, union_all
from geoloom.sources.feeds import GTFS_COLUMNS, WEEKDAYS

TRIP_KEY = ["feed_id", "trip_id"]
_STOP_TIME_ORDER = ("sequence_rank", "load_seq")
_TRIP_WINDOW = (
    f"OVER (PARTITION BY {', '.join(TRIP_KEY)} ORDER BY {', '.join(_STOP_TIME_ORDER)})"
)
_UNREADABLE = "missing or unreadable value"
_UNKNOWN = "unknown reference"

# The files that define these IDs have foreign keys of their own, so the valid IDs come from joins.
_JOINED_IDS = ("route_id", "trip_id")


@dataclass(frozen=True)
class FileRules:
    """Validation and parsing rules for one GTFS file.

    ``checks`` maps raw columns to the conditions a line must satisfy. ``references`` lists the
    foreign keys, which must match a stored row in the same feed. ``values`` maps typed output
    columns to their expressions. Lines are deduplicated by ``key`` within a feed, keeping the
    latest.
    """

    name: str
    key: tuple[str, ...]
    checks: Mapping[str, str]
    values: Mapping[str, str]
    references: tuple[str, ...] = ()


def _non_empty_checks(*names: str) -> dict[str, str]:
    return {name: f"{name} <> ''" for name in names}


def _read(parser: Callable[[str], str], *names: str) -> dict[str, str]:
    return {name: parser(name) for name in names}


def _parseable_checks(parser: Callable[[str], str], *names: str) -> dict[str, str]:
    return {name: f"{parser(name)} IS NOT NULL" for name in names}


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


AGENCY = FileRules(
    "agency",
    key=("agency_id",),
    checks=_non_empty_checks(*GTFS_COLUMNS["agency"]),
    values=_passthrough_columns(*GTFS_COLUMNS["agency"]),
)
CALENDAR = FileRules(
    "calendar",
    key=("service_id",),
    checks=_non_empty_checks("service_id")
    | {day: f"{day} IN ('0', '1')" for day in WEEKDAYS}
    | _parseable_checks(compact_date, "start_date", "end_date"),
    values=_passthrough_columns("service_id")
    | {day: f"{day} = '1'" for day in WEEKDAYS}
    | _read(compact_date, "start_date", "end_date"),
)
CALENDAR_DATES = FileRules(
    "calendar_dates",
    key=("service_id", "exception_date"),
    checks=_non_empty_checks("service_id")
    | _parseable_checks(compact_date, "exception_date")
    | {"exception_type": "exception_type IN ('1', '2')"},
    values=_passthrough_columns("service_id")
    | _read(compact_date, "exception_date")
    | _read(whole_number, "exception_type"),
)
STOPS = FileRules(
    "stops",
    key=("stop_id",),
    checks=_non_empty_checks("stop_id", "stop_name")
    | _parseable_checks(point_number, "stop_lat", "stop_lon"),
    values=_passthrough_columns("stop_id", "stop_name")
    | _read(point_number, "stop_lat", "stop_lon")
    | _read(whole_number, "location_type"),
)
ROUTES = FileRules(
    "routes",
    key=("route_id",),
    checks=_non_empty_checks("route_id"),
    values=_passthrough_columns("route_id", "agency_id")
    | _read(whole_number, "route_type")
    | _read(empty_to_null, "route_short_name", "route_long_name"),
    references=("agency_id",),
)
TRIPS = FileRules(
    "trips",
    key=("trip_id",),
    checks=_non_empty_checks("trip_id"),
    values=_passthrough_columns("trip_id", "route_id", "service_id")
    | _read(empty_to_null, "trip_headsign"),
    references=("route_id", "service_id"),
)
STOP_TIMES = FileRules(
    "stop_times",
    # A line without a sequence number cannot be matched to another, so it is always kept.
    key=("trip_id", "stop_sequence", "if(stop_sequence IS NULL, load_seq, NULL)"),
    checks=_read(is_clock_time, "arrival_time", "departure_time"),
    values=_passthrough_columns("trip_id", "stop_id")
    | _read(whole_number, "stop_sequence")
    | _read(empty_to_null, "stop_headsign")
    | {
        "arrival_s": clock_seconds("arrival_time"),
        "departure_s": clock_seconds("departure_time"),
    }
    | {
        name: f"coalesce({whole_number(name)}, {default})"
        for name, default in {
            "pickup_type": 0,
            "drop_off_type": 0,
            "timepoint": 1,
        }.items()
    },
    # Check trip_id last, so that numbering the stops can reuse that shuffle.
    references=("stop_id", "trip_id"),
)


def get_valid_lines(
    rules: FileRules, lines: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the lines that pass all checks, parsed into typed columns.

    ``lookups`` maps each foreign key column to its valid IDs, which must be unique per feed. Any
    extra lookup columns are included in the output, so one join both validates and enriches a line.
    """
    valid_lines = lines.filter(" AND ".join(rules.checks.values()))
    for column in rules.references:
        if column in _JOINED_IDS:
            valid_lines = shuffle_hash_lookup(
                valid_lines, lookups[column], ["feed_id", column]
            )
        else:
            valid_lines = look_up(
                valid_lines, lookups[column], ["feed_id", column], "inner"
            )
    lookup_cols = [name for name in valid_lines.columns if name not in lines.columns]
    value_exprs = (f"{expr} AS {name}" for name, expr in rules.values.items())
    return valid_lines.selectExpr("feed_id", *value_exprs, "load_seq", *lookup_cols)


def validate_lines(
    rules: FileRules, lines: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Parse all lines and add ``problems``: null for a valid line, otherwise one entry per check."""
    checks = [
        (name, name, condition, _UNREADABLE) for name, condition in rules.checks.items()
    ]
    for column in rules.references:
        lookup_df = lookups[column].selectExpr("*", f"true AS has_{column}")
        lines = look_up(lines, lookup_df, ["feed_id", column])
        checks.append((column, empty_to_null(column), f"has_{column}", _UNKNOWN))
    problem_exprs = ", ".join(
        f"if({condition}, NULL, ({literal(name)} AS column_name, {value} AS value, '{reason}' AS problem))"
        for name, value, condition, reason in checks
    )
    is_valid = " AND ".join(condition for _, _, condition, _ in checks)
    validated_lines = lines.selectExpr(
        "*", f"if({is_valid}, NULL, array({problem_exprs})) AS problems"
    )
    value_exprs = (
        f"if(problems IS NULL, {expr}, NULL) AS {name}"
        for name, expr in rules.values.items()
    )
    return validated_lines.selectExpr("feed_id", *value_exprs, "load_seq", "problems")


def explain_skipped_lines(rules: FileRules, validated_lines: DataFrame) -> DataFrame:
    """Return one row per skipped line and invalid column, with its ``value`` and the reason."""
    file_name_expr = f"{literal(rules.name)} AS file_name"
    problems = validated_lines.selectExpr(
        file_name_expr, "load_seq", "feed_id", "inline(problems)"
    )
    return problems.filter("problem IS NOT NULL")


def deduplicate_lines(rules: FileRules, valid_lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each key within a feed."""
    return get_latest_per_key(valid_lines, ["feed_id", *rules.key])


def with_service_source(trips: DataFrame, weekly_services: DataFrame) -> DataFrame:
    """Add the name of the file defining each trip's service. The weekly calendar takes precedence."""
    lookup_df = weekly_services.selectExpr(
        "feed_id", "service_id", "'calendar' AS service_source"
    )
    trips_with_source = look_up(trips, lookup_df, ["feed_id", "service_id"])
    return trips_with_source.fillna({"service_source": "calendar_dates"})


def order_stop_times(
    stop_times: DataFrame, sized_by: DataFrame, rows_per_task: int = GROUP_ROWS_PER_TASK
) -> DataFrame:
    """Keep the latest stop time per trip and sequence, and add a 1-based ``stop_order``.

    Rows without a sequence sort last, in load order. Skew is detected from the trip sizes in
    ``sized_by``, which may be any superset of ``stop_times``. An unskewed trip needs one shuffle
    and one sort; a trip with more than ``rows_per_task`` rows is spread across tasks instead.
    """
    unskewed, skewed = _number_stop_times(stop_times, sized_by, rows_per_task)
    numbered = unskewed if skewed is None else skewed.unionByName(unskewed)
    return numbered.selectExpr(
        "* EXCEPT (sequence_rank, place)", "int(place) AS stop_order"
    )


def build_segments(
    stop_times: DataFrame,
    sized_by: DataFrame,
    keep: Sequence[str] = (),
    rows_per_task: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Pair consecutive stops, ordered as in :func:`order_stop_times`, retaining the ``keep`` columns.

    Each sort buffers another copy of a task's rows, so unskewed trips are numbered and paired in
    a single sort.
    """
    unskewed, skewed = _number_stop_times(stop_times, sized_by, rows_per_task)
    pairs = unskewed.selectExpr("*", f"lead(stop_id) {_TRIP_WINDOW} AS to_stop_id")
    if skewed is not None:
        skewed_pairs = with_lead_value(
            skewed, TRIP_KEY, "place", "stop_id", "to_stop_id", rows_per_task
        )
        pairs = pairs.unionByName(skewed_pairs)
    return pairs.filter("to_stop_id IS NOT NULL").selectExpr(
        *TRIP_KEY,
        *keep,
        "int(place) AS segment_no",
        "stop_id AS from_stop_id",
        "to_stop_id",
    )


def _number_stop_times(
    stop_times: DataFrame, sized_by: DataFrame, rows_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate stop times and add ``place``, the row number within each trip.

    Returns ``(unskewed, skewed)``, where ``skewed`` is ``None`` if no trip is skewed.
    """
    ranked = stop_times.selectExpr(
        "*", f"coalesce(stop_sequence, {2**31 - 1}) AS sequence_rank"
    )
    skewed_trips = find_skewed_keys(sized_by, TRIP_KEY, rows_per_task)
    if skewed_trips is None:
        return _number_unskewed_stop_times(ranked), None
    skewed_stop_times = deduplicate_lines(
        STOP_TIMES, ranked.join(skewed_trips, TRIP_KEY, "left_semi")
    )
    return (
        _number_unskewed_stop_times(ranked.join(skewed_trips, TRIP_KEY, "left_anti")),
        number_skewed_groups(skewed_stop_times, TRIP_KEY, _STOP_TIME_ORDER, "place"),
    )


def _number_unskewed_stop_times(ranked: DataFrame) -> DataFrame:
    # A row is a duplicate if the next row is a later version of it or the same line loaded again.
    duplicate_checks = (
        f"{name} = lead({name}) {_TRIP_WINDOW}"
        for name in ("stop_sequence", "load_seq")
    )
    return (
        ranked.selectExpr("*", f"{' OR '.join(duplicate_checks)} AS is_replaced")
        .filter("is_replaced IS NOT TRUE")
        .selectExpr(
            "* EXCEPT (is_replaced)", f"bigint(row_number() {_TRIP_WINDOW}) AS place"
        )
    )


def merge_stop_times(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert stop times by trip and sequence, and renumber each trip's stops."""
    combined = stored.drop("stop_order").unionByName(updates)
    return order_stop_times(combined, sized_by=combined)


def diff_stop_times(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the stop times ``after`` a merge, each with its ``outcome`` and ``previous_order``."""
    fallback_key = "if(stop_sequence IS NULL, load_seq, NULL) AS line"
    stop_time_key = f"struct(stop_sequence, {fallback_key}) AS call"
    previous = before.selectExpr(
        *TRIP_KEY, stop_time_key, "load_seq previous_seq", "stop_order previous_order"
    )
    outcome_expr = (
        "CASE WHEN previous_seq IS NULL THEN 'inserted' "
        "WHEN previous_seq = load_seq THEN 'kept' ELSE 'replaced' END AS outcome"
    )
    joined = after.selectExpr("*", stop_time_key).join(
        previous, [*TRIP_KEY, "call"], "left"
    )
    return joined.selectExpr(
        *after.drop("load_seq").columns, outcome_expr, "previous_order"
    )


def mark_stop_times_unchanged(stop_times: DataFrame) -> DataFrame:
    """Return the equivalent of :func:`diff_stop_times` for trips unaffected by a merge."""
    return stop_times.selectExpr(
        "* EXCEPT (load_seq)", "'kept' AS outcome", "stop_order AS previous_order"
    )


def find_broken_references(
    rules: FileRules, lines: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per line and unmatched foreign key, regardless of other validation errors."""
    return union_all(
        look_up(lines, lookups[column], ["feed_id", column], "left_anti").selectExpr(
            f"{literal(rules.name)} AS file_name",
            "load_seq",
            f"{literal(column)} AS column_name",
            "feed_id",
            f"{empty_to_null(column)} AS missing_id",
        )
        for column in rules.references
    )


def build_import_summary(
    validated_files: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count lines read, skipped and replaced by later lines, and rows stored, per feed and file.

    Both arguments are keyed by file name. Each feed gets a row for every file, with zero counts
    for missing files.
    """
    validation_status = "if(problems IS NULL, 'accepted', 'skipped')"
    event_dfs = [
        df.selectExpr("feed_id", f"'{name}' AS file_name", f"{event_expr} AS event")
        for event_expr, dfs_by_file in (
            (validation_status, validated_files),
            ("'stored'", tables),
        )
        for name, df in dfs_by_file.items()
    ]
    event_counts = union_all(event_dfs).groupBy("feed_id", "file_name", "event").count()
    # There are at most three counts per file, so each feed's map stays small.
    counts_by_feed = event_counts.groupBy("feed_id").agg(
        *columns(
            "map_from_entries(collect_list((concat(event, ' ', file_name), count))) AS tally"
        )
    )
    accepted_count, skipped_count, stored_count = (
        f"coalesce(tally[concat('{event} ', file_name)], 0)"
        for event in ("accepted", "skipped", "stored")
    )
    file_names = ", ".join(map(literal, validated_files))
    return counts_by_feed.selectExpr(
        "*", f"explode(array({file_names})) AS file_name"
    ).selectExpr(
        "feed_id",
        "file_name",
        f"{accepted_count} + {skipped_count} AS lines_read",
        f"{skipped_count} AS lines_skipped",
        f"{accepted_count} - {stored_count} AS lines_replaced",
        f"{stored_count} AS rows_stored",
    )
