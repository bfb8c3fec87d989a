"""Detect new and revised events in a reloaded catalogue."""

from pyspark.sql import DataFrame

# An event is revised if any of these columns differs under null-safe comparison.
TRACKED_COLUMNS = ("event_time", "place", "magnitude", "depth", "latitude", "longitude")

_TRACKED_STRUCT = f"struct({', '.join(TRACKED_COLUMNS)})"


def detect_changes(
    reloaded: DataFrame, stored: DataFrame, logged_changes: DataFrame
) -> DataFrame:
    """Return each reloaded event's tracked columns, their ``previous`` values and an ``outcome``.

    The outcome is ``inserted``, ``revised`` or ``unchanged``. ``logged_changes`` holds the changes
    recorded by an earlier attempt for the same day. That attempt may also have written them to the
    table, so the previous values of those events come from the log instead of ``stored``.
    """
    outcome_expr = (
        "CASE WHEN previous IS NULL THEN 'inserted' "
        f"WHEN previous <=> {_TRACKED_STRUCT} THEN 'unchanged' ELSE 'revised' END"
    )
    return (
        reloaded.select("event_id", *TRACKED_COLUMNS)
        .join(
            stored.selectExpr("event_id", f"{_TRACKED_STRUCT} AS stored"),
            "event_id",
            "left",
        )
        .join(
            logged_changes.select("event_id", "outcome", "previous"), "event_id", "left"
        )
        .selectExpr(
            "event_id",
            *TRACKED_COLUMNS,
            "if(outcome IS NULL, stored, previous) AS previous",
        )
        .selectExpr("*", f"{outcome_expr} AS outcome")
    )


def with_outcomes(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each event to its outcome, defaulting to ``kept`` for events that were not reloaded."""
    outcomes = changes.selectExpr(
        "event_id",
        "outcome",
        "if(outcome = 'revised', previous.event_time, NULL) AS previous_time",
        "if(outcome = 'revised', previous.magnitude, NULL) AS previous_magnitude",
    )
    event_details = events.select("event_id", *TRACKED_COLUMNS, "quadrant")
    return event_details.join(outcomes, "event_id", "left").fillna({"outcome": "kept"})
