"""Jobs that derive segments, links, patterns and samples from the transit tables.

The ``feed_ids`` and ``agency_ids`` parameters filter agencies; all are included by default.

The first job that returns all stored stop times or segments also writes a copy bucketed by trip.
Until the data changes, that job and the other segment jobs read the copy without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.operators.transit import calendars, network, sampling, timetable
from geoloom.operators.transit.lines import TRIP_KEY
from geoloom.operators.transit.network import AGENCY, LINK
from geoloom.plans.transit import recipes
from geoloom.plans.workspace import Workspace
from geoloom.storage.scratch import materialize

VEHICLES = 20
TRIPS_PER_VEHICLE = 10
PATH_POINTS = 100


def agency_network(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Join agencies, routes, trips, stop times and stops into a denormalized timetable."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    parent_tables = map(
        work.rows, (recipes.agencies, recipes.routes, recipes.routed_trips)
    )
    selected_trips = network.filter_by_agency(
        network.denormalize_trips(*parent_tables), feed_ids, agency_ids
    )
    if recipes.is_timetable_stored(work):
        trip_timetable = timetable.of_trips(
            recipes.get_bucketed_timetable(work), selected_trips
        )
        return timetable.calls(trip_timetable).select(*network.FLAT_COLUMNS)
    return network.denormalize_timetable(
        recipes.get_trip_stop_times(work, selected_trips), work.rows(recipes.stops)
    )


def route_service_days(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute trip counts and service hours per route and date, applying calendar exceptions."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    trips = materialize(
        work.rows(recipes.routed_trips).select(*TRIP_KEY, "route_id", "service_id")
    )
    route_services = materialize(
        calendars.aggregate_route_services(
            trips, recipes.get_trip_stop_times(work, trips)
        )
    )
    service_dates = calendars.expand_service_dates(
        work.rows(recipes.calendar).join(
            route_services, calendars.SERVICE_KEY, "left_semi"
        ),
        work.rows(recipes.calendar_dates),
    )
    return calendars.aggregate_route_days(
        route_services, service_dates, work.rows(recipes.routes)
    )


def trip_segments(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    long_haul: bool = False,
) -> DataFrame:
    """Split each trip into segments between consecutive stops, with length and display band."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    if recipes.is_timetable_stored(work):
        enriched_segments = timetable.segments(recipes.get_bucketed_timetable(work))
    else:
        segments = network.segments(work.rows(recipes.stop_times))
        enriched_segments = network.with_segment_endpoints(
            segments, work.rows(recipes.stops)
        )
    return network.with_display_band(enriched_segments, long_haul).select(
        *TRIP_KEY,
        "segment_no",
        "from_stop_id",
        "to_stop_id",
        "distance_km",
        "altitude_m",
        "view_scale",
    )


def trip_endpoints(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each trip's first and last stop, its label, and whether it has intermediate stops."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return network.get_trip_endpoints(
        work.rows(recipes.stop_times), work.rows(recipes.stops)
    )


def network_edges(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate each agency's trips into directed links, with length and segment count."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    links = network.links(recipes.get_agency_segments(work, feed_ids, agency_ids))
    enriched_links = network.with_segment_endpoints(links, work.rows(recipes.stops))
    return enriched_links.select(*LINK, "segment_count", "distance_km")


def link_run_times(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Compute scheduled run times and speed per link, to detect slow or infeasible links."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    selected_trips = network.filter_by_agency(
        recipes.get_agency_trips(work), feed_ids, agency_ids
    )
    trip_timetable = timetable.of_trips(
        recipes.get_bucketed_timetable(work), selected_trips
    )
    return timetable.run_times(timetable.segments(trip_timetable, keep=["agency_id"]))


def network_stops(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
) -> DataFrame:
    """List the stops in each agency's network, with the length of each stop's first segment."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    links = network.build_links_with_first_segment(
        recipes.get_agency_segments(work, feed_ids, agency_ids)
    )
    return network.served_stops(
        network.with_segment_endpoints(links, work.rows(recipes.stops))
    )


def network_extent(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
    all_stops: bool = False,
) -> DataFrame:
    """Compute the bounding box and midpoint of each agency's network for the map viewport."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    segments = recipes.get_agency_segments(work, feed_ids, agency_ids)
    return network.compute_agency_extents(segments, work.rows(recipes.stops), all_stops)


def network_components(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the connected components of each feed's network, to detect isolated lines and stops."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return network.find_connected_components(
        recipes.get_all_segments(work), work.rows(recipes.stops)
    )


def route_patterns(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group each route's trips by the exact sequence of stops that they serve."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return network.find_stop_patterns(
        work.settled(recipes.stop_times), work.rows(recipes.routed_trips)
    )


def densify_segments(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    feed_ids: Sequence[int] | None = None,
    agency_ids: Sequence[str] | None = None,
    points: int = PATH_POINTS,
) -> DataFrame:
    """Interpolate evenly spaced points along each link, with their step lengths."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    links = network.links(recipes.get_agency_segments(work, feed_ids, agency_ids))
    return network.densify(
        network.with_segment_endpoints(links, work.rows(recipes.stops)), LINK, points
    )


def cap_trips_per_route(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    vehicles: int = VEHICLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly downsample each route to at most ten trips per displayed vehicle."""
    trips = Workspace(spark, landing_dir, warehouse_dir).rows(recipes.routed_trips)
    return sampling.cap_per_route(trips, TRIPS_PER_VEHICLE * vehicles, seed)


def sample_trips(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    vehicles: int = VEHICLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each agency's trips with replacement, to display as vehicles."""
    trips = recipes.get_agency_trips(Workspace(spark, landing_dir, warehouse_dir))
    return sampling.sample_per_agency(trips, vehicles, seed)


def segment_coverage(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    vehicles: int = VEHICLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find links not covered by an agency's sampled trips, so they can be rendered separately."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    trips = recipes.get_agency_trips(work)
    flagged_trips = sampling.mark_sampled_trips(
        trips, sampling.sample_per_agency(trips, vehicles, seed)
    )
    return sampling.compute_link_coverage(
        recipes.get_trip_segments(work, flagged_trips, keep=["agency_id", "is_drawn"])
    )


def list_vehicle_legs(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    vehicles: int = VEHICLES,
    seed: int = DEFAULT_SEED,
    long_haul: bool = False,
) -> DataFrame:
    """List the legs of each sampled trip, with the trip label and each leg's display band.

    These legs and the paths from :func:`densify_segments` are enough to animate the vehicles.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)
    sampled_trips = materialize(
        sampling.sample_per_agency(recipes.get_agency_trips(work), vehicles, seed)
    )
    stop_times = materialize(
        work.rows(recipes.stop_times).join(sampled_trips, TRIP_KEY, "left_semi")
    )
    stops = work.rows(recipes.stops)
    legs = network.with_display_band(
        network.with_segment_endpoints(network.segments(stop_times), stops), long_haul
    )
    return (
        sampled_trips.join(network.get_trip_endpoints(stop_times, stops), TRIP_KEY)
        .join(legs, TRIP_KEY)
        .select(
            *AGENCY,
            *("draw_no", "segment_no", "trip_id", "trip_label", "is_long"),
            *("from_stop_id", "to_stop_id", "distance_km", "altitude_m", "view_scale"),
        )
    )
