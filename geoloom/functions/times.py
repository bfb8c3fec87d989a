"""UTC conversion and formatting of epoch milliseconds, independent of the session time zone."""

from datetime import date

from geoloom.functions.expressions import format_template

DAY_MS = 86_400_000


def date_literal(day: date) -> str:
    """Build a typed DATE literal, which allows predicate pushdown to Parquet scans."""
    return f"DATE '{day.isoformat()}'"


def midnight_ms(day: str) -> str:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return f"(unix_date({day}) * {DAY_MS}L)"


def utc_date(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(int(({epoch_ms} - pmod({epoch_ms}, {DAY_MS})) div {DAY_MS}))"


def format_seconds_as_time(seconds: str) -> str:
    """Format seconds since midnight as ``HH:MM:SS``. Hours may exceed 24."""
    parts = (f"{seconds} div 3600", f"{seconds} div 60 % 60", f"{seconds} % 60")
    hh, mm, ss = (f"lpad(string({part}), 2, '0')" for part in parts)
    return f"concat({hh}, ':', {mm}, ':', {ss})"


def format_utc_time(epoch_ms: str) -> str:
    """Format the UTC time of day as ``HH:mm:ss``, truncating fractional seconds."""
    return format_seconds_as_time(f"(pmod({epoch_ms}, {DAY_MS}) div 1000)")


def format_utc_datetime(epoch_ms: str, template: str = "{date} {clock}") -> str:
    """Format the UTC date and time of day using ``template``."""
    return format_template(
        template, date=utc_date(epoch_ms), clock=format_utc_time(epoch_ms)
    )


def format_kml_time(epoch_ms: str) -> str:
    """Format epoch milliseconds as a KML timestamp, such as ``2023-05-01T08:09:10.123000Z``."""
    return format_template(
        "{seconds}.{millis}000Z",
        seconds=format_utc_datetime(epoch_ms, "{date}T{clock}"),
        millis=f"lpad(string(pmod({epoch_ms}, 1000)), 3, '0')",
    )
