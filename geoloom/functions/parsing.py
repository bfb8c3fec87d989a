"""Strict parsers for string fields in raw feeds. Malformed input yields null, never an error.

Spark's casts are far more permissive than the feed formats (``NaN``, ``1e3``, ``2023-1-5 junk``),
so each parser validates the format before casting.
"""

from geoloom.functions.expressions import literal

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
MINUTES_AND_SECONDS = r":[0-5]\d:[0-5]\d"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    anchored = literal(rf"\A{pattern}\z")
    return f"({text} RLIKE {anchored})"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"if({matches(text, pattern)}, {value}, NULL)"


def empty_to_null(text: str) -> str:
    """Replace an empty string with null."""
    return f"if({text} = '', NULL, {text})"


def comma_number(text: str) -> str:
    """Parse a number with a decimal comma or point, such as ``-0,3``."""
    return _if_matches(
        text, r" *[+-]?\d+(?:[.,]\d+)? *", f"double(replace({text}, ',', '.'))"
    )


def point_number(text: str) -> str:
    """Parse a number that uses a point as the decimal separator."""
    return _if_matches(text, r" *[+-]?\d+(?:\.\d+)? *", f"double({text})")


def whole_number(text: str) -> str:
    """Parse an integer of up to nine digits."""
    return _if_matches(text, r" *[+-]?\d{1,9} *", f"int({text})")


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def iso_date(text: str) -> str:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _if_matches(text, ISO_DATE, f"try_cast({text} AS date)")


def compact_date(text: str) -> str:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    iso_text = (
        f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return iso_date(iso_text)


def parse_utc_timestamp(text: str) -> str:
    """Parse a valid UTC timestamp such as ``2024-03-09T14:00:00``."""
    pattern = rf"{ISO_DATE}T(?:[01]\d|2[0-3]){MINUTES_AND_SECONDS}"
    return _if_matches(text, pattern, f"try_cast(concat({text}, 'Z') AS timestamp)")


def dms_degrees(text: str) -> str:
    """Parse ``DDMMSS`` plus a hemisphere letter as decimal degrees. South and west are negative."""
    degrees, minutes, seconds = (
        f"int(substr({text}, {start}, 2))" for start in (1, 3, 5)
    )
    sign = f"if(substr({text}, 7) IN ('S', 'W'), -1, 1)"
    value = f"{sign} * ({degrees} + {minutes} / 60 + {seconds} / 3600)"
    return _if_matches(text, r"\d{6}[NSEW]", value)


def is_clock_time(text: str) -> str:
    """Check whether ``text`` matches ``H:MM:SS`` or ``HH:MM:SS``. Hours may exceed 24."""
    return matches(text, rf"\d\d?{MINUTES_AND_SECONDS}")


def clock_seconds(text: str) -> str:
    """Convert a time already validated by :func:`is_clock_time` to seconds since midnight."""
    hours = f"try_cast(substring_index({text}, ':', 1) AS int)"
    minutes, seconds = (
        f"try_cast(substr({text}, {start}, 2) AS int)" for start in (-5, -2)
    )
    return f"({hours} * 3600 + {minutes} * 60 + {seconds})"
