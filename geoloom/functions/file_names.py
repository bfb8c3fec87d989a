"""Sort keys for landing files, derived from file names rather than modification times.

A file name contains a timestamp in one of these formats:

* a counter or epoch seconds, up to ten digits: ``17``, ``1709251200``;
* epoch milliseconds: ``1709251200000``;
* a UTC date with an optional time: ``20240301``, ``20240301_0800``, ``2024-03-01T08-00-30``.

The timestamp may be followed by a part number, as in ``17_2`` or ``17_part25000``. Four to six
digits directly after a date are parsed as a time, so such part numbers need the ``part`` prefix.
"""

from geoloom.functions.expressions import literal

_DATE = r"(?:19|20)\d\d-?(?:0[1-9]|1[0-2])-?[0-3]\d"
_TIME = r"[T_ -]?\d\d-?\d\d(?:-?\d\d)?|[_-]\d{5}"
_PART = r"[_-](?:part[_-]?)?(\d+)"
_TIMESTAMP_PATTERN = literal(
    rf"^(?:({_DATE}(?:{_TIME})?)|(\d{{1,10}}+)(\d{{3}})?)(?:{_PART})?(?!\d)"
)


def parse_timestamp_ms(text: str) -> str:
    """Parse the leading timestamp as milliseconds: 0 for an empty string, null if invalid."""
    digits = f"regexp_replace({_extract_group(text, 1)}, '[^0-9]', '')"
    padded = f"if(length({digits}) % 2 = 0, concat(rpad({digits}, 14, '0'), 'Z'), NULL)"
    datetime_ms = f"unix_millis(try_to_timestamp({padded}, 'yyyyMMddHHmmssX'))"
    millis = f"coalesce(try_cast({_extract_group(text, 3)} AS int), 0)"
    numeric_ms = f"try_cast({_extract_group(text, 2)} AS bigint) * 1000 + {millis}"
    return f"if({text} = '', 0, coalesce({numeric_ms}, {datetime_ms}))"


def parse_part_number(text: str) -> str:
    """Parse the part number after the timestamp: 0 if absent, null if it overflows a bigint."""
    return f"try_cast(concat('0', {_extract_group(text, 4)}) AS bigint)"


def _extract_group(text: str, group: int) -> str:
    return f"regexp_extract({text}, {_TIMESTAMP_PATTERN}, {group})"
