"""Building blocks for composing Spark SQL expressions."""

import json
from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def format_template(template: str, **values: str) -> str:
    """Substitute each ``{name}`` placeholder in ``template``. Yields null if any value is null."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(literal(text))
        if name:
            parts.append(f"string({values[name]})")
    return f"concat({', '.join(parts)})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from the given field names and value expressions."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def json_object(fields: Mapping[str, str]) -> str:
    """Serialize ``fields`` as a single-line JSON object, including null fields."""
    return f"to_json({named_struct(fields)}, map('ignoreNullFields', 'false'))"


def lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up ``key`` in ``mapping``, yielding null if absent."""
    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {key} {cases} END"


def all_not_null(expressions: Iterable[str]) -> str:
    """Build a predicate that is true when all ``expressions`` are non-null."""
    return " AND ".join(f"{expression} IS NOT NULL" for expression in expressions)


def columns(*expressions: str) -> list[Column]:
    """Convert SQL strings to columns, for methods such as ``agg`` that do not accept strings."""
    return [expr(expression) for expression in expressions]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a small nested Python value to a literal column of ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)
