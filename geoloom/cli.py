"""Command-line interface: ``python -m geoloom JOB --landing DIR --warehouse DIR [options]``.

Each public function in the job modules becomes a subcommand, with its keyword-only parameters
exposed as options.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from geoloom.plans import entry_points, maintenance, provider_files, weekly_maps
from geoloom.plans.models import clusters, features, provinces, regressions
from geoloom.plans.quakes import exports as quake_exports
from geoloom.plans.quakes import loads as quake_loads
from geoloom.plans.quakes import reports as quake_reports
from geoloom.plans.quakes import searches as quake_searches
from geoloom.plans.transit import exports as transit_exports
from geoloom.plans.transit import loads as transit_loads
from geoloom.plans.transit import reports as transit_reports
from geoloom.plans.weather import exports as weather_exports
from geoloom.plans.weather import loads as weather_loads
from geoloom.plans.weather import reports as weather_reports
from geoloom.session import build_session
from geoloom.storage.warehouse import Warehouse
from geoloom.streaming import jobs as streams

JOB_MODULES = (
    *(weather_loads, weather_reports, weather_exports),
    *(quake_loads, quake_searches, quake_reports, quake_exports),
    *(transit_loads, transit_reports, transit_exports),
    *(features, regressions, clusters, provinces),
    *(provider_files, weekly_maps, streams, entry_points, maintenance),
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="geoloom",
        description="Weather, earthquake and transit jobs on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--landing", required=True, help="folder where raw data lands"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder of tables and exports"
        )
        subparser.add_argument(
            "--output", help="new folder for the result, else a few rows print"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json"), default="parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, and write or show its result."""
    options = vars(build_parser().parse_args(arguments))
    name, landing, warehouse, output, file_format = (
        options.pop(key) for key in ("job", "landing", "warehouse", "output", "format")
    )
    spark = build_session(f"geoloom {name}")
    result = get_jobs()[name](spark, landing, warehouse, **options)
    if output:
        result.write.format(file_format).option("ignoreNullFields", False).save(output)
    else:
        result.show()
    if (export := Warehouse(spark, warehouse).export(name)).exists():
        print(json.dumps({"export": name, "folder": export.address}))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = (
        datetime.now(UTC).date() if parameter.name == "today" else parameter.default
    )
    option_type = _unwrap_optional(parameter.annotation)
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    display_default = (
        ",".join(map(str, default)) if isinstance(default, tuple) else default
    )
    parser.add_argument(
        flag,
        type=_make_option_parser(parameter.annotation),
        default=default,
        metavar=",".join(getattr(option_type, "_fields", [parameter.name])).upper(),
        help=f"default: {display_default}",
    )


def _unwrap_optional(annotation):
    """Return ``T`` for a ``T | None`` annotation. Non-union types are returned unchanged."""
    if isinstance(annotation, UnionType):
        return next(arg for arg in get_args(annotation) if arg is not NoneType)
    return annotation


def _make_option_parser(annotation) -> Callable[[str], object]:
    """Build a function that parses an option string into the annotated type.

    Lists and tuples are comma-separated. For optional types, an empty string parses to ``None``.
    """
    option_type = _unwrap_optional(annotation)

    def parse_option(text: str):
        if not text and option_type is not annotation:
            return None
        if get_origin(option_type) is Sequence:
            return [get_args(option_type)[0](part) for part in text.split(",")]
        if issubclass(option_type, tuple):
            parts = zip(
                get_type_hints(option_type).values(), text.split(","), strict=True
            )
            return option_type(
                *(_make_option_parser(hint)(part) for hint, part in parts)
            )
        return date.fromisoformat(text) if option_type is date else option_type(text)

    return parse_option
