"""Run a job on files, or a named query on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wellgrid.jobs import county_profile, ingest, maps, study
from wellgrid.plans import (
    assignment,
    boundaries,
    exports,
    models,
    profiles,
    rasters,
    rates,
    updates,
    wells,
)
from wellgrid.session import create_session
from wellgrid.sources.catalog import Catalog
from wellgrid.sources.outputs import OutputFolder

_QUERY_MODULES = (
    rasters,
    boundaries,
    assignment,
    profiles,
    exports,
    rates,
    models,
    wells,
    updates,
)
_OPTION_HELP = {
    "rasters": "a folder of GeoTIFF files, or a .parquet table of them",
    "boundaries": "a folder of shapefiles, or a .parquet table of them",
    "exports": "a folder of .csv and .xls exports, or of the two Parquet tables that hold them",
    "cells": "located cells: CSV, a .parquet path or table:NAME",
    "assigned": "assigned cells: CSV, a .parquet path or table:NAME",
    "database": "the catalog database to load the tables into",
    "catalog": "the output folder of an earlier ingest, catalog or study job",
}
_JOBS = {
    "extract": (county_profile.extract_cells, ["rasters"]),
    "assign": (county_profile.assign_cells, ["cells", "boundaries"]),
    "aggregate": (county_profile.aggregate_profile, ["assigned"]),
    "profile": (county_profile.profile_rasters, ["rasters", "boundaries"]),
    "ingest": (ingest.ingest_folder, ["exports", "database"]),
    "catalog": (ingest.rebuild_with_profile, ["exports", "assigned", "database"]),
    "study": (study.run_and_analyse, ["rasters", "boundaries", "exports", "database"]),
    "analyse": (study.analyse_catalog, ["catalog"]),
    "mosaic": (maps.mosaic_sheets, ["rasters"]),
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    return discover_queries(*_QUERY_MODULES)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, metavar: str, help_text: str
) -> None:
    """Add a repeatable ``KEY=VALUE`` option to the parser."""

    def parse_key_value(text: str) -> list[str]:
        if "=" not in text:
            raise argparse.ArgumentTypeError(f"expected {metavar}")
        return text.split("=", 1)

    parser.add_argument(
        option,
        type=parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wellgrid", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _JOBS.items():
        command = commands.add_parser(
            name, help=_get_doc_summary(job), description=job.__doc__
        )
        for option in options:
            command.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP[option]
            )
        command.add_argument(
            "--output", required=True, help="the folder for results and reports"
        )
        if "rasters" in options:
            _add_key_value_option(
                command,
                "--well-type",
                "PATTERN=TYPE",
                "the well type of matching sheets",
            )
    browse = commands.add_parser("browse", help="Show one page of a stored table.")
    browse.add_argument("table")
    browse.add_argument("--catalog", required=True, help=_OPTION_HELP["catalog"])
    browse.add_argument(
        "--page", type=int, default=1, help="which 50 rows, counted from 1"
    )
    _add_key_value_option(
        browse, "--contains", "COLUMN=TEXT", "a text that a column must hold"
    )
    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser("query", help="Run a named query.")
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="the folder of Parquet tables")
    query.add_argument("--output", help="a folder to store the result in, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("wellgrid").setLevel(logging.INFO)
    try:
        _run_command(args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error


def _run_command(args: argparse.Namespace) -> None:
    spark = create_session()
    if args.command == "browse":
        page = Catalog.open(spark, args.catalog).page(
            args.table, args.page, dict(args.contains)
        )
        page.show(50, truncate=40)
        return
    output = OutputFolder(spark, args.output) if args.output else None
    if args.command == "query":
        result = get_named_queries()[args.name](spark, args.data)
        if output:
            result = output.write_parquet(args.name, result)
    else:
        job, options = _JOBS[args.command]
        job_kwargs = {option: getattr(args, option) for option in options}
        if "rasters" in options and args.well_type:
            job_kwargs["well_types"] = dict(args.well_type)
        result = job(output, **job_kwargs)
        for name in output.report_names():
            print(name)
            output.read_report(name).show(10, truncate=40)
    result.show(truncate=40)
