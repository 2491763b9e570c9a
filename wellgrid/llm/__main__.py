"""Apply a corpus operator to a folder of Parquet tables, and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wellgrid.cli import discover_queries
from wellgrid.llm import queries
from wellgrid.session import create_session
from wellgrid.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="wellgrid.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument("--data", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="the folder to store the result in"
    )
    args = parser.parse_args(argv)

    spark = create_session()
    output = OutputFolder(spark, args.output)
    output.write_parquet(args.name, queries_by_name[args.name](spark, args.data)).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
