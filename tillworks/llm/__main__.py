"""Command-line interface for running the built-in text queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillworks.llm import queries
from tillworks.session import build_session
from tillworks.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m tillworks.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="the folder of the corpus"
            )
            subparser.add_argument(
                "--save", help="a new folder for the result, instead of a preview"
            )
            subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        result_df = arguments.query(spark, arguments.data)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
