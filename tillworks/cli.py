"""Command-line interface with one subcommand per job type."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.catalog import discover_queries
from tillworks.functions.clock import now
from tillworks.plans import loading, writes
from tillworks.replay.queue import DELETABLE_TABLES
from tillworks.reports.views import register_tables, register_views
from tillworks.schema import ENTITIES, REQUEST_SCHEMA
from tillworks.session import build_session
from tillworks.sources.dataset import open_dataset
from tillworks.sources.landing import REQUESTS_TABLE
from tillworks.sources.scratch import scratch_scope
from tillworks.streaming import browsing, orders, stock
from tillworks.streaming.runner import Sink, read_parquet_stream

REQUEST_JOBS = {
    "append_rows": writes.append_rows,
    "append_users": writes.append_users,
    "append_cart_items": writes.append_cart_items,
    "append_order_items": writes.append_order_items,
    "checkout": writes.checkout_carts,
    "merge_inventory": writes.merge_inventory,
    "update_products": writes.update_products,
    "replay": writes.replay_queue,
}

# Job name -> (job function, source tables).
STREAMS = {
    "inventory": (stock.stream_inventory, ["order_items"]),
    "stock_alerts": (stock.stream_stock_alerts, ["order_items"]),
    "checkout": (orders.stream_checkout, [REQUESTS_TABLE]),
    "order_status": (orders.stream_order_status, [REQUESTS_TABLE]),
    "category_sales": (orders.stream_category_sales, ["order_items"]),
    "view_counts": (browsing.stream_view_counts, ["product_views"]),
    "browse_visits": (browsing.stream_browse_visits, ["product_views"]),
    "search_followups": (
        browsing.stream_search_followups,
        ["product_search_logs", "product_views"],
    ),
}

# Options that only some built-in queries accept: name -> (argument type, help text).
QUERY_OPTIONS = {
    "output": (str, "where to publish the tables that the job writes"),
    "user_id": (int, "whose order history to list"),
    "threshold": (int, "the stock below which a product is low"),
    "train_until": (
        datetime.fromisoformat,
        "the time before which data trains a model",
    ),
    "start": (date.fromisoformat, "the first day to forecast"),
}


def _save_or_show(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=60)


def _read_requests(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(arguments.requests)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in query or job."""
    query = discover_queries()[arguments.name]
    query_params = inspect.signature(query).parameters
    cli_options = {name: getattr(arguments, name) for name in QUERY_OPTIONS}
    options = {name: value for name, value in cli_options.items() if value is not None}
    for name in options.keys() - query_params.keys():
        raise SystemExit(f"{arguments.name} takes no --{name.replace('_', '-')}")
    if "as_of" in query_params:
        options["as_of"] = arguments.as_of
    _save_or_show(query(spark, arguments.data, **options), arguments)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL over a dataset's tables and the report views."""
    dataset = open_dataset(spark, arguments.data)
    register_tables(dataset)
    if all(name in dataset for name in ENTITIES):
        register_views(dataset, arguments.as_of)
    _save_or_show(spark.sql(arguments.statement), arguments)


def _apply_requests(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply queued requests to a dataset and show counts by outcome."""
    job = REQUEST_JOBS[arguments.job]
    dataset = open_dataset(spark, arguments.data)
    result = job(
        dataset, _read_requests(spark, arguments), arguments.as_of, arguments.output
    )
    result.requests.groupBy("outcome").count().orderBy("outcome").show()


def _apply_deletes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply queued deletes to the given tables, including cascading deletes."""
    dataset = open_dataset(spark, arguments.data)
    requests_df = _read_requests(spark, arguments)
    writes.run_delete_requests(
        dataset, requests_df, arguments.output, *arguments.tables
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job, table_names = STREAMS[arguments.job]
    streams = [
        read_parquet_stream(spark, f"{arguments.feeds}/{name}", name)
        for name in table_names
    ]
    sink = Sink(
        open_dataset(spark, arguments.data), arguments.output, arguments.interval
    )
    job(*streams, sink).awaitTermination()


def _create_dataset(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create a dataset of empty tables, or reset an existing dataset to empty tables."""
    loading.create_dataset(spark, arguments.output)


def _compact_dataset(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a dataset's tables in place and print the directories it no longer uses."""
    compacted = loading.compact(open_dataset(spark, arguments.data), *arguments.tables)
    print("\n".join(compacted.unused_folders()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks")
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared_options = {
        "--data": {"required": True, "help": "the landing copy or dataset to read"},
        "--output": {
            "required": True,
            "help": "where to publish; may be the same as --data",
        },
        "--requests": {"required": True, "help": "a Parquet table of queued requests"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": now(),
            "help": "the clock (now)",
        },
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
        "--save": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
    }

    def add_command(
        name: str, action: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        for flag in flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    subparsers.add_parser("list", help="List the ready-made queries and jobs.")
    run_parser = add_command("run", _run_query, "--data", "--as-of", "--rows", "--save")
    run_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    for name, (arg_type, help_text) in QUERY_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )
    add_command("sql", _run_sql, "--data", "--as-of", "--rows", "--save").add_argument(
        "statement"
    )
    apply_parser = add_command(
        "apply", _apply_requests, "--data", "--requests", "--output", "--as-of"
    )
    apply_parser.add_argument("job", choices=REQUEST_JOBS)
    delete_parser = add_command(
        "delete", _apply_deletes, "--data", "--requests", "--output"
    )
    delete_parser.add_argument("tables", nargs="+", choices=DELETABLE_TABLES)
    stream_parser = add_command("stream", _run_stream, "--data", "--output")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--feeds", required=True, help="holds a folder of arriving files per table"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )
    add_command("create", _create_dataset, "--output")
    add_command("compact", _compact_dataset, "--data").add_argument("tables", nargs="*")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate tables."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    spark = build_session()
    with scratch_scope(spark):
        arguments.action(spark, arguments)
