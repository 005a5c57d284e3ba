"""Run the back-office jobs. Paths may be on any file system that Spark can access."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tallyworks.named_queries import NAMED_QUERIES
from tallyworks.plans.loads import ConstraintError, load_with_quarantine
from tallyworks.plans.orders.feeds import feed_spec, read_feeds
from tallyworks.plans.orders.job import run_orders_job
from tallyworks.plans.orders.tables import ORDERS
from tallyworks.plans.quality import queries as audits
from tallyworks.plans.shop.job import publish_lists, run_shop_job
from tallyworks.plans.shop.opening import seed_catalog
from tallyworks.plans.shop.sales import day_report, read_history, read_stored_day
from tallyworks.plans.shop.tables import PRODUCTS, SALE_REQUESTS
from tallyworks.plans.shop.till import Till
from tallyworks.plans.students.jobs import run_analysis_job, run_report_job
from tallyworks.plans.students.register import read_register
from tallyworks.session import build_session
from tallyworks.sources.csv_files import export_tables, write_csv
from tallyworks.sources.store import Store
from tallyworks.sources.tables import read_table
from tallyworks.streaming.orders import start_order_ingest
from tallyworks.streaming.plumbing import read_inbox_stream
from tallyworks.streaming.shop import start_sales_stream


def _orders(spark: SparkSession, args: Namespace) -> None:
    """Load the order feeds atomically, then export the tables and their reports."""
    load_result = run_orders_job(
        Store(spark, args.store), read_feeds(spark, args.input), args.output
    ).load
    for table, orphans in load_result.orphans.items():
        if orphans:
            raise ConstraintError(table, load_result.new_rows[table], orphans)


def _quarantine_orders(spark: SparkSession, args: Namespace) -> None:
    """Load valid rows from the order feeds and quarantine invalid rows with a rejection reason."""
    load_with_quarantine(Store(spark, args.store), read_feeds(spark, args.input))


def _ingest_orders(spark: SparkSession, args: Namespace) -> None:
    """Stream order files from the inbox directory and update per-client totals."""
    orders_stream = read_inbox_stream(spark, args.inbox, feed_spec(ORDERS))
    start_order_ingest(
        orders_stream, Store(spark, args.store), args.every
    ).awaitTermination()


def _student_reports(spark: SparkSession, args: Namespace) -> None:
    """Export the student register and its eight standard reports."""
    run_report_job(read_register(spark, args.input), args.output)


def _student_analysis(spark: SparkSession, args: Namespace) -> None:
    """Export the grade bands, the above-average students and the level summary."""
    export_tables(
        spark, run_analysis_job(read_register(spark, args.input))._asdict(), args.output
    )


def _shop(spark: SparkSession, args: Namespace) -> None:
    """Initialize the shop from historical data if empty, process sale requests, and export stock and sales."""
    till = Till(Store(spark, args.store), args.require_positive)
    requests_df = read_table(spark, args.input, SALE_REQUESTS)
    run_shop_job(
        till, read_history(spark, args.input), requests_df, args.output, args.batches
    )


def _seed_shop(spark: SparkSession, args: Namespace) -> None:
    """Seed a new shop with a product catalog, assigning new ids."""
    seed_catalog(Store(spark, args.store), read_table(spark, args.input, PRODUCTS))


def _till(spark: SparkSession, args: Namespace) -> None:
    """Stream sale request files from the inbox directory into an initialized shop."""
    till = Till(Store(spark, args.store), args.require_positive)
    start_sales_stream(
        read_inbox_stream(spark, args.inbox, SALE_REQUESTS), till, args.every
    ).awaitTermination()


def _publish_lists(spark: SparkSession, args: Namespace) -> None:
    """Export a shop's current stock list and available products."""
    publish_lists(Store(spark, args.store), args.output)


def _day_report(spark: SparkSession, args: Namespace) -> None:
    """Export one day's sales per product, with a grand total."""
    report_date = args.day or datetime.now(timezone.utc).date().isoformat()
    write_csv(
        day_report(read_stored_day(Store(spark, args.store), report_date), report_date),
        args.output,
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Run not-null, uniqueness, foreign key and value checks on the inputs and export the results."""
    checks = (
        audits.check_not_null,
        audits.check_unique,
        audits.check_foreign_keys,
        audits.check_conditions,
    )
    export_tables(
        spark,
        {check.__name__: check(spark, args.input) for check in checks},
        args.output,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report on the inputs and export the result."""
    write_csv(NAMED_QUERIES[args.name](spark, args.input), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Export the result of a Spark SQL query over a store's tables."""
    store = Store(spark, args.store)
    for name in store.table_names:
        store.read(name).createOrReplaceTempView(name)
    write_csv(spark.sql(args.query), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table in a store into evenly sized, range-partitioned files."""
    store = Store(spark, args.store)
    batch = store.begin()
    for name in store.table_names:
        batch.compact(name)
    batch.publish()


_OPTIONS = {
    "input": {
        "required": True,
        "help": "folder that holds each input table as <name>.parquet",
    },
    "store": {"required": True, "help": "folder of the lasting tables"},
    "output": {
        "required": True,
        "help": "folder for CSV exports; older exports in it are replaced",
    },
    "inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "name": {
        "required": True,
        "choices": sorted(NAMED_QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "query": {"required": True, "help": "a SELECT statement"},
    "every": {
        "help": "polling interval such as '1 minute'; by default, take what has arrived and stop"
    },
    "day": {"help": "YYYY-MM-DD; by default today, in UTC"},
    "batches": {
        "type": int,
        "default": 1,
        "help": "post a large backlog in this many separately saved parts",
    },
    "require-positive": {
        "action": "store_true",
        "help": "reject zero and negative quantities",
    },
}

_COMMANDS = {
    "orders": (_orders, "input", "store", "output"),
    "quarantine-orders": (_quarantine_orders, "input", "store"),
    "ingest-orders": (_ingest_orders, "inbox", "store", "every"),
    "student-reports": (_student_reports, "input", "output"),
    "student-analysis": (_student_analysis, "input", "output"),
    "shop": (_shop, "input", "store", "output", "batches", "require-positive"),
    "seed-shop": (_seed_shop, "input", "store"),
    "till": (_till, "inbox", "store", "every", "require-positive"),
    "publish-lists": (_publish_lists, "store", "output"),
    "day-report": (_day_report, "store", "output", "day"),
    "audit": (_audit, "input", "output"),
    "report": (_report, "name", "input", "output"),
    "sql": (_sql, "store", "query", "output"),
    "compact": (_compact, "store"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if the input violates a constraint, otherwise 0."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(f"tallyworks {args.command}"), args)
    except ConstraintError as error:
        print(f"Nothing was loaded: {error}", file=sys.stderr)
        return 1
    return 0
