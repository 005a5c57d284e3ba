"""Ad hoc queries on a directory of order feeds, and standalone steps of the orders job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from tallyworks.functions.dates import month_start
from tallyworks.functions.labels import band
from tallyworks.functions.numbers import rounded_mean
from tallyworks.functions.text import contains_text
from tallyworks.operators.constraints import find_foreign_key_violations
from tallyworks.operators.grouping import count_by, first_per_key, union_by_name
from tallyworks.operators.joins import join_aggregate
from tallyworks.operators.ordering import top_k_rows
from tallyworks.plans.loads import LOAD_SEQ_COLUMN, insert_or_ignore
from tallyworks.plans.orders import reports
from tallyworks.plans.orders.feeds import read_feed, read_clean_feed
from tallyworks.plans.orders.job import build_standard_reports
from tallyworks.plans.orders.queries import order_headline_figures
from tallyworks.plans.orders.tables import (
    CLIENTS,
    EMPLOYEES,
    ORDERS,
    TABLES_IN_LOAD_ORDER,
    POSITIONS,
)
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.scratch import materialize, create_scratch_folder
from tallyworks.sources.store import Store

# Minimum amount for each order size band, in descending order.
ORDER_SIZES = {"large": 100_000, "medium": 10_000, "small": 0}
OVERDUE_AS_OF = "2026-01-01"
CLIENT_SEARCH_TEXT = "works"

_ORDER_COLUMNS = ("order_id", "client_id", "employee_id", "amount", "completion_date")


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_feed(spark, data_dir, ORDERS)


def _read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_feed(spark, data_dir, CLIENTS).select(*CLIENTS.columns)


def _select_order_columns(orders: DataFrame) -> DataFrame:
    return cast_decimals_to_double(orders.select(*_ORDER_COLUMNS))


def _export_and_count(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    exports = export_tables(spark, tables, create_scratch_folder(spark, "exports"))
    return union_by_name(
        count_by(rows).select(lit(name).alias("export"), "n")
        for name, rows in exports.items()
    )


def employee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of employees."""
    return count_by(read_clean_feed(spark, data_dir, EMPLOYEES))


def max_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum order amount."""
    return order_headline_figures(spark, data_dir).select("max_amount")


def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount of all orders, regardless of status."""
    return order_headline_figures(spark, data_dir).select("total")


def average_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mean order amount."""
    return order_headline_figures(spark, data_dir).select("avg_amount")


def min_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum order amount."""
    return order_headline_figures(spark, data_dir).select("min_amount")


def staff_phone_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's name and phone number."""
    employees = read_clean_feed(spark, data_dir, EMPLOYEES)
    return employees.select(
        "employee_id", "surname", "given_name", col("phone").alias("work_phone")
    )


def free_and_credit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a zero (free) or negative (credit) amount."""
    return _select_order_columns(
        _read_orders(spark, data_dir).filter(col("amount") <= 0)
    )


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders."""
    return _select_order_columns(
        _read_orders(spark, data_dir).filter(reports.is_completed())
    )


def overdue_orders(
    spark: SparkSession, data_dir: str, as_of: str = OVERDUE_AS_OF
) -> DataFrame:
    """Return open orders that were due before the ``as_of`` date."""
    return _select_order_columns(
        _read_orders(spark, data_dir).filter(
            ~reports.is_completed() & (col("completion_date") < as_of)
        )
    )


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount exceeds the mean order amount."""
    orders = _read_orders(spark, data_dir)
    global_totals = orders.agg(
        struct(F.sum("amount").alias("total"), count("*").alias("n"))
    ).scalar()
    return _select_order_columns(
        orders.withColumn("overall", global_totals).filter(
            "amount * overall.n > overall.total"
        )
    )


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders by amount, breaking ties by lowest order id."""
    top_orders = top_k_rows(
        _read_orders(spark, data_dir), [desc("amount"), "order_id"], k
    )
    return cast_decimals_to_double(top_orders.select("place", *_ORDER_COLUMNS))


def first_order_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's first order by load sequence."""
    return _select_order_columns(
        first_per_key(_read_orders(spark, data_dir), ["client_id"], LOAD_SEQ_COLUMN)
    )


def orders_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each size band. Negative amounts are classified as credits."""
    size_band = band(col("amount"), ORDER_SIZES, otherwise="credit")
    return count_by(
        _read_orders(spark, data_dir).select(size_band.alias("size")), "size"
    )


def order_intake_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount by month received."""
    orders_by_month = _read_orders(spark, data_dir).groupBy(
        month_start(col("received_on")).alias("month_start")
    )
    return cast_decimals_to_double(orders_by_month.agg(F.sum("amount").alias("total")))


def largest_order_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum order amount for each employee."""
    return cast_decimals_to_double(
        _read_orders(spark, data_dir)
        .groupBy("employee_id")
        .agg(F.max("amount").alias("max_amount"))
    )


def mean_order_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's mean order amount, rounded to the cent with ties away from zero."""
    avg_amount = rounded_mean(F.sum("amount"), count("*"))
    return cast_decimals_to_double(
        _read_orders(spark, data_dir)
        .groupBy("client_id")
        .agg(avg_amount.alias("avg_amount"))
    )


def orders_with_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their client's name and phone number, dropping orders with no matching client."""
    joined = join_aggregate(
        _read_orders(spark, data_dir), _read_clients(spark, data_dir), ["client_id"]
    )
    return cast_decimals_to_double(
        joined.select("order_id", "amount", "organization", "phone")
    )


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their client, employee and position, dropping orders that are missing any of them."""
    tables = [
        read_clean_feed(spark, data_dir, spec)
        for spec in (ORDERS, CLIENTS, EMPLOYEES, POSITIONS)
    ]
    return cast_decimals_to_double(reports.order_details(*tables))


def named_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known client's name and order total. Clients with the same name are not merged."""
    totals = reports.total_by_client(_read_orders(spark, data_dir)).join(
        _read_clients(spark, data_dir), "client_id"
    )
    return cast_decimals_to_double(totals.select("client_id", "organization", "total"))


def active_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names of clients with at least one order."""
    active_ids = _read_orders(spark, data_dir).select("client_id").distinct()
    return (
        _read_clients(spark, data_dir)
        .join(active_ids, "client_id", "left_semi")
        .select("organization")
        .distinct()
    )


def client_search(
    spark: SparkSession, data_dir: str, text: str = CLIENT_SEARCH_TEXT
) -> DataFrame:
    """Return clients whose name contains ``text``. Matching is case-insensitive for ASCII letters."""
    return _read_clients(spark, data_dir).filter(
        contains_text(col("organization"), text)
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that would block a load because they reference a missing or invalid client or employee."""
    parents = {
        spec.name: read_clean_feed(spark, data_dir, spec)
        for spec in (CLIENTS, EMPLOYEES)
    }
    orphans = find_foreign_key_violations(
        _read_orders(spark, data_dir), ORDERS, parents
    )
    return orphans.select("order_id", "column_name", "missing_id")


def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the positions and employees feeds, and return the stored employees."""
    store = Store.temporary(spark)
    insert_or_ignore(
        store,
        {spec: read_feed(spark, data_dir, spec) for spec in (POSITIONS, EMPLOYEES)},
    )
    return store.read(EMPLOYEES.name)


def clients_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clients, simulate a restart that initializes all four tables, and return the persisted clients."""
    store = Store.temporary(spark)
    insert_or_ignore(store, {CLIENTS: read_feed(spark, data_dir, CLIENTS)})
    reopened_store = Store(spark, store.root)
    reopened_store.create_tables(*TABLES_IN_LOAD_ORDER)
    return reopened_store.read(CLIENTS.name)


def export_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each feed's valid, deduplicated rows and return the row count of each export."""
    tables = {
        spec.name: read_clean_feed(spark, data_dir, spec).select(*spec.columns)
        for spec in TABLES_IN_LOAD_ORDER
    }
    return _export_and_count(spark, tables)


def export_standard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standard reports without loading a store, and return the row count of each export."""
    positions, employees, clients, orders = (
        read_clean_feed(spark, data_dir, spec) for spec in TABLES_IN_LOAD_ORDER
    )
    return _export_and_count(
        spark,
        build_standard_reports(positions, employees, clients, materialize(orders)),
    )
