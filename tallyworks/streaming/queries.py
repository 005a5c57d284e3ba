"""Queries that replay archived tables through each streaming job and return its final stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.plans.orders.feeds import feed_spec
from tallyworks.plans.orders.tables import ORDERS
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.plans.shop.opening import initialize_shop
from tallyworks.plans.shop.requests import is_stock_rejection, is_accepted
from tallyworks.plans.shop.tables import (
    DAILY_REVENUE,
    LEDGER,
    PRODUCTS,
    RECEIPTS,
    SALE_ITEMS,
    SALE_REQUESTS,
)
from tallyworks.plans.shop.till import Till
from tallyworks.plans.students.tables import PROGRAMS, STUDENTS
from tallyworks.sources.store import Store
from tallyworks.sources.tables import read_table
from tallyworks.streaming import orders, shop, students
from tallyworks.streaming.replay import replay_table


def _build_streamed_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    initialize_shop(store, read_table(spark, data_dir, PRODUCTS))
    replay_table(
        spark,
        data_dir,
        SALE_REQUESTS,
        lambda df: shop.start_sales_stream(df, Till(Store(spark, store.root))),
    )
    return Store(spark, store.root)


def stream_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales stream's accept/reject decisions for requests with a valid quantity and product."""
    ledger_df = _build_streamed_store(spark, data_dir).read(LEDGER.name)
    decisions_df = ledger_df.filter(is_accepted() | is_stock_rejection()).withColumn(
        "accepted", is_accepted()
    )
    return cast_decimals_to_double(
        decisions_df.select(
            "request_id",
            "sale_date",
            "product_id",
            "quantity",
            "unit_price",
            "accepted",
            "stock_after",
            "receipt_id",
        )
    )


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock, availability and last sale after the sales stream finishes."""
    products_df = (
        _build_streamed_store(spark, data_dir)
        .read(PRODUCTS.name)
        .withColumn("available", col("stock") > 0)
    )
    return cast_decimals_to_double(
        products_df.select(
            "product_id", "product_name", "stock", "available", "last_request_id"
        )
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales count and revenue after the sales stream finishes."""
    return cast_decimals_to_double(
        _build_streamed_store(spark, data_dir).read(DAILY_REVENUE.name)
    )


def stream_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of all requests and of those with an invalid quantity or a missing or unknown product."""
    store = Store.temporary(spark)
    products_df = read_table(spark, data_dir, PRODUCTS)
    replay_table(
        spark,
        data_dir,
        SALE_REQUESTS,
        lambda df: shop.start_request_quality_stream(df, products_df, store),
    )
    return store.read(shop.REQUEST_QUALITY_SPEC.name)


def stream_daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity and revenue per day and product name, aggregated from streamed line items."""
    store = Store.temporary(spark)
    receipts_df = read_table(spark, data_dir, RECEIPTS)
    products_df = read_table(spark, data_dir, PRODUCTS)
    replay_table(
        spark,
        data_dir,
        SALE_ITEMS,
        lambda df: shop.start_daily_sales_stream(df, receipts_df, products_df, store),
    )
    return cast_decimals_to_double(store.read(shop.DAILY_SALES.name))


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's order count, total amount and completed order count from the streamed feed."""
    store = Store.temporary(spark)
    replay_table(
        spark,
        data_dir,
        feed_spec(ORDERS),
        lambda df: orders.start_order_ingest(df, store),
    )
    return cast_decimals_to_double(store.read(orders.CLIENT_TOTALS.name))


def stream_program_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count and score statistics per program title from streamed student records."""
    store = Store.temporary(spark)
    replay_table(
        spark,
        data_dir,
        STUDENTS,
        lambda df: students.start_program_scores_stream(df, store),
    )
    return students.get_current_program_scores(
        store, read_table(spark, data_dir, PROGRAMS)
    )
