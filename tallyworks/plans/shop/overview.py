"""Exploratory queries over a directory of shop tables, and standalone steps of the shop job."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.functions.dates import format_iso_date, to_utc_date
from tallyworks.functions.numbers import money_text, whole_units
from tallyworks.operators.grouping import count_by, find_duplicate_keys
from tallyworks.operators.ordering import add_row_number
from tallyworks.plans.loads import ConstraintError, validate_and_append
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.plans.shop import catalog, requests, sales
from tallyworks.plans.shop.opening import seed_catalog
from tallyworks.plans.shop.queries import REPORT_DAY
from tallyworks.plans.shop.tables import (
    IMPORTED_PRODUCTS,
    CATEGORIES,
    PRODUCTS,
    RECEIPTS,
    SALE_ITEMS,
    SALE_REQUESTS,
)
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.scratch import create_scratch_folder
from tallyworks.sources.store import Store
from tallyworks.sources.tables import conform_to_schema, read_table


def stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name, price and stock on hand."""
    return cast_decimals_to_double(
        catalog.stock_list(read_table(spark, data_dir, PRODUCTS))
    )


def whole_units_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole units available for sale per product."""
    return read_table(spark, data_dir, PRODUCTS).select(
        "product_id", whole_units(col("stock")).alias("available")
    )


def stock_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's stock value at current prices, formatted for display."""
    value_text = money_text(F.sum(col("stock") * col("price")))
    return (
        read_table(spark, data_dir, PRODUCTS)
        .groupBy("category")
        .agg(value_text.alias("value_text"))
    )


def shared_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product names. A sale by name resolves to only one of the matching products."""
    return find_duplicate_keys(read_table(spark, data_dir, PRODUCTS), "product_name")


def opening_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog conformed to the import schema, with defaults for the columns managed by ``Till``."""
    return cast_decimals_to_double(
        conform_to_schema(read_table(spark, data_dir, PRODUCTS), IMPORTED_PRODUCTS)
    )


def seeded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new shop and return its categories with their ids, or no rows if the catalog fails validation."""
    store = Store.temporary(spark)
    with suppress(ConstraintError):
        seed_catalog(store, read_table(spark, data_dir, PRODUCTS))
    return store.read(CATEGORIES.name)


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line items in the sales history."""
    return cast_decimals_to_double(read_table(spark, data_dir, SALE_ITEMS))


def sale_lines_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the line items to CSV and read them back."""
    path = create_scratch_folder(spark, "export")
    write_csv(read_table(spark, data_dir, SALE_ITEMS), path)
    return cast_decimals_to_double(read_csv(spark, path, SALE_ITEMS.schema))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per product id over the full history."""
    by_product = read_table(spark, data_dir, SALE_ITEMS).groupBy("product_id")
    return cast_decimals_to_double(
        by_product.agg(F.sum(sales.line_amount()).alias("revenue"))
    )


def prices_charged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unit prices charged for each product."""
    return cast_decimals_to_double(
        read_table(spark, data_dir, SALE_ITEMS)
        .select("product_id", "unit_price")
        .distinct()
    )


def lowest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest unit price charged for each product."""
    by_product = read_table(spark, data_dir, SALE_ITEMS).groupBy("product_id")
    return cast_decimals_to_double(
        by_product.agg(F.min("unit_price").alias("lowest_price"))
    )


def lines_at_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's total and its increase at current prices, excluding unknown products."""
    line_items = read_table(spark, data_dir, SALE_ITEMS).join(
        read_table(spark, data_dir, PRODUCTS), "product_id"
    )
    increase = col("quantity") * (col("price") - col("unit_price"))
    return cast_decimals_to_double(
        line_items.select(
            "sale_id", sales.line_amount().alias("total"), increase.alias("increase")
        )
    )


def day_report(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Return one day's revenue per product name, plus a total row even if there were no sales."""
    return cast_decimals_to_double(
        sales.day_report(sales.read_history(spark, data_dir), day)
    )


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts per day, with dates in the ISO format that the daily reports expect."""
    daily_counts = count_by(read_table(spark, data_dir, RECEIPTS).dropna(), "sale_date")
    return daily_counts.select(format_iso_date(col("sale_date")).alias("day_text"), "n")


def receipt_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each receipt a gapless serial number, since receipt ids may have gaps."""
    return add_row_number(
        read_table(spark, data_dir, RECEIPTS), ["receipt_id"], "serial"
    )


def append_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the receipts to a new table, enforcing its constraints, and return the stored rows."""
    store = Store.temporary(spark)
    validate_and_append(store, RECEIPTS, read_table(spark, data_dir, RECEIPTS))
    return store.read(RECEIPTS.name)


def requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request rows per UTC day, including duplicates."""
    request_days = read_table(spark, data_dir, SALE_REQUESTS).select(
        to_utc_date(col("requested_at")).alias("request_day")
    )
    return count_by(request_days, "request_day")


def typed_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw quantity string with its count and parsed value."""
    return cast_decimals_to_double(
        requests.with_quantity(
            count_by(read_table(spark, data_dir, SALE_REQUESTS), "quantity_text")
        )
    )
