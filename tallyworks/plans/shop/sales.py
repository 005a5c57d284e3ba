"""Revenue reports over the sales history, using prices at the time of sale.

Line items are included if they match a dated receipt and a product; returns reduce the totals. They are pre-aggregated
by product before the catalog join, so even a best seller contributes only one row per day to that join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import month_start, parse_day
from tallyworks.functions.numbers import money_text
from tallyworks.functions.sketches import distinct_sketch
from tallyworks.operators.grouping import rollup_subtotals
from tallyworks.operators.joins import join_aggregate, filter_by_key_range
from tallyworks.operators.ordering import top_k_rows
from tallyworks.plans.shop.tables import PRODUCTS, RECEIPTS, SALE_ITEMS
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Store
from tallyworks.sources.tables import inline_table, read_table

DAYS_PER_WEEK = 7
BEST_SELLERS_LIMIT = 5
_HISTORY_SPECS = (SALE_ITEMS, RECEIPTS, PRODUCTS)


class History(NamedTuple):
    """Line items, receipts and the product catalog. Line items read from a store have a denormalized ``sale_date``."""

    sale_items: DataFrame
    receipts: DataFrame
    products: DataFrame

    def of_days(self, date_filter: Column) -> "History":
        """Filter receipts by a predicate on ``sale_date``, and prune line items by date or receipt id range."""
        receipts = self.receipts.filter(date_filter)
        if "sale_date" in self.sale_items.columns:
            return self._replace(
                receipts=receipts, sale_items=self.sale_items.filter(date_filter)
            )
        return self._replace(
            receipts=receipts,
            sale_items=filter_by_key_range(self.sale_items, receipts, "receipt_id"),
        )

    def on_days(self, *date_strings: str) -> "History":
        """Filter the history to the given YYYY-MM-DD dates. Malformed dates match nothing."""
        return self.of_days(
            col("sale_date").isin(
                [parse_day(lit(date_string)) for date_string in date_strings]
            )
        )

    def dated_lines(self) -> DataFrame:
        """Return line items that have a dated receipt, including its ``sale_date``."""
        line_items = self.sale_items
        if "sale_date" not in line_items.columns:
            line_items = line_items.join(self.receipts, "receipt_id")
        return line_items.filter(col("sale_date").isNotNull())


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read the sales history from ``data_dir``."""
    return History(*(read_table(spark, data_dir, spec) for spec in _HISTORY_SPECS))


def read_stored_history(store: Store) -> History:
    """Read the sales history from ``store``, including all posted sales."""
    return History(*(store.read(spec.name) for spec in _HISTORY_SPECS))


def read_stored_day(store: Store, date_string: str) -> History:
    """Read one day of stored history, scanning only the receipt and line item files that cover that date."""
    date_df = store.spark.range(1).select(
        parse_day(lit(date_string)).alias("sale_date")
    )
    line_items, receipts = (
        store.read(spec.name, around=date_df) for spec in (SALE_ITEMS, RECEIPTS)
    )
    return History(line_items, receipts, store.read(PRODUCTS.name)).on_days(date_string)


def line_amount() -> Column:
    """Return the unrounded line item amount (quantity times unit price)."""
    return col("quantity") * col("unit_price")


def aggregate_product_sales(
    history: History, period: Column | str, *product_columns: str
) -> DataFrame:
    """Aggregate quantity and revenue by period and product id, then join ``product_columns`` from the catalog."""
    totals = (
        history.dated_lines()
        .groupBy(period, "product_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum(line_amount()).alias("revenue"))
    )
    return totals.join(
        history.products.select("product_id", *product_columns), "product_id"
    )


def _sales_aggregates() -> list[Column]:
    return [F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")]


def _aggregate_daily_revenue(history: History) -> DataFrame:
    return (
        aggregate_product_sales(history, "sale_date")
        .groupBy("sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )


def daily_sales(history: History) -> DataFrame:
    """Aggregate quantity and revenue by day and product name, combining products with the same name."""
    return (
        aggregate_product_sales(history, "sale_date", "product_name")
        .groupBy("sale_date", "product_name")
        .agg(*_sales_aggregates())
    )


def get_sales_for_day(history: History, date_string: str) -> DataFrame:
    """Return quantity and revenue per product name for one day."""
    return daily_sales(history.on_days(date_string)).drop("sale_date")


def day_report(history: History, date_string: str) -> DataFrame:
    """Return one day's sales per product name, plus a total row even if there were no sales."""
    aggregates = [
        zeroifnull(F.sum(name)).alias(name) for name in ("quantity", "revenue")
    ]
    report = rollup_subtotals(
        aggregate_product_sales(
            history.on_days(date_string), "sale_date", "product_name"
        ),
        ["product_name"],
        *aggregates
    )
    return report.select(
        (col("depth") == 0).alias("is_total"), "product_name", "quantity", "revenue"
    )


def get_revenue_for_days(history: History, date_strings: Sequence[str]) -> DataFrame:
    """Return numeric and formatted revenue for each date string, or 0 if the date is malformed or has no sales."""
    requested_dates = inline_table(
        history.receipts.sparkSession,
        [(date_string,) for date_string in date_strings],
        "day_text string",
    )
    daily_revenue = _aggregate_daily_revenue(history.on_days(*date_strings))
    revenue = zeroifnull("revenue")
    return requested_dates.join(
        daily_revenue, parse_day(col("day_text")) == col("sale_date"), "left"
    ).select(
        "day_text", revenue.alias("revenue"), money_text(revenue).alias("revenue_text")
    )


def compute_daily_sales_with_total_rows(history: History) -> DataFrame:
    """Aggregate sales by day and product name, with an additional total row per day."""
    keys = ["sale_date", "product_name"]
    grouped = aggregate_product_sales(history, *keys).groupingSets(
        [keys, ["sale_date"]], *keys
    )
    report = grouped.agg(
        (grouping("product_name") == 1).alias("is_total"), *_sales_aggregates()
    )
    return report.select("sale_date", "is_total", "product_name", "quantity", "revenue")


def compute_daily_sales_with_day_revenue(history: History) -> DataFrame:
    """Aggregate sales by day and product name, adding the day's total revenue to each row.

    The totals have one row per day and are broadcast, so reading the report requires no shuffle.
    """
    report = materialize(daily_sales(history), "zstd")
    totals = materialize(
        report.groupBy("sale_date").agg(F.sum("revenue").alias("day_revenue"))
    )
    return join_aggregate(report, broadcast(totals), ["sale_date"])


def rank_best_sellers(history: History, k: int = BEST_SELLERS_LIMIT) -> DataFrame:
    """Return each day's top ``k`` product names by revenue, breaking ties by name."""
    top_products = top_k_rows(
        daily_sales(history), [desc("revenue"), "product_name"], k, within=["sale_date"]
    )
    return top_products.select(
        "sale_date", "place", "product_name", "quantity", "revenue"
    )


def build_revenue_calendar(history: History) -> DataFrame:
    """Return revenue for every day from the first sale to the last, with rolling 7-day and cumulative totals.

    The unpartitioned windows process only one row per calendar day, regardless of the number of line items.
    """
    date_window = Window.orderBy("sale_date")
    days_to_next = coalesce(
        datediff(lead("sale_date").over(date_window), "sale_date"), lit(1)
    )
    calendar = (
        _aggregate_daily_revenue(history)
        .withColumn("closed_days", days_to_next - 1)
        .withColumn("days_later", explode(sequence(lit(0), "closed_days")))
        .select(
            date_add("sale_date", "days_later").alias("sale_date"),
            when(col("days_later") == 0, col("revenue")).otherwise(0).alias("revenue"),
        )
    )
    return calendar.withColumns(
        {
            "week_revenue": F.sum("revenue").over(
                date_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
            ),
            "running_revenue": F.sum("revenue").over(date_window),
        }
    )


def compute_monthly_category_revenue(history: History) -> DataFrame:
    """Compute each category's monthly revenue, share of the monthly total and revenue at current prices."""
    per_product = aggregate_product_sales(
        history, month_start(col("sale_date")).alias("month_start"), "category", "price"
    )
    per_category = per_product.groupBy("month_start", "category").agg(
        count("*").alias("n_products"),
        F.sum("revenue").alias("revenue"),
        F.sum(col("quantity") * col("price")).alias("revenue_at_current_price"),
    )
    month_revenue = F.sum("revenue").over(Window.partitionBy("month_start"))
    return per_category.withColumn(
        "month_share", try_divide(col("revenue").cast("double"), month_revenue)
    )


def compute_receipt_totals(history: History) -> DataFrame:
    """Compute each receipt's line item count and its numeric and formatted total, including unknown products."""
    receipt_totals = history.sale_items.groupBy("receipt_id").agg(
        count("*").alias("n_lines"), F.sum(line_amount()).alias("total")
    )
    total = zeroifnull("total")
    return history.receipts.join(receipt_totals, "receipt_id", "left").select(
        "receipt_id",
        "sale_date",
        zeroifnull("n_lines").alias("n_lines"),
        total.alias("total"),
        money_text(total).alias("total_text"),
    )


def estimate_distinct_products(history: History) -> DataFrame:
    """Return exact daily line item counts, with approximate daily and trailing 7-day distinct product counts.

    A single scan builds one HyperLogLog sketch per day; each weekly estimate is the union of seven daily sketches.
    """
    daily_sketches = (
        history.dated_lines()
        .groupBy("sale_date")
        .agg(count("*").alias("n"), distinct_sketch("product_id").alias("sketch"))
    )
    is_same_day = col("days_ago") == 0
    return (
        daily_sketches.withColumn("days_ago", explode(lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(date_add("sale_date", "days_ago").alias("sale_date"))
        .agg(
            F.max(when(is_same_day, col("n"))).alias("n_lines"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "day_products"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_products"),
        )
        .filter(col("n_lines").isNotNull())
    )
