"""Product demand analytics from sales history: stock cover, forecasts, price history and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyworks.operators.cooccurrence import count_cooccurring_pairs
from tallyworks.operators.runs import find_consecutive_runs
from tallyworks.plans.shop.sales import DAYS_PER_WEEK, History
from tallyworks.sources.scratch import materialize

RECENT_DAYS = 28


def compute_stock_cover(
    history: History, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return each product's stock value and days of cover, based on the last ``lookback_days`` days of history."""
    period_start = history.receipts.agg(
        date_sub(F.max("sale_date"), lookback_days - 1)
    ).scalar()
    recent_history = history.of_days(col("sale_date") >= period_start)
    units_sold = (
        recent_history.dated_lines()
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    stock = col("stock")
    quantity = col("quantity")
    return history.products.join(units_sold, "product_id", "left").select(
        "product_id",
        "stock",
        (stock * col("price")).alias("stock_value"),
        zeroifnull(quantity).alias("recent_quantity"),
        when(quantity > 0, (stock * lookback_days).cast("double") / quantity).alias(
            "cover_days"
        ),
    )


def forecast(history: History, horizon_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Return each sold product's mean daily sales and its linear trend forecast summed over ``horizon_days``.

    The time series covers every day from the shop's first sale to its last. Days without sales contribute
    zero to both least-squares sums, so the dense daily series is never built.
    """
    day = unix_date("sale_date")
    product_stats = (
        history.dated_lines()
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total"),
            F.sum(col("quantity") * day).alias("moment"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    product_stats = materialize(
        product_stats.join(history.products.select("product_id", "stock"), "product_id")
    )
    date_range = product_stats.agg(
        struct(F.min("first_day").alias("first"), F.max("last_day").alias("last"))
    ).scalar()

    start_day = col("span.first")
    end_day = col("span.last")
    total = col("total")
    n_days = (end_day - start_day + 1).cast("double")
    ss_xy = (col("moment") * 2 - total * (start_day + end_day)).cast("double") / 2
    slope = zeroifnull(try_divide(ss_xy, n_days * (n_days * n_days - 1) / 12))
    daily_mean = total / n_days
    # The midpoint of the forecast horizon is (n_days + horizon_days) / 2 days after the midpoint of the history.
    forecast_quantity = horizon_days * (
        daily_mean + slope * (n_days + horizon_days) / 2
    )
    return product_stats.withColumn("span", date_range).select(
        "product_id",
        "stock",
        daily_mean.alias("daily_mean"),
        greatest(forecast_quantity, lit(0.0)).alias("forecast"),
    )


def compute_price_periods(sale_items: DataFrame) -> DataFrame:
    """Build each product's price history by grouping consecutive line items with the same unit price."""
    runs = find_consecutive_runs(
        sale_items,
        key="product_id",
        order="sale_id",
        value="unit_price",
        amount="quantity",
    )
    rename_map = {
        "run_no": "period_no",
        "first": "first_sale_id",
        "last": "last_sale_id",
        "n": "n_lines",
    }
    return runs.withColumnsRenamed(rename_map)


def find_frequent_product_pairs(sale_items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur on at least two receipts; ``lift`` above 1 means more often than by chance."""
    purchased_items = sale_items.filter(col("quantity") > 0)
    pairs = count_cooccurring_pairs(
        purchased_items.select(
            col("receipt_id").alias("basket"), col("product_id").alias("item")
        )
    )
    lift = (
        col("n_both").cast("double")
        * col("n_baskets")
        / (col("n_a").cast("double") * col("n_b"))
    )
    rename_map = {"item_a": "product_a", "item_b": "product_b"}
    return (
        pairs.withColumn("lift", lift).drop("n_baskets").withColumnsRenamed(rename_map)
    )
