"""Shop jobs and reports that run on a directory containing the catalog, sales history and requests.

Jobs write their stores and exports to scratch space; call the underlying jobs directly to use persistent paths.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyworks.functions.dates import to_utc_date
from tallyworks.operators.grouping import union_by_name
from tallyworks.operators.joins import filter_by_key_range
from tallyworks.operators.ordering import consecutive_ranges
from tallyworks.plans.loads import ConstraintError
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.plans.shop import catalog, demand, publishing, requests, sales
from tallyworks.plans.shop.job import publish_lists, run_inventory_job, run_shop_job
from tallyworks.plans.shop.opening import initialize_shop, seed_catalog
from tallyworks.plans.shop.sales import read_history
from tallyworks.plans.shop.tables import (
    CATEGORIES,
    LEDGER,
    PRODUCTS,
    RECEIPTS,
    SALE_ITEMS,
    SALE_REQUESTS,
)
from tallyworks.plans.shop.till import Till, format_receipts
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.scratch import create_scratch_folder
from tallyworks.sources.store import Store
from tallyworks.sources.tables import read_table

# Default parameters: the busiest day; that day plus a closed day and two malformed dates; a product search term.
REPORT_DAY = "2025-11-28"
TYPED_DAYS = (REPORT_DAY, "2025-05-01", "2025-3-5", "junk")
SEARCH_TEXT = "usb-кабель"
# Inclusive date range of the requests that arrive ahead of the others.
EARLY_DELIVERY = ("2026-02-01", "2026-02-28")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCTS)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALE_REQUESTS)


def _compute_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.decide_requests(
        _requests(spark, data_dir), _products(spark, data_dir)
    )


def _build_posted_store(
    spark: SparkSession, data_dir: str, require_positive: bool = False
) -> Store:
    """Create a temporary store with no sales history and post all requests to it."""
    store = Store.temporary(spark)
    initialize_shop(store, _products(spark, data_dir))
    Till(store, require_positive).post(_requests(spark, data_dir))
    return store


def _read_stored_decisions(store: Store) -> DataFrame:
    return cast_decimals_to_double(
        store.read(LEDGER.name).drop("sale_id", "delivery", "is_late")
    )


def shop_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop job and return quantity and revenue per day and product for historical and new sales."""
    till = Till(Store.temporary(spark))
    export_dir = create_scratch_folder(spark, "exports")
    return cast_decimals_to_double(
        run_shop_job(
            till, read_history(spark, data_dir), _requests(spark, data_dir), export_dir
        )
    )


def shop_seed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new shop twice to simulate a restart, and return the stored catalog.

    The result is empty if the catalog fails validation.
    """
    store = Store.temporary(spark)
    for _ in range(2):
        with suppress(ConstraintError):
            seed_catalog(store, _products(spark, data_dir))
    stored_catalog = store.read(PRODUCTS.name).join(
        store.read(CATEGORIES.name), "category_id"
    )
    new_id = col("product_id").alias("new_product_id")
    return cast_decimals_to_double(
        stored_catalog.select(
            new_id, "product_name", "price", "category_id", "category", "stock"
        )
    )


def post_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all requests and return the decisions stored in the ledger."""
    return _read_stored_decisions(_build_posted_store(spark, data_dir))


def post_sales_positive_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``post_sales``, but disallow returns by treating non-positive quantities as invalid."""
    return _read_stored_decisions(
        _build_posted_store(spark, data_dir, require_positive=True)
    )


def post_sales_late_requests(
    spark: SparkSession, data_dir: str, early_range: Sequence[str] = EARLY_DELIVERY
) -> DataFrame:
    """Post three overlapping batches: requests in ``early_range``, requests up to its end, then all requests.

    The ledger shows each request's batch and whether it arrived late, after a request with a higher id.
    """
    store = Store.temporary(spark)
    incoming = _requests(spark, data_dir)
    request_date = to_utc_date(col("requested_at"))
    initialize_shop(store, _products(spark, data_dir))
    start, end = map(date.fromisoformat, early_range)
    for batch_id, batch_filter in enumerate(
        (request_date.between(start, end), request_date <= end, lit(True)), start=1
    ):
        Till(store).post(incoming.filter(batch_filter), batch_id)
    ledger = store.read(LEDGER.name).withColumn("accepted", requests.is_accepted())
    outcome_columns = (
        "accepted",
        "sale_date",
        "receipt_id",
        "product_id",
        "quantity",
        "stock_after",
    )
    return cast_decimals_to_double(
        ledger.select("request_id", "delivery", "is_late", *outcome_columns)
    )


def publish_shop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a shop, post all requests and read back both published lists (empty if the catalog fails validation)."""
    store = Store.temporary(spark)
    export_dir = create_scratch_folder(spark, "exports")
    try:
        exports = run_inventory_job(
            Till(store),
            _products(spark, data_dir),
            _requests(spark, data_dir),
            export_dir,
        )
    except ConstraintError:
        exports = publish_lists(store, export_dir)
    labels = {"stock_list": "stock", "available_products": "available"}
    combined = union_by_name(
        df.select(lit(labels[name]).alias("list_name"), "*")
        for name, df in exports.items()
    )
    return cast_decimals_to_double(
        combined.withColumnRenamed("product_id", "new_product_id")
    )


def post_sales_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the second of three batches, resume posting and return the stored sales."""
    store = Store.temporary(spark)
    history = read_history(spark, data_dir)
    incoming = _requests(spark, data_dir)
    initialize_shop(store, history.products, history.receipts, history.sale_items)
    till = Till(store)

    def stage_without_commit(batch_df: DataFrame) -> None:
        till.stage_decisions(store.begin(), batch_df, store.read(PRODUCTS.name))

    for process_batch, in_range in zip(
        (till.post, stage_without_commit), consecutive_ranges(incoming, "request_id", 3)
    ):
        process_batch(incoming.filter(in_range))

    resumed_store = Store(spark, store.root)
    Till(resumed_store).post_backlog(incoming, n_batches=2)

    posted = (
        resumed_store.read(LEDGER.name)
        .filter(requests.is_accepted())
        .select("request_id", "receipt_id")
    )
    receipts = filter_by_key_range(
        resumed_store.read(RECEIPTS.name), posted, "receipt_id"
    )
    line_items = filter_by_key_range(
        resumed_store.read(SALE_ITEMS.name), posted, "receipt_id"
    )
    # Force sort-merge joins: each side has one row per sale, but sequential ids compress so well
    # that Spark might otherwise broadcast one side.
    stored_sales = posted.join(receipts.hint("merge"), "receipt_id").join(
        line_items.drop("sale_date").hint("merge"), "receipt_id"
    )
    return cast_decimals_to_double(
        stored_sales.select(
            "request_id",
            "receipt_id",
            "sale_id",
            "sale_date",
            "product_id",
            "quantity",
            "unit_price",
        )
    )


def issue_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all requests and return each sale's receipt with its formatted total."""
    return cast_decimals_to_double(
        format_receipts(_build_posted_store(spark, data_dir).read(LEDGER.name))
    )


def decrement_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all requests and return each product's quantity sold and remaining stock."""
    products = _build_posted_store(spark, data_dir).read(PRODUCTS.name)
    return cast_decimals_to_double(
        products.select("product_id", "product_name", "price", "sold", "stock")
    )


def posted_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all requests and return the stored line items, which record the price at the time of sale."""
    return cast_decimals_to_double(
        _build_posted_store(spark, data_dir)
        .read(SALE_ITEMS.name)
        .select(*SALE_ITEMS.columns)
    )


def decisions_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision for each request without writing to a store."""
    return cast_decimals_to_double(_compute_decisions(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed quantity and validation status, before any stock check."""
    return cast_decimals_to_double(requests.validate(_requests(spark, data_dir)))


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's product id, price and stock by product name."""
    return cast_decimals_to_double(
        requests.resolve(_requests(spark, data_dir), _products(spark, data_dir))
    )


def refused_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests rejected for insufficient stock, with the whole units that were available."""
    return cast_decimals_to_double(
        requests.get_stock_rejections(_compute_decisions(spark, data_dir))
    )


def lost_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand and revenue lost to insufficient stock per product."""
    return cast_decimals_to_double(
        requests.compute_lost_sales(_compute_decisions(spark, data_dir))
    )


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's closing stock for every day on which it had sales."""
    return cast_decimals_to_double(
        requests.compute_daily_closing_stock(
            _compute_decisions(spark, data_dir), _products(spark, data_dir)
        )
    )


def approx_most_requested(
    spark: SparkSession, data_dir: str, min_share: float = requests.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the most frequently requested product names with approximate counts."""
    return requests.find_heavy_hitters(_requests(spark, data_dir), min_share)


def stock_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stock list to CSV and read it back."""
    stock_list = catalog.stock_list(_products(spark, data_dir))
    return cast_decimals_to_double(
        export_tables(
            spark, {"stock_list": stock_list}, create_scratch_folder(spark, "exports")
        )["stock_list"]
    )


def available_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products available for sale."""
    return catalog.available_products(_products(spark, data_dir))


def product_lookup(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return the product that each name resolves to in a sale, optionally filtered to ``name``."""
    lookup = catalog.deduplicate_products_by_name(_products(spark, data_dir))
    return cast_decimals_to_double(
        lookup if name is None else lookup.filter(col("product_name") == name)
    )


def product_search(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Find products whose name contains ``text``, case-insensitive for ASCII letters only."""
    return cast_decimals_to_double(
        catalog.search_products(_products(spark, data_dir), text)
    )


def daily_product_sales(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return quantity and revenue per product name for one day."""
    return cast_decimals_to_double(
        sales.get_sales_for_day(read_history(spark, data_dir), day)
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, days: Sequence[str] = TYPED_DAYS
) -> DataFrame:
    """Return revenue for each date string, or 0 if the date is malformed or has no sales."""
    return cast_decimals_to_double(
        sales.get_revenue_for_days(read_history(spark, data_dir), days)
    )


def sales_report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales report for the full history, with a total row per day."""
    return cast_decimals_to_double(
        sales.compute_daily_sales_with_total_rows(read_history(spark, data_dir))
    )


def revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with rolling 7-day and cumulative totals."""
    return cast_decimals_to_double(
        sales.build_revenue_calendar(read_history(spark, data_dir))
    )


def top_products_per_day(
    spark: SparkSession, data_dir: str, k: int = sales.BEST_SELLERS_LIMIT
) -> DataFrame:
    """Return each day's top ``k`` product names by revenue."""
    return cast_decimals_to_double(
        sales.rank_best_sellers(read_history(spark, data_dir), k)
    )


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category at both historical and current prices."""
    return cast_decimals_to_double(
        sales.compute_monthly_category_revenue(read_history(spark, data_dir))
    )


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's total, both numeric and formatted for display."""
    return cast_decimals_to_double(
        sales.compute_receipt_totals(read_history(spark, data_dir))
    )


def approx_products_sold_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per day and per trailing 7-day window."""
    return sales.estimate_distinct_products(read_history(spark, data_dir))


def publish_sales_by_day(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Publish the history partitioned by date, republish one day and return totals per partition."""
    history = read_history(spark, data_dir)
    path = create_scratch_folder(spark, "sales-by-day")
    publishing.publish_sales(history, path)
    publishing.republish_day(history, path, date.fromisoformat(day))
    by_date = publishing.read_published(spark, path).groupBy("sale_date")
    return cast_decimals_to_double(
        by_date.agg(
            count("*").alias("n_lines"),
            count_distinct("receipt_id").alias("n_receipts"),
            F.sum(sales.line_amount()).alias("revenue"),
        )
    )


def stock_cover_days(
    spark: SparkSession, data_dir: str, recent_days: int = demand.RECENT_DAYS
) -> DataFrame:
    """Return each product's stock value and days of cover at the recent sales rate."""
    return cast_decimals_to_double(
        demand.compute_stock_cover(read_history(spark, data_dir), recent_days)
    )


def forecast_product_demand(
    spark: SparkSession, data_dir: str, horizon_days: int = sales.DAYS_PER_WEEK
) -> DataFrame:
    """Return each product's demand forecast over ``horizon_days``, along with its current stock."""
    return cast_decimals_to_double(
        demand.forecast(read_history(spark, data_dir), horizon_days)
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from its line items."""
    return cast_decimals_to_double(
        demand.compute_price_periods(read_table(spark, data_dir, SALE_ITEMS))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on more than one receipt, with their lift."""
    return demand.find_frequent_product_pairs(read_table(spark, data_dir, SALE_ITEMS))
