"""Validate raw purchase requests, accept or reject them, and derive stock metrics from the decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    spark_partition_id,
    when,
)

from tallyworks.functions.dates import format_iso_date, to_utc_date
from tallyworks.functions.labels import first_matching_label
from tallyworks.functions.numbers import parse_quantity, whole_units
from tallyworks.operators.admission import allocate_stock
from tallyworks.operators.hot_keys import split_hot_keys
from tallyworks.operators.joins import join_aggregate
from tallyworks.plans.shop.catalog import deduplicate_products_by_name, stock_list
from tallyworks.sources.scratch import materialize

BAD_QUANTITY, NO_PRODUCT, UNKNOWN_PRODUCT = FAULTS = (
    "bad_quantity",
    "no_product",
    "unknown_product",
)
INSUFFICIENT_STOCK = "insufficient_stock"
ACCEPTED = "accepted"

# Minimum share of requests for a product name to count as a heavy hitter.
HEAVY_HITTER_SHARE = 0.005
# This many sketch counters keeps each name's count error below 0.03% of all requests.
_MAX_TRACKED_NAMES = 10_000
_SKETCH_MERGE_PARTITIONS = 256
# Approximate upper bound on the requests handled by one deduplication task.
_REQUESTS_PER_TASK = 1_000_000


def has_product_name() -> Column:
    """Return whether ``product_name`` is neither null nor empty. Whitespace counts as a name."""
    return coalesce(col("product_name") != "", lit(False))


def with_quantity(requests: DataFrame, require_positive: bool = False) -> DataFrame:
    """Add the parsed ``quantity``. Negative values are returns; ``require_positive`` nulls non-positive values."""
    parsed = requests.withColumn("quantity", parse_quantity(col("quantity_text")))
    if require_positive:
        return parsed.withColumn("quantity", when(col("quantity") > 0, col("quantity")))
    return parsed


def _first_validation_error(among: Sequence[str] = FAULTS) -> Column:
    """Return the first validation error that excludes a request from the stock check, or null."""
    error_conditions = {
        BAD_QUANTITY: col("quantity").isNull(),
        NO_PRODUCT: ~col("has_name"),
        UNKNOWN_PRODUCT: col("product_id").isNull(),
    }
    return first_matching_label({error: error_conditions[error] for error in among})


def validate(requests: DataFrame, require_positive: bool = False) -> DataFrame:
    """Return deduplicated requests with their parsed quantity and validation status, without a catalog lookup."""
    parsed = with_quantity(requests, require_positive).withColumn(
        "has_name", has_product_name()
    )
    return parsed.dropDuplicates(["request_id"]).select(
        "request_id",
        coalesce(
            _first_validation_error(among=(BAD_QUANTITY, NO_PRODUCT)), lit("valid")
        ).alias("status"),
        "quantity",
        format_iso_date(to_utc_date(col("requested_at"))).alias("request_day"),
    )


def resolve(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated requests that have a product name, with the product's id, price and stock if ``known``.

    A shuffle hash join streams requests against each catalog partition, so no task buffers all requests for one
    name. Hot keys, which are fewer than the shuffle partitions, use a broadcast join instead to avoid skew.
    """
    named_requests = requests.filter(has_product_name()).select(
        "request_id", "product_name"
    )
    lookup = deduplicate_products_by_name(products)
    shuffle_partitions = int(
        requests.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(shuffle_partitions, requests.count() // _REQUESTS_PER_TASK + 1)

    split = split_hot_keys(named_requests, "product_name")
    joined = split.ordinary.join(lookup.hint("shuffle_hash"), "product_name", "left")
    if split.n_blocks:
        hot_products = broadcast(
            lookup.join(split.hot_keys, "product_name", "left_semi")
        )
        # Heavily duplicated ids end up here, so salt by source partition and keep one copy per partition.
        salted = split.hot.withColumn("source", spark_partition_id()).repartition(
            n_tasks, "request_id", "source"
        )
        joined = joined.unionByName(
            salted.distinct().drop("source").join(hot_products, "product_name", "left")
        )

    deduplicated = joined.repartition(n_tasks, "request_id").dropDuplicates(
        ["request_id"]
    )
    return deduplicated.select(
        "request_id",
        col("product_id").isNotNull().alias("known"),
        "product_id",
        "price",
        "stock",
    )


def diagnose_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated requests with their timestamp and any validation error (``fault``). Stock is not checked.

    The distinct requested names are materialized first, so a small set can filter the catalog without shuffling it.
    """
    requested_products = products.join(
        materialize(requests.select("product_name").distinct()),
        "product_name",
        "left_semi",
    )
    joined = join_aggregate(
        with_quantity(requests),
        deduplicate_products_by_name(requested_products),
        ["product_name"],
        "left",
    )
    deduplicated = joined.withColumn("has_name", has_product_name()).dropDuplicates(
        ["request_id"]
    )
    return deduplicated.select(
        "request_id", "requested_at", _first_validation_error().alias("fault")
    )


def count_errors_by_hour(validation_results: DataFrame) -> DataFrame:
    """Count requests per UTC hour, in total and by validation error."""
    day = to_utc_date(col("requested_at")).alias("request_day")
    hour = F.hour("requested_at").alias("request_hour")
    error_counts = [count_if(col("fault") == error).alias(error) for error in FAULTS]
    return validation_results.groupBy(day, hour).agg(
        count("*").alias("n_requests"), *error_counts
    )


def decide_requests(
    requests: DataFrame,
    products: DataFrame,
    require_positive: bool = False,
    block_rows: int | None = None,
) -> DataFrame:
    """Allocate stock in ascending request id order and return one row per request with ``sale_date`` and ``status``.

    Rows whose status is not in ``FAULTS`` also have the product id, quantity, unit price and remaining stock.
    """
    parsed = with_quantity(requests, require_positive).select(
        "request_id",
        to_utc_date(col("requested_at")).alias("sale_date"),
        "product_name",
        has_product_name().alias("has_name"),
        "quantity",
    )
    allocations = allocate_stock(
        parsed, stock_list(products.filter(has_product_name())), block_rows
    )

    accepted = col("accepted")
    detail_columns = {
        "product_id": "product_id",
        "quantity": "quantity",
        "unit_price": "price",
    }
    return allocations.select(
        "request_id",
        "sale_date",
        when(accepted, ACCEPTED)
        .when(~accepted, INSUFFICIENT_STOCK)
        .otherwise(_first_validation_error())
        .alias("status"),
        *(
            when(accepted.isNotNull(), col(source)).alias(target)
            for target, source in detail_columns.items()
        ),
        "stock_after",
    )


def is_accepted() -> Column:
    """Return a predicate matching accepted requests."""
    return col("status") == ACCEPTED


def is_stock_rejection() -> Column:
    """Return a predicate matching requests rejected for insufficient stock."""
    return col("status") == INSUFFICIENT_STOCK


def get_stock_rejections(decisions: DataFrame) -> DataFrame:
    """Return requests rejected for insufficient stock, with the whole units that were ``available``."""
    return decisions.filter(is_stock_rejection()).select(
        "request_id",
        "product_id",
        "quantity",
        whole_units(col("stock_after")).alias("available"),
    )


def compute_lost_sales(decisions: DataFrame) -> DataFrame:
    """Compute the demand and revenue lost to insufficient stock per product."""
    is_rejected = is_stock_rejection()
    lost_quantity = F.sum(when(is_rejected, col("quantity")))
    per_product = decisions.groupBy("product_id").agg(
        count_if(is_accepted()).alias("n_accepted"),
        count_if(is_rejected).alias("n_refused"),
        lost_quantity.alias("lost_quantity"),
        (lost_quantity * F.max("unit_price")).alias("lost_revenue"),
        F.min(when(is_rejected, col("request_id"))).alias("first_refused_id"),
    )
    return per_product.filter(col("n_refused") > 0)


def compute_daily_closing_stock(decisions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's closing stock for every day on which it had sales.

    Late-arriving requests are processed on arrival but booked to their event date, so closing stock can be negative.
    """
    per_day = (
        decisions.filter(is_accepted())
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("sold"))
    )
    cumulative_sold = F.sum("sold").over(
        Window.partitionBy("product_id").orderBy("sale_date")
    )
    return per_day.join(products.select("product_id", "stock"), "product_id").select(
        "product_id",
        "sale_date",
        "sold",
        (col("stock") - cumulative_sold).alias("closing_stock"),
    )


def find_heavy_hitters(
    requests: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find product names that account for at least ``min_share`` of named request rows, with approximate counts.

    Each task builds one frequent-items sketch and the sketches are merged in two stages, so raw names are never
    shuffled. The threshold is 10% below ``min_share`` to avoid false negatives from underestimated counts.
    """
    threshold = 0.9 * min_share
    sketch_size = max(
        _MAX_TRACKED_NAMES, int(_MAX_TRACKED_NAMES * HEAVY_HITTER_SHARE / min_share)
    )
    sketches = (
        requests.filter(has_product_name())
        .groupBy(spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(
            expr(f"approx_top_k_accumulate(product_name, {sketch_size})").alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
    )
    # Group by a constant: without a grouping key, a task with no input would fail when emitting an empty sketch.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    frequent_items = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})")), "n_total"
    )
    return frequent_items.toDF("product_name", "n_estimate", "n_total").filter(
        col("n_estimate") >= threshold * col("n_total")
    )
