"""Allocate stock to purchase requests in order, accepting or rejecting each against the remaining stock.

Products are independent. If a product's stock covers its total demand, its requests are resolved with a running
sum in the JVM. Otherwise a running sum is wrong, because rejected requests consume no stock: with a stock of 3,
requests for 2, 2, 1 are accepted, rejected and accepted. Only these requests go through a sorted scan in Python.

A product with too many requests for one task is split into blocks, and each block's opening stock is
computed without processing the blocks sequentially:

1. Summarise all blocks in parallel: compute how much each would consume if its opening stock were
   ample or close to zero.
2. Propagate the product's stock through the summaries, whose size is independent of the block size.
3. If a block's opening stock is not covered by its summaries (typically where stock runs out),
   summarise it again around that value and repeat step 2.

The result is always exact. Each iteration resolves at least one more block per product, and the
algorithm usually converges in a few iterations.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    try_sum,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyworks.functions.numbers import BALANCE, QUANTITY
from tallyworks.functions.ranges import bucketize
from tallyworks.operators import stock_steps
from tallyworks.operators.grouping import first_per_key, union_by_name
from tallyworks.operators.hot_keys import HotKeySplit, split_into_blocks, split_hot_keys
from tallyworks.sources.scratch import materialize, ship_library

_IN_ORDER = ("product_id", "request_id")
_BLOCK_KEY = ["product_id", "block"]
_SUMMARIES = "product_id bigint, block bigint, opening bigint, low bigint, high bigint, taken bigint"
_CARRIED = "product_id bigint, block bigint, guess bigint, settled boolean"


def allocate_stock(
    requests: DataFrame, products: DataFrame, block_rows: int | None = None
) -> DataFrame:
    """Accept each request unless its quantity exceeds the product's remaining stock.

    ``requests`` has ``request_id``, ``product_name`` and ``quantity``, and is deduplicated by ``request_id``.
    ``products`` has ``product_name``, ``product_id`` and opening ``stock``; if products share a name, the
    lowest ID is used. The result has the columns of both, with ``accepted`` and ``stock_after`` replacing
    ``product_name`` and ``stock``. Both new columns are null if a request has no quantity or matching product.
    """
    ship_library(requests.sparkSession)
    request_units = requests.withColumn("units", _to_units("quantity")).drop("quantity")
    split = split_hot_keys(
        request_units,
        "product_name",
        block_rows,
        demand=try_sum(greatest("units", lit(0))),
    )
    inventory = (
        first_per_key(
            products.join(split.per_key, "product_name"), ["product_name"], "product_id"
        )
        .withColumn("opening", _to_units("stock"))
        .withColumn("is_short", coalesce(col("demand") > col("opening"), lit(True)))
        .drop("stock", "demand")
    )
    allocations = _allocate_by_product(split.ordinary, inventory)
    if split.n_blocks:
        allocations = allocations.unionByName(
            _allocate_by_block(split, inventory.drop("is_short"))
        )

    is_accepted = col("units") <= col("on_hand")
    remaining_units = col("on_hand") - when(is_accepted, col("units")).otherwise(0)
    return allocations.withColumns(
        {
            "quantity": _from_units(col("units")).cast(QUANTITY),
            "accepted": is_accepted,
            "stock_after": _from_units(remaining_units).cast(BALANCE),
        }
    ).drop("units", "opening", "on_hand")


def _to_units(quantity: str) -> Column:
    return (col(quantity) * 1000).cast("bigint")


def _from_units(units: Column) -> Column:
    return units * lit(Decimal("0.001"))


def _scan(requests: DataFrame) -> DataFrame:
    return requests.mapInArrow(
        stock_steps.decide,
        StructType([*requests.schema, StructField("on_hand", LongType())]),
    )


def _allocate_by_product(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``on_hand``, the stock available before each one.

    A single shuffle on product name is reused for the join, deduplication, and running sum or scan. The
    shuffle hash join avoids sorting the requests by name in both the sum and scan branches.
    """
    product_keys = ("product_id", "product_name")
    window = Window.partitionBy(*product_keys).orderBy("request_id")
    joined = requests.join(products.hint("shuffle_hash"), "product_name", "left")
    needs_scan = coalesce(col("is_short") & col("units").isNotNull(), lit(False))
    is_duplicate = lag("request_id").over(window).eqNullSafe(col("request_id"))
    to_scan, to_sum = (
        joined.filter(condition)
        .withColumn("is_copy", is_duplicate)
        .filter(~col("is_copy"))
        .drop("is_copy", "is_short")
        for condition in (needs_scan, ~needs_scan)
    )
    prior_demand = try_sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("units")
    summed = to_sum.withColumn("on_hand", col("opening") - prior_demand).drop(
        "product_name"
    )
    return summed.unionByName(
        _scan(
            to_scan.sortWithinPartitions(*product_keys, "request_id").drop(
                "product_name"
            )
        )
    )


def _allocate_by_block(split: HotKeySplit, products: DataFrame) -> DataFrame:
    """Deduplicate hot-product requests and add ``on_hand``, using blocks that each have their own opening stock."""
    hot_products = materialize(
        products.join(split.hot_keys, "product_name", "left_semi")
    )
    deduped = (
        split.hot.join(hot_products, "product_name", "left")
        .drop("product_name")
        .dropDuplicates(["request_id"])
    )
    blocks = split_into_blocks(deduped, *_IN_ORDER, split.n_blocks)
    is_complete = col("units").isNotNull() & col("opening").isNotNull()
    complete = blocks.filter(is_complete)
    joined = complete.join(
        broadcast(_compute_opening_stock(complete, split.n_blocks)), _BLOCK_KEY, "left"
    )
    to_scan = _partition_by_block(
        joined.withColumn("opening", coalesce("guess", "opening")),
        range(split.n_blocks),
    )
    return union_by_name(
        [
            _scan(to_scan.select(*deduped.columns)),
            blocks.filter(~is_complete).drop("block"),
        ]
    )


def _partition_by_block(blocks: DataFrame, block_ids: Sequence[int]) -> DataFrame:
    """Repartition into one sorted partition per block. ``block_ids`` must be in ascending order."""
    partition_id = bucketize(col("block"), block_ids[1:])
    return blocks.repartitionById(len(block_ids), partition_id).sortWithinPartitions(
        *_IN_ORDER
    )


def _summarise(blocks: DataFrame, block_ids: Sequence[int]) -> DataFrame:
    projected = blocks.select(*_BLOCK_KEY, "request_id", "units", "opening", "guess")
    return materialize(
        _partition_by_block(projected, block_ids).mapInArrow(
            stock_steps.summarise, _SUMMARIES
        )
    )


def _compute_opening_stock(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Compute the exact stock each product carries into a block from earlier blocks, returned in ``guess``.

    Only a block's first and last products can span blocks, so the result has at most ``2 * MAX_BLOCKS``
    rows and is safe to broadcast. After the first iteration, only the partitions of unresolved blocks are read.
    """
    summaries = _summarise(blocks.withColumn("guess", lit(0)), range(n_blocks))
    while True:
        opening_stock = materialize(
            summaries.groupBy("product_id").applyInArrow(stock_steps.chain, _CARRIED)
        )
        unresolved = opening_stock.filter(~col("settled"))
        block_ids = sorted(
            {block_id for (block_id,) in unresolved.select("block").collect()}
        )
        if not block_ids:
            return opening_stock
        unresolved_requests = blocks.filter(col("block").isin(block_ids)).join(
            broadcast(unresolved), _BLOCK_KEY
        )
        summaries = summaries.union(_summarise(unresolved_requests, block_ids))
