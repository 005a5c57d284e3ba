"""Find item pairs that co-occur in at least two baskets, without enumerating all pairs in a very large basket.

If two items share two baskets, at least one of those is not the largest basket of either item. Each item's
largest basket can therefore be skipped during candidate generation and checked only to complete each
candidate's count. This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): a single oversized
basket generates no candidates, and no basket, item or pair is dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.operators.joins import join_aggregate
from tallyworks.sources.scratch import materialize

# Candidate generation for larger baskets is split across tasks, in tiles of about this many items per side.
TILE_ITEMS = 512


def count_cooccurring_pairs(
    basket_items: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Count the shared baskets of each item pair that co-occurs in at least two baskets.

    ``basket_items`` has the columns ``basket`` and ``item``; duplicate rows are ignored. The result has
    ``item_a`` and ``item_b`` (with ``item_a < item_b``), the shared basket count ``n_both``, the per-item
    basket counts ``n_a`` and ``n_b``, and the total basket count ``n_baskets``.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_size = join_aggregate(basket_items, basket_sizes, ["basket"])
    items = with_size.groupBy("item").agg(
        count("*").alias("n"), F.max(struct("size", "basket")).alias("largest")
    )
    prefixes = materialize(
        join_aggregate(with_size, items, ["item"]).filter(
            "size > 1 AND basket <> largest.basket"
        )
    )

    # Of the two items' largest baskets, only the smaller can contain both items.
    a_is_smaller = col("largest_a") <= col("largest_b")
    candidates = (
        _generate_candidate_pairs(prefixes, tile_items)
        .withColumn("basket", least("largest_a", "largest_b")["basket"])
        .withColumn("item", when(a_is_smaller, col("item_b")).otherwise(col("item_a")))
        .groupBy("item_a", "item_b", "n_a", "n_b", "basket", "item")
        .agg(count("*").alias("n_both"))
    )
    return (
        join_aggregate(
            candidates,
            basket_items.withColumn("in_largest", lit(1)),
            ["basket", "item"],
            "left",
        )
        .withColumn("n_both", col("n_both") + zeroifnull("in_largest"))
        .filter(col("n_both") >= 2)
        .select(
            "item_a",
            "item_b",
            "n_both",
            "n_a",
            "n_b",
            basket_sizes.agg(count("*")).scalar().alias("n_baskets"),
        )
    )


def _generate_candidate_pairs(prefixes: DataFrame, tile_items: int) -> DataFrame:
    """Self-join the prefix-filtered rows to produce one row per basket and candidate item pair."""
    tile_counts = prefixes.groupBy("basket").agg(
        ceil(count("*") / tile_items).alias("n_tiles")
    )
    tiled = join_aggregate(
        prefixes, tile_counts.filter("n_tiles > 1"), ["basket"], "left"
    )
    n_tiles = coalesce("n_tiles", lit(1))

    def prepare_side(suffix: str, other_suffix: str) -> DataFrame:
        return tiled.select(
            "basket",
            pmod(xxhash64("item"), n_tiles).alias(f"tile_{suffix}"),
            explode(sequence(lit(0), n_tiles - 1)).alias(f"tile_{other_suffix}"),
            *(col(name).alias(f"{name}_{suffix}") for name in ("item", "n", "largest")),
        )

    return (
        prepare_side("a", "b")
        .join(prepare_side("b", "a"), ["basket", "tile_a", "tile_b"])
        .filter("item_a < item_b")
    )
