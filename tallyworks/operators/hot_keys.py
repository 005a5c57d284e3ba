"""Mitigate skew by splitting the ordered rows of hot keys across tasks."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, zeroifnull

from tallyworks.operators.joins import join_aggregate
from tallyworks.sources.scratch import materialize

# Target rows per block. Keys with fewer rows are not worth splitting.
BLOCK_ROWS = 250_000
# Caps the number of tasks per stage. Beyond this limit, the block size grows instead.
MAX_BLOCKS = 100_000


class HotKeySplit(NamedTuple):
    """Rows split by key frequency. ``n_blocks`` is the number of blocks for hot rows, or 0 if there are none."""

    ordinary: DataFrame
    hot: DataFrame
    hot_keys: DataFrame
    n_blocks: int
    per_key: DataFrame


def split_hot_keys(
    df: DataFrame, key: str, block_rows: int | None = None, **measures: Column
) -> HotKeySplit:
    """Separate the rows of keys, including null, that are too frequent for a single task.

    A key is hot if it has more rows than two average shuffle partitions, or than ``block_rows`` if given.
    The named ``measures`` are computed for every key in the same pass as the counts and returned in ``per_key``.
    """
    aggregates = (measure.alias(name) for name, measure in measures.items())
    counts = materialize(df.groupBy(key).agg(count("*").alias("n"), *aggregates))
    max_key_rows, total_rows = counts.agg(
        zeroifnull(F.max("n")), zeroifnull(F.sum("n"))
    ).first()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = block_rows or max(BLOCK_ROWS, 2 * total_rows // n_partitions)
    if max_key_rows <= threshold:
        return HotKeySplit(
            df, df.limit(0), counts.select(key).limit(0), 0, counts.drop("n")
        )

    hot_counts = materialize(counts.filter(col("n") > threshold).select(key, "n"))
    n_blocks = min(
        math.ceil(hot_counts.agg(F.sum("n")).first()[0] / (block_rows or BLOCK_ROWS)),
        MAX_BLOCKS,
    )
    hot_keys = hot_counts.select(key)
    ordinary_df, hot_df = (
        join_aggregate(df, hot_keys, [key], how) for how in ("left_anti", "left_semi")
    )
    return HotKeySplit(ordinary_df, hot_df, hot_keys, n_blocks, counts.drop("n"))


def split_into_blocks(
    df: DataFrame, key: str, order_col: str, n_blocks: int
) -> DataFrame:
    """Range-partition by ``(key, order_col)`` into evenly sized blocks and materialize, partitioned by ``block``."""
    blocks = df.repartitionByRange(n_blocks, key, order_col).withColumn(
        "block", spark_partition_id()
    )
    return materialize(blocks, partition_by="block")
