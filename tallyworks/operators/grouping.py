"""Aggregations that recur across reports. All of them combine rows before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, grouping_id, lit, min_by


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """The rows of all tables, matched by column name; a column that a table lacks is null."""
    return reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), tables
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, *extras: Column
) -> DataFrame:
    """Each key's row with the lowest ``order``, which must be unique within the key.

    ``extras`` are further aggregates over the key's rows. Columns are picked one by one, so those
    that a report does not use are never read.
    """
    picks = [
        min_by(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*picks, *extras)


def count_by(rows: DataFrame, *keys: str) -> DataFrame:
    """The number of rows, ``n``, for each key; without keys, one row that counts the table."""
    return rows.groupBy(*keys).agg(count("*").alias("n"))


def find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row holds, with their count ``n``. Nulls group together."""
    return count_by(rows, *keys).filter(col("n") > 1)


def rollup_subtotals(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by every prefix of ``keys`` in one pass; ``depth`` is the length of the prefix.

    The grand total, at depth 0, is present even without rows. A blank row brings it about, so
    ``measures`` must skip nulls: count a column instead of ``*``.
    """
    blank = rows.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    depth = lit(len(keys)) - bit_count(grouping_id())
    return (
        union_by_name([rows.withColumn("_real", lit(True)), blank])
        .rollup(*keys)
        .agg(depth.alias("depth"), F.max("_real").alias("_has_rows"), *measures)
        .filter(col("_has_rows") | (col("depth") == 0))
        .drop("_has_rows")
    )
