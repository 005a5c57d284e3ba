"""Row numbering, ranking and top-k selection without sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from tallyworks.functions.ranges import integer_array, bucketize
from tallyworks.operators.joins import join_aggregate
from tallyworks.sources.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
# Minimum rows per key range. Smaller ranges do not justify the overhead of a separate task.
_RANGE_ROWS = 50_000


def _block_offset(block_weights: Mapping[int, int]) -> Column:
    """Return the cumulative weight of all blocks preceding each row's ``_block``."""
    preceding_weights = (
        block_weights.get(block, 0) for block in range(max(block_weights, default=0))
    )
    return integer_array(accumulate(preceding_weights, initial=0))[col("_block")]


def _sort_into_blocks(
    rows: DataFrame, order: Order, weight: Column
) -> tuple[DataFrame, Column]:
    """Range-partition rows into sorted blocks and return them with the cumulative weight of preceding blocks.

    Spark samples the partition boundaries, so the blocks are checkpointed to ensure that the totals
    and the rows use the same boundaries. One value per partition is collected to the driver.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    blocks = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_block": spark_partition_id(), "_position": position}
        )
    )
    return blocks, _block_offset(
        dict(blocks.groupBy("_block").agg(F.sum(weight)).collect())
    )


def add_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a consecutive, 1-based row number as column ``name``, sorted by ``order``, which must have no ties.

    ``rows`` is evaluated twice, first for sampling, so materialize it if it is expensive to compute.
    """
    blocks, block_offset = _sort_into_blocks(rows, order, lit(1))
    return blocks.select(
        *rows.columns, (block_offset + col("_position") + 1).alias(name)
    )


def add_row_number_where(
    rows: DataFrame, key: str, condition: Column, name: str
) -> DataFrame:
    """Add a 1-based row number as column ``name`` for rows matching ``condition``, and null for all others.

    Rows are ordered by ``key``, which must be a unique integer column. The input is materialized once and the
    matching rows are counted per key range, so each range can be numbered independently as one output partition.
    """
    materialized = materialize(rows, "zstd")
    max_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles_expr = percentile_approx(
        key, [i / max_ranges for i in range(max_ranges)], 10 * max_ranges
    )
    n_rows, quantiles = materialized.agg(count("*"), quantiles_expr).first()
    n_ranges = min(n_rows // _RANGE_ROWS, max_ranges)
    boundaries = [quantiles[max_ranges * i // n_ranges] for i in range(1, n_ranges)]

    bucketed = materialized.withColumn("_block", bucketize(col(key), boundaries))
    counts = (
        dict(bucketed.filter(condition).groupBy("_block").count().collect())
        if boundaries
        else {}
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_number = when(
        condition, _block_offset(counts) + count_if(condition).over(running_window)
    )
    return bucketed.repartitionById(len(boundaries) + 1, "_block").select(
        *rows.columns, row_number.alias(name)
    )


def add_exclusive_prefix_sum(
    rows: DataFrame, order: Order, weight: str, name: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows as column ``name``. ``order`` must have no ties."""
    blocks, block_offset = _sort_into_blocks(rows, order, col(weight))
    local_prefix_sum = F.sum(weight).over(
        Window.partitionBy("_block").orderBy("_position")
    ) - col(weight)
    return blocks.select(*rows.columns, (block_offset + local_prefix_sum).alias(name))


def rank_values(
    counts: DataFrame, value: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the descending rank of ``value`` as column ``name``. Ties share a rank and leave gaps, as in SQL ``RANK``.

    ``counts`` must have one row per group and value, with the value's frequency in ``n``.
    """
    ranked = add_exclusive_prefix_sum(
        counts, [*within, desc(value)], "n", name
    ).withColumn(name, col(name) + 1)
    if within:
        group_starts = ranked.groupBy(*within).agg(F.min(name).alias("_start"))
        ranked = join_aggregate(ranked, group_starts, within).withColumn(
            name, col(name) - col("_start") + 1
        )
    return ranked.select(*counts.columns, name)


def top_k_rows(
    rows: DataFrame, order: Order, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, globally or per group, with their row number in ``place``.

    In both cases, Spark limits each task to ``k`` rows per group before the shuffle.
    """
    if not within:
        return (
            rows.orderBy(*order)
            .limit(k)
            .withColumn("place", F.row_number().over(Window.orderBy(*order)))
        )
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def consecutive_ranges(rows: DataFrame, key: str, n_ranges: int) -> list[Column]:
    """Return predicates that split rows into at most ``n_ranges`` similarly sized ranges of the integer ``key``."""
    fractions = [i / n_ranges for i in range(1, n_ranges + 1)]
    quantiles_expr = percentile_approx(key, fractions, accuracy=100 * n_ranges)
    min_key, max_key, quantiles = rows.agg(
        F.min(key), F.max(key), quantiles_expr
    ).first()
    if min_key is None:
        return []
    ends = sorted({*quantiles[:-1], max_key})
    starts = [min_key, *(end + 1 for end in ends[:-1])]
    return [col(key).between(start, end) for start, end in zip(starts, ends)]
