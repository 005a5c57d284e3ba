"""Detect runs of consecutive equal values per key (the gaps-and-islands problem)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, max_by, min_by

from tallyworks.operators.hot_keys import split_into_blocks, split_hot_keys


def find_consecutive_runs(
    rows: DataFrame,
    key: str,
    order: str,
    value: str,
    amount: str,
    block_rows: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null ``value``.

    The output columns are ``key``, ``run_no`` (1-based per key), ``value``, ``first`` and ``last`` (min
    and max of ``order``), the row count ``n`` and the sum of ``amount``. To handle skew, hot keys are
    processed in blocks, and runs that span a block boundary are merged.
    """

    def aggregate_runs(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            df.withColumn("_starts", ~col(value).eqNullSafe(lag(value).over(window)))
            .withColumn("run_no", count_if("_starts").over(running_window))
            .groupBy(*partition_cols, "run_no", value)
            .agg(
                F.min(order).alias("first"),
                F.max(order).alias("last"),
                count("*").alias("n"),
                F.sum(amount).alias(amount),
            )
        )

    split = split_hot_keys(rows.select(key, order, value, amount), key, block_rows)
    runs = aggregate_runs(split.ordinary, [key])
    if not split.n_blocks:
        return runs

    partial_runs = aggregate_runs(
        split_into_blocks(split.hot, key, order, split.n_blocks), [key, "block"]
    )
    merged_runs = (
        partial_runs.join(
            _compute_run_offsets(partial_runs, key, value), [key, "block"]
        )
        .groupBy(key, (col("run_no") + col("runs_before")).alias("run_no"), value)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("n"),
            F.sum(amount).alias(amount),
        )
    )
    return runs.unionByName(merged_runs)


def _compute_run_offsets(partial_runs: DataFrame, key: str, value: str) -> DataFrame:
    """For each key and block, count the runs that end before the block's first run."""
    block_summaries = partial_runs.groupBy(key, "block").agg(
        count("*").alias("n_runs"),
        min_by(value, "run_no").alias("opens_with"),
        max_by(value, "run_no").alias("closes_with"),
    )
    window = Window.partitionBy(key).orderBy("block")
    continues_previous_run = (
        col("opens_with").eqNullSafe(lag("closes_with").over(window)).cast("int")
    )
    cumulative_runs = F.sum(col("n_runs") - continues_previous_run).over(window)
    return block_summaries.select(
        key, "block", (cumulative_runs - col("n_runs")).alias("runs_before")
    )
