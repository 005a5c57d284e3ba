"""Replay an archived table through a streaming job for backfills or testing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import join_aggregate
from tallyworks.operators.ordering import consecutive_ranges
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize, create_scratch_folder
from tallyworks.sources.specs import TableSpec
from tallyworks.sources.tables import read_table
from tallyworks.streaming.plumbing import read_inbox_stream

NUM_DELIVERIES = 3


def replay_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay an entire table, unchanged, through ``start_query`` in consecutive ranges of its first column.

    Duplicates are deferred to the last delivery to simulate late redelivery. The job runs as it would under
    a scheduler: after each delivery it resumes from its checkpoint, processes the available data
    and stops.
    """
    archive = read_table(spark, data_dir, spec)
    key = spec.columns[0]
    scratch_dir = create_scratch_folder(spark, "inbox")
    jobs = [
        partial(consecutive_ranges, archive, key, num_deliveries),
        partial(_flag_duplicates, archive, key),
    ]
    range_filters, flagged_df = run_concurrently(spark, jobs)
    *earlier_filters, last_filter = range_filters or [lit(True)]

    # One partitioned write sends a range to the inbox and its duplicates to a sibling directory, so rows are flagged once.
    flagged_df = flagged_df.select(*spec.columns, "is_copy")
    inbox_dir = f"{scratch_dir}/is_copy=false"
    archive.limit(0).write.parquet(inbox_dir)
    for range_filter in earlier_filters:
        flagged_df.filter(range_filter).write.parquet(
            scratch_dir, mode="append", partitionBy="is_copy"
        )
        start_query(read_inbox_stream(spark, inbox_dir, spec)).awaitTermination()

    duplicates_df = (
        spark.read.schema(flagged_df.schema)
        .parquet(scratch_dir)
        .filter("is_copy")
        .drop("is_copy")
    )
    archive.filter(last_filter | col(key).isNull()).unionByName(
        duplicates_df
    ).write.parquet(inbox_dir, mode="append")
    start_query(read_inbox_stream(spark, inbox_dir, spec)).awaitTermination()


def _flag_duplicates(archive: DataFrame, key: str) -> DataFrame:
    """Add an ``is_copy`` column that is true for all but one row per key."""
    hashed_df = archive.withColumn(
        "row", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    key_stats_df = hashed_df.groupBy(key).agg(
        F.min("row").alias("original"), count("*").alias("n")
    )
    duplicate_keys_df = materialize(key_stats_df.filter(col("n") > 1))
    is_duplicate = coalesce(col("row") > col("original"), lit(False))
    return join_aggregate(hashed_df, duplicate_keys_df, [key], "left").withColumn(
        "is_copy", is_duplicate
    )
