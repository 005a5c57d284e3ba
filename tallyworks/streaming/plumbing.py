"""A streaming file source and an exactly-once sink for stores."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.sources.files import find_last_path
from tallyworks.sources.scratch import short_lived_tables
from tallyworks.sources.specs import TableSpec
from tallyworks.sources.store import Batch, Store
from tallyworks.sources.tables import empty_table


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, spec: TableSpec
) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox_dir``, using the declared schema.

    Each micro-batch reads all available files, because file modification times do not reflect row order.
    """
    return spark.readStream.schema(spec.schema).parquet(inbox_dir)


def start_store_sink(
    stream_df: DataFrame,
    store: Store,
    name: str,
    stage_batch: Callable[[Batch, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to ``store`` exactly once, using ``stage_batch``.

    The query polls at ``trigger_interval``, such as "1 minute"; without one, it processes the available
    data and stops. The checkpoint is kept under the store root, and each micro-batch id is committed
    with its writes, so a micro-batch that Spark replays after a failure is detected and skipped.
    """
    progress_key = f"last_micro_batch_of_{name}"
    checkpoint_dir = f"{store.root}/_streams/{name}"
    if (
        progress_key in store.progress
        and find_last_path(store.spark, checkpoint_dir, "*") is None
    ):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so new micro-batches would be mistaken for replays"
        )

    def process_micro_batch(micro_batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get(progress_key, -1):
            # Stateful operators commit their state only when their output is consumed.
            micro_batch_df.write.format("noop").mode("append").save()
            return
        batch = store.begin()
        with short_lived_tables():
            stage_batch(batch, _rebind_to_session(store.spark, micro_batch_df))
        batch.advance(**{progress_key: batch_id})
        batch.publish()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(process_micro_batch).trigger(**trigger).start()


def _rebind_to_session(spark: SparkSession, micro_batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch from the stream's private session to ``spark``.

    The private session starts without compiled code or Python workers, and may have adaptive execution disabled.
    """
    return empty_table(spark, micro_batch_df.schema.toDDL()).union(micro_batch_df)
