"""Streaming ingestion of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.loads import add_to_totals, stage_new_rows
from tallyworks.plans.orders.reports import is_completed
from tallyworks.plans.orders.tables import ORDERS
from tallyworks.sources.specs import Field, TableSpec
from tallyworks.sources.store import Batch, Store
from tallyworks.streaming.plumbing import start_store_sink

CLIENT_TOTALS = TableSpec(
    "client_totals",
    (
        Field("client_id", "bigint"),
        Field("n_orders", "bigint"),
        Field("total", "decimal(38,2)"),
        Field("n_completed", "bigint"),
    ),
    key=("client_id",),
)


def start_order_ingest(
    feed_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that stores the first complete record of each order and updates per-client totals.

    Orders are deduplicated against the stored table, so duplicates are detected however late they arrive.
    Foreign keys are not validated, since a client record may arrive after its first order. The totals cover
    only orders ingested by this stream, not those batch-loaded into the same store.
    """
    store.create_tables(ORDERS, CLIENT_TOTALS)

    def stage_batch(batch: Batch, micro_batch_df: DataFrame) -> None:
        increments_df = (
            stage_new_rows(batch, ORDERS, micro_batch_df)
            .groupBy("client_id")
            .agg(
                count("*").alias("n_orders"),
                F.sum("amount").alias("total"),
                count_if(is_completed()).alias("n_completed"),
            )
        )
        add_to_totals(batch, CLIENT_TOTALS, increments_df)

    return start_store_sink(feed_df, store, ORDERS.name, stage_batch, trigger_interval)
