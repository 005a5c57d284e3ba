"""Streaming jobs for the shop: sales processing, daily sales reporting and request quality monitoring.

None of them uses a watermark, because a sale counts toward its event date however late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.numbers import REVENUE
from tallyworks.operators.joins import filter_by_key_range
from tallyworks.plans.loads import add_to_totals, filter_new_rows
from tallyworks.plans.shop.requests import (
    FAULTS,
    diagnose_requests,
    count_errors_by_hour,
)
from tallyworks.plans.shop.sales import History, daily_sales
from tallyworks.plans.shop.tables import BY_DAY
from tallyworks.plans.shop.till import Till
from tallyworks.sources.scratch import materialize
from tallyworks.sources.specs import Field, TableSpec
from tallyworks.sources.store import Batch, Store
from tallyworks.streaming.plumbing import start_store_sink

DAILY_SALES = TableSpec(
    "daily_sales",
    (
        Field("sale_date", "date"),
        Field("product_name", "string"),
        Field("quantity", "decimal(32,3)"),
        Field("revenue", REVENUE),
    ),
    key=("sale_date", "product_name"),
    layout=BY_DAY,
)

SEEN_REQUESTS_SPEC = TableSpec(
    "seen_requests",
    (
        Field("request_id", "bigint"),
        Field("requested_at", "timestamp_ntz"),
        Field("fault", "string"),
    ),
    key=("request_id",),
)

REQUEST_QUALITY_SPEC = TableSpec(
    "request_quality",
    (
        Field("request_day", "date"),
        Field("request_hour", "int"),
        *(Field(name, "bigint") for name in ("n_requests", *FAULTS)),
    ),
    key=("request_day", "request_hour"),
    layout="unix_date(request_day)",
)


def start_sales_stream(
    requests_df: DataFrame, till: Till, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that accepts or rejects sale requests and updates stock and daily revenue.

    A micro-batch is processed like any other batch. Stock and receipt numbers are kept in the store
    rather than in per-product streaming state, so requests for a hot product still spread across many
    tasks. Requests are deduplicated across all batches, and late requests are processed on arrival.
    """

    def stage_batch(batch: Batch, micro_batch_df: DataFrame) -> None:
        # Materialize first: staging makes several passes, and each would otherwise scan every row and column.
        till.stage(batch, materialize(micro_batch_df, "zstd"))

    return start_store_sink(
        requests_df, till.store, "till", stage_batch, trigger_interval
    )


def start_daily_sales_stream(
    sale_items_df: DataFrame,
    receipts_df: DataFrame,
    products_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that sums quantity and revenue per day and product name. Line items may arrive out of order."""
    store.create_tables(DAILY_SALES)

    def stage_batch(batch: Batch, micro_batch_df: DataFrame) -> None:
        history = History(
            micro_batch_df,
            filter_by_key_range(receipts_df, micro_batch_df, "receipt_id"),
            products_df,
        )
        add_to_totals(batch, DAILY_SALES, materialize(daily_sales(history)))

    return start_store_sink(
        sale_items_df, store, DAILY_SALES.name, stage_batch, trigger_interval
    )


def start_request_quality_stream(
    requests_df: DataFrame,
    products_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts requests and validation errors per UTC hour. Requests may arrive out of order.

    Duplicates can arrive arbitrarily late, so seen ids can never expire. They are kept in a stored table
    rather than in streaming state on the executors.
    """
    store.create_tables(SEEN_REQUESTS_SPEC, REQUEST_QUALITY_SPEC)

    def stage_batch(batch: Batch, micro_batch_df: DataFrame) -> None:
        new_requests_df = batch.append(
            SEEN_REQUESTS_SPEC.name,
            diagnose_requests(
                filter_new_rows(batch, SEEN_REQUESTS_SPEC, micro_batch_df), products_df
            ),
        )
        add_to_totals(
            batch, REQUEST_QUALITY_SPEC, count_errors_by_hour(new_requests_df)
        )

    return start_store_sink(
        requests_df, store, REQUEST_QUALITY_SPEC.name, stage_batch, trigger_interval
    )
