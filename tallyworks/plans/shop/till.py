"""Post purchase requests to an initialized shop.

Every request gets one ledger row. An accepted request also creates a receipt and a line item with the
price at the time of sale, decrements the product's stock and adds to the daily revenue. All writes are
committed atomically in one batch, so readers never see a partially written sale.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, zeroifnull

from tallyworks.functions.numbers import money_text
from tallyworks.operators.ordering import consecutive_ranges, add_row_number_where
from tallyworks.plans.loads import add_to_totals, filter_new_rows
from tallyworks.plans.shop.requests import decide_requests, is_accepted
from tallyworks.plans.shop.sales import line_amount
from tallyworks.plans.shop.tables import (
    DAILY_REVENUE,
    LEDGER,
    PRODUCTS,
    RECEIPTS,
    SALE_ITEMS,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import short_lived_tables
from tallyworks.sources.store import Batch, Store

LAST_RECEIPT_ID = "last_receipt_id"
LAST_SALE_ID = "last_sale_id"
LAST_REQUEST_ID = "last_request_id"


@dataclass(frozen=True)
class Till:
    """Posts requests to the shop in ``store``.

    Zero and negative quantities are accepted, the latter as returns, unless ``require_positive`` is set.
    ``block_rows`` overrides the maximum number of requests a task processes for one product.
    """

    store: Store
    require_positive: bool = False
    block_rows: int | None = None

    def post(self, requests: DataFrame, delivery: int | None = None) -> None:
        """Process requests in id order and publish the results, skipping those already posted.

        A new request is processed even if higher ids were posted earlier. The ledger flags it as late,
        and records the ``delivery`` number of each request if one is given.
        """
        batch = self.store.begin()
        self.stage(batch, requests, delivery)
        batch.publish()

    def post_backlog(self, requests: DataFrame, n_batches: int) -> None:
        """Post the requests in consecutive batches. Repeat the call to resume after an interruption."""
        with short_lived_tables():
            unposted = filter_new_rows(
                self.store, LEDGER, requests.select("request_id")
            )
            range_filters = consecutive_ranges(unposted, "request_id", n_batches)
        for range_filter in range_filters:
            self.post(requests.filter(range_filter))

    def stage(
        self, batch: Batch, requests: DataFrame, delivery: int | None = None
    ) -> None:
        """Stage all writes for the unposted requests in ``batch``."""
        with short_lived_tables():
            unposted = filter_new_rows(batch, LEDGER, requests)
            if not unposted.isEmpty():
                products = batch.read(PRODUCTS.name, around=unposted)
                self._stage_sales(
                    batch,
                    self.stage_decisions(batch, unposted, products, delivery),
                    products,
                )

    def stage_decisions(
        self,
        batch: Batch,
        unposted: DataFrame,
        products: DataFrame,
        delivery: int | None = None,
    ) -> DataFrame:
        """Append and return the ledger rows for new requests. This is the first write of a batch."""
        decisions = decide_requests(
            unposted, products, self.require_positive, self.block_rows
        )
        is_late = col("request_id") < lit(batch.progress.get(LAST_REQUEST_ID))
        ledger = add_row_number_where(
            decisions, "request_id", is_accepted(), "sale_no"
        ).withColumns(
            {
                "receipt_id": col("sale_no") + batch.progress.get(LAST_RECEIPT_ID, 0),
                "sale_id": col("sale_no") + batch.progress.get(LAST_SALE_ID, 0),
                "delivery": lit(delivery).cast("int"),
                "is_late": coalesce(is_late, lit(False)),
            }
        )
        return batch.append(LEDGER.name, ledger, in_ranges=True)

    def _stage_sales(
        self, batch: Batch, ledger: DataFrame, products: DataFrame
    ) -> None:
        sales = ledger.filter(is_accepted())
        daily_totals = sales.groupBy("sale_date").agg(
            count("*").alias("n_sales"), F.sum(line_amount()).alias("revenue")
        )
        counters = {
            LAST_RECEIPT_ID: "receipt_id",
            LAST_SALE_ID: "sale_id",
            LAST_REQUEST_ID: "request_id",
        }
        high_water_marks, *_ = run_concurrently(
            self.store.spark,
            [
                ledger.agg(
                    *(
                        F.max(column).alias(counter)
                        for counter, column in counters.items()
                    )
                ).first,
                partial(batch.append, RECEIPTS.name, sales),
                partial(batch.append, SALE_ITEMS.name, sales),
                partial(
                    batch.update,
                    PRODUCTS.name,
                    products,
                    partial(_apply_sales_to_products, sales),
                ),
                partial(add_to_totals, batch, DAILY_REVENUE, daily_totals),
            ],
        )
        batch.advance(**high_water_marks.asDict())


def format_receipts(ledger: DataFrame) -> DataFrame:
    """Return one receipt per accepted request, with its exact and formatted totals."""
    total = line_amount()
    return ledger.filter(is_accepted()).select(
        "receipt_id",
        "request_id",
        "sale_date",
        total.alias("total"),
        money_text(total).alias("total_text"),
    )


def _apply_sales_to_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``products`` with stock, units sold and last request id updated from ``sales``."""
    changes = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.max("request_id").alias("latest")
    )
    return products.join(changes, "product_id", "left").withColumns(
        {
            "stock": col("stock") - zeroifnull("units"),
            "sold": col("sold") + zeroifnull("units"),
            "last_request_id": greatest("last_request_id", "latest"),
        }
    )
