"""Publish the sales history as Parquet, partitioned by date so each day can be read or overwritten independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.shop.sales import History
from tallyworks.plans.shop.tables import SALE_ITEMS
from tallyworks.sources.specs import Field
from tallyworks.sources.tables import conform_to_schema

PUBLISHED_LINES = SALE_ITEMS.with_fields(
    Field("product_name", "string"), Field("sale_date", "date")
)


def _build_published_lines(history: History) -> DataFrame:
    product_names = history.products.select("product_id", "product_name")
    line_items = history.sale_items.select(*SALE_ITEMS.columns)
    return conform_to_schema(
        line_items.join(history.receipts, "receipt_id").join(
            product_names, "product_id"
        ),
        PUBLISHED_LINES,
    )


def publish_sales(history: History, path: str) -> None:
    """Write line items with a matching receipt and product, overwriting only their date partitions.

    Undated rows go to the null partition. Rebalancing writes one file per small partition and splits large ones.
    """
    line_items = _build_published_lines(history).hint("rebalance", "sale_date")
    line_items.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="sale_date"
    )


def republish_day(history: History, path: str, day: date) -> None:
    """Overwrite one day's partition from ``history``, clearing it if that day has no rows."""
    day_history = history.on_days(day.isoformat())
    line_items = _build_published_lines(day_history)
    if line_items.isEmpty():
        line_items.drop("sale_date").limit(0).write.parquet(
            f"{path}/sale_date={day.isoformat()}", mode="overwrite"
        )
    else:
        publish_sales(day_history, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the published line items. Filtering on ``sale_date`` enables partition pruning."""
    return spark.read.schema(PUBLISHED_LINES.schema).parquet(path)
