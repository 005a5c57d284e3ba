"""Initialize a shop's store by import or by seeding. Both are idempotent, as they only write to an empty store."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_aggregate
from tallyworks.operators.ordering import add_row_number
from tallyworks.plans.loads import require_sound
from tallyworks.plans.shop.tables import (
    IMPORTED_PRODUCTS,
    CATEGORIES,
    DAILY_REVENUE,
    DATED_SALE_ITEMS,
    LEDGER,
    PRODUCTS,
    RECEIPTS,
    SEEDED_PRODUCTS,
)
from tallyworks.plans.shop.till import LAST_RECEIPT_ID, LAST_SALE_ID
from tallyworks.session import run_concurrently
from tallyworks.sources.specs import TableSpec
from tallyworks.sources.store import Store
from tallyworks.sources.tables import conform_to_schema


def initialize_shop(
    store: Store,
    products: DataFrame,
    receipts: DataFrame | None = None,
    sale_items: DataFrame | None = None,
) -> bool:
    """Import an existing catalog and its sales history as is. Return whether the shop was empty.

    New receipt and sale ids continue from the highest ids referenced in the imported history.
    """
    if receipts is not None and sale_items is not None:
        sale_items = sale_items.join(
            conform_to_schema(receipts, RECEIPTS), "receipt_id", "left"
        )
    source_tables = {
        IMPORTED_PRODUCTS: products,
        RECEIPTS: receipts,
        DATED_SALE_ITEMS: sale_items,
    }
    if _has_rows(store, *source_tables):
        return False
    store.create_tables(*source_tables, LEDGER, DAILY_REVENUE)

    batch = store.begin()
    max_receipt_id = F.max("receipt_id").alias(LAST_RECEIPT_ID)
    max_sale_id = F.max("sale_id").alias(LAST_SALE_ID)
    max_id_exprs = {
        RECEIPTS: [max_receipt_id],
        DATED_SALE_ITEMS: [max_receipt_id, max_sale_id],
    }

    def import_table(spec: TableSpec, df: DataFrame) -> dict[str, int | None]:
        stored = batch.append(spec.name, conform_to_schema(df, spec))
        return (
            stored.agg(*max_id_exprs[spec]).first().asDict()
            if spec in max_id_exprs
            else {}
        )

    load_tasks = [
        partial(import_table, spec, df)
        for spec, df in source_tables.items()
        if df is not None
    ]
    for max_ids in run_concurrently(store.spark, load_tasks):
        batch.advance(**max_ids)
    batch.publish()
    return True


def seed_catalog(store: Store, products: DataFrame) -> bool:
    """Seed a new shop with categories and products. Return whether the catalog was empty.

    Both get sequential ids from 1, ordered by the source ``product_id``. If a product violates a
    constraint (e.g. negative stock), ConstraintError is raised and no rows are written.
    """
    if _has_rows(store, CATEGORIES, PRODUCTS):
        return False
    store.create_tables(
        CATEGORIES, SEEDED_PRODUCTS, RECEIPTS, DATED_SALE_ITEMS, LEDGER, DAILY_REVENUE
    )
    require_sound(products, PRODUCTS)

    batch = store.begin()
    category_names = products.groupBy("category").agg(
        F.min("product_id").alias("first_seen")
    )
    categories = batch.append(
        CATEGORIES.name, add_row_number(category_names, ["first_seen"], "category_id")
    )
    renumbered = add_row_number(
        products.withColumnRenamed("product_id", "delivered_id"),
        ["delivered_id"],
        "product_id",
    )
    batch.append(
        PRODUCTS.name,
        conform_to_schema(
            join_aggregate(renumbered, categories, ["category"]), SEEDED_PRODUCTS
        ),
    )
    batch.publish()
    return True


def _has_rows(store: Store, *specs: TableSpec) -> bool:
    return any(
        spec.name in store.table_names and not store.read(spec.name).isEmpty()
        for spec in specs
    )
