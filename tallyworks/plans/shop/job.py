"""Shop jobs: initialize the store, post purchase requests and refresh the inventory reports."""

from pyspark.sql import DataFrame

from tallyworks.plans.shop import catalog, sales
from tallyworks.plans.shop.opening import initialize_shop, seed_catalog
from tallyworks.plans.shop.tables import PRODUCTS
from tallyworks.plans.shop.till import Till
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.store import Store


def run_shop_job(
    till: Till,
    initial_history: sales.History,
    requests: DataFrame,
    export_dir: str,
    n_batches: int = 1,
) -> DataFrame:
    """Post ``requests`` and return sales per day and product name, covering both existing and new sales.

    The job is idempotent: ``initial_history`` is loaded only into an empty shop, and already posted requests
    are skipped. The stock list, available products and sales report are exported to ``export_dir`` as CSV.
    With ``n_batches`` above 1, an interruption loses only the batch in progress.
    """
    initialize_shop(
        till.store,
        initial_history.products,
        initial_history.receipts,
        initial_history.sale_items,
    )
    if n_batches > 1:
        till.post_backlog(requests, n_batches)
    else:
        till.post(requests)

    history = sales.read_stored_history(till.store)
    report = sales.compute_daily_sales_with_day_revenue(history)
    export_tables(
        till.store.spark,
        {**_build_inventory_reports(history.products), "daily_sales": report},
        export_dir,
    )
    return report


def run_inventory_job(
    till: Till, products: DataFrame, requests: DataFrame, export_dir: str
) -> dict[str, DataFrame]:
    """Seed a new shop and post ``requests``, exporting the inventory reports after each step.

    Returns DataFrames that read the exports. The job is idempotent. If the catalog violates a constraint,
    ConstraintError is raised and nothing is stored.
    """
    seed_catalog(till.store, products)
    publish_lists(till.store, export_dir)
    till.post(requests)
    return publish_lists(till.store, export_dir)


def publish_lists(store: Store, export_dir: str) -> dict[str, DataFrame]:
    """Export the stock list and available products from a single snapshot, overwriting previous exports.

    Returns DataFrames that read both exports. The store is not modified, so this can run while requests are posted.
    """
    return export_tables(
        store.spark, _build_inventory_reports(store.read(PRODUCTS.name)), export_dir
    )


def _build_inventory_reports(products: DataFrame) -> dict[str, DataFrame]:
    return {
        "stock_list": catalog.stock_list(products),
        "available_products": catalog.available_products(products),
    }
