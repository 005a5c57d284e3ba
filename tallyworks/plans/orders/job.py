"""The orders job: load the four feeds, produce the standard reports and export every table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyworks.plans.loads import Feeds, LoadResult, insert_or_ignore
from tallyworks.plans.orders import reports
from tallyworks.plans.orders.tables import TABLES_IN_LOAD_ORDER
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.store import Store


@dataclass(frozen=True)
class OrdersJobResult:
    """The load result, and DataFrames that read the CSV exports, keyed by table or report name."""

    load: LoadResult
    exports: dict[str, DataFrame]


def read_stored_tables(store: Store) -> dict[str, DataFrame]:
    """Return the four stored tables keyed by name, parent tables first."""
    return {spec.name: store.read(spec.name) for spec in TABLES_IN_LOAD_ORDER}


def build_standard_reports(
    positions: DataFrame, employees: DataFrame, clients: DataFrame, orders: DataFrame
) -> dict[str, DataFrame]:
    """Build the reports produced on every run, keyed by name."""
    return {
        "order_headline_figures": reports.summary_metrics(employees, orders),
        "headcount_by_position": reports.headcount_by_position(employees),
        "total_by_client": reports.total_by_client(orders),
        "orders_by_status": reports.orders_by_status(orders),
        "employee_directory": reports.employee_directory(employees, positions),
        "large_orders": reports.large_orders(orders, clients),
        "staff_with_orders": reports.staff_with_orders(employees, positions, orders),
    }


def run_orders_job(store: Store, feeds: Feeds, export_dir: str) -> OrdersJobResult:
    """Load ``feeds`` into ``store``, then export its tables and their reports to ``export_dir``.

    The job is idempotent and safe to rerun after an interruption. If the load is rejected, the exports
    reflect the store's previous state.
    """
    load_result = insert_or_ignore(store, feeds)
    tables = read_stored_tables(store)
    return OrdersJobResult(
        load_result,
        export_tables(
            store.spark, tables | build_standard_reports(*tables.values()), export_dir
        ),
    )
