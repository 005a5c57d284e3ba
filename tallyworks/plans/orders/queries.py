"""Entry points for the order jobs and reports. Each reads from a directory containing the four raw feeds.

Jobs write their tables and exports to temporary directories; call the jobs directly to use persistent paths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.operators.grouping import count_by, union_by_name
from tallyworks.plans import loads
from tallyworks.plans.orders import clients, models, reports
from tallyworks.plans.orders.feeds import read_feed, read_feeds, read_clean_feed
from tallyworks.plans.orders.job import run_orders_job
from tallyworks.plans.orders.tables import CLIENTS, EMPLOYEES, ORDERS, POSITIONS
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import create_scratch_folder
from tallyworks.sources.specs import Field, TableSpec
from tallyworks.sources.store import Store

SECOND_DELIVERY_FROM = "2025-07-01"


def _read_clean_feeds(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_clean_feed(spark, data_dir, spec) for spec in specs]


def orders_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job and build the order details report from its CSV exports."""
    job_result = run_orders_job(
        Store.temporary(spark),
        read_feeds(spark, data_dir),
        create_scratch_folder(spark, "exports"),
    )
    exported_dfs = [
        job_result.exports[spec.name]
        for spec in (ORDERS, CLIENTS, EMPLOYEES, POSITIONS)
    ]
    return cast_decimals_to_double(reports.order_details(*exported_dfs))


def orders_idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds twice and return the commit status and input, orphan, inserted and stored counts per run and table."""
    store_dir = create_scratch_folder(spark, "store")
    feeds = read_feeds(spark, data_dir)
    input_counts = dict(
        zip(feeds, run_concurrently(spark, [feed.count for feed in feeds.values()]))
    )
    metrics_dfs = []
    for run_no in (1, 2):
        store = Store(spark, store_dir)
        load_result = loads.insert_or_ignore(store, feeds)
        metrics_dfs += [
            count_by(store.read(spec.name)).select(
                lit(run_no).alias("run_no"),
                lit(spec.name).alias("table_name"),
                lit(input_counts[spec]).cast("bigint").alias("offered"),
                lit(load_result.orphans[spec.name]).cast("bigint").alias("orphans"),
                lit(load_result.committed).alias("committed"),
                lit(load_result.inserted(spec.name)).cast("bigint").alias("inserted"),
                col("n").alias("stored"),
            )
            for spec in feeds
        ]
    return union_by_name(metrics_dfs)


def orders_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff_date: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Merge orders received before ``cutoff_date``, then the rest, tagging each with the batch that inserted it."""
    store = Store.temporary(spark)
    spec = ORDERS.with_fields(Field("delivery", "int"))
    feed = read_feed(spark, data_dir, ORDERS)
    is_before_cutoff = col("received_on") < cutoff_date
    for batch_no, batch_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff), start=1
    ):
        batch_df = feed.filter(batch_filter).withColumn("delivery", lit(batch_no))
        loads.insert_or_ignore(store, {spec: batch_df}, check_foreign_keys=False)
    return cast_decimals_to_double(store.read(spec.name))


def orders_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, quarantining invalid rows, and return each quarantined row with its rejection reason."""
    store = Store.temporary(spark)
    feeds = read_feeds(spark, data_dir)
    loads.load_with_quarantine(store, feeds)
    return union_by_name(
        store.read(loads.quarantine_table_name(spec)).select(
            lit(spec.name).alias("table_name"),
            loads.LOAD_SEQ_COLUMN,
            col(*spec.key).alias("row_key"),
            "reason",
        )
        for spec in feeds
    )


def order_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column changes that the load ignores when an order is resent with different values."""
    return reports.resend_conflicts(read_feed(spark, data_dir, ORDERS))


def order_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee count and the maximum, total, mean and minimum order amount."""
    return cast_decimals_to_double(
        reports.summary_metrics(*_read_clean_feeds(spark, data_dir, EMPLOYEES, ORDERS))
    )


def headcount_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per position id."""
    return reports.headcount_by_position(read_clean_feed(spark, data_dir, EMPLOYEES))


def total_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order amounts per client id."""
    return cast_decimals_to_double(
        reports.total_by_client(read_clean_feed(spark, data_dir, ORDERS))
    )


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per value of the completion flag."""
    return reports.orders_by_status(read_clean_feed(spark, data_dir, ORDERS))


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with their job titles."""
    return reports.employee_directory(
        *_read_clean_feeds(spark, data_dir, EMPLOYEES, POSITIONS)
    )


def large_orders(
    spark: SparkSession, data_dir: str, threshold: int = reports.LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return orders with an amount above ``threshold``, along with the client name."""
    return cast_decimals_to_double(
        reports.large_orders(
            *_read_clean_feeds(spark, data_dir, ORDERS, CLIENTS), threshold
        )
    )


def staff_with_orders(
    spark: SparkSession, data_dir: str, position: str = reports.DEVELOPER_TITLE
) -> DataFrame:
    """Return the distinct surnames of employees in ``position`` who have at least one order."""
    return reports.staff_with_orders(
        *_read_clean_feeds(spark, data_dir, EMPLOYEES, POSITIONS, ORDERS), position
    )


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's order, client and open order counts, order total and earliest open due date."""
    return cast_decimals_to_double(
        reports.employee_workload(
            *_read_clean_feeds(spark, data_dir, EMPLOYEES, POSITIONS, ORDERS)
        )
    )


def order_value_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order amounts by the assigned employee's job title, with a grand total row."""
    return cast_decimals_to_double(
        reports.value_by_position(
            *_read_clean_feeds(spark, data_dir, EMPLOYEES, POSITIONS, ORDERS)
        )
    )


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the order amount per completion month."""
    return reports.amount_percentiles(read_clean_feed(spark, data_dir, ORDERS))


def client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total, completed and open order amounts, ranked by total."""
    return cast_decimals_to_double(
        clients.build_statements(*_read_clean_feeds(spark, data_dir, CLIENTS, ORDERS))
    )


def client_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client ids that refer to the same organization and sum each group's order amounts."""
    return cast_decimals_to_double(
        clients.find_duplicate_groups(
            *_read_clean_feeds(spark, data_dir, CLIENTS, ORDERS)
        )
    )


def predict_order_completion(
    spark: SparkSession, data_dir: str, training_cutoff: str = models.TRAINING_ENDS
) -> DataFrame:
    """Predict each order's completion probability using a model trained on earlier orders."""
    return models.predict_completion_probabilities(
        read_clean_feed(spark, data_dir, ORDERS), training_cutoff
    )


def client_segments(
    spark: SparkSession, data_dir: str, n_segments: int = models.N_SEGMENTS
) -> DataFrame:
    """Cluster clients by order frequency and value."""
    return models.client_segments(read_clean_feed(spark, data_dir, ORDERS), n_segments)
