"""Reports over the loaded order tables, each of which has one row per id.

Orders are aggregated by client or employee before joining to the dimension tables, so high-volume
clients do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    percentile_approx,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import month_start
from tallyworks.functions.labels import all_matching_labels
from tallyworks.functions.numbers import mean, money_text, rounded_mean
from tallyworks.operators.grouping import count_by, rollup_subtotals
from tallyworks.operators.joins import join_aggregate
from tallyworks.plans.loads import LOAD_SEQ_COLUMN, get_first_valid_rows
from tallyworks.plans.orders.tables import ORDERS
from tallyworks.sources.tables import with_defaults

LARGE_ORDER_THRESHOLD = 10_000
DEVELOPER_TITLE = "Разработчик"
# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_500


def is_completed() -> Column:
    """Return a predicate for completed orders. Any flag other than 1, including null, counts as open."""
    return col("is_completed").eqNullSafe(1)


def _select_position_titles(positions: DataFrame) -> DataFrame:
    return positions.select("position_id", col("title").alias("position"))


def summary_metrics(employees: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with the employee count and the maximum, total, mean and minimum order amount."""
    total, n = F.sum("amount"), count("amount")
    amount_stats = orders.agg(
        F.max("amount").alias("max_amount"),
        total.alias("total"),
        mean(total, n).alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        money_text(rounded_mean(total, n)).alias("avg_text"),
    )
    return amount_stats.select(
        count_by(employees).scalar().alias("employee_count"), "*"
    )


def headcount_by_position(employees: DataFrame) -> DataFrame:
    """Count employees per position id. Positions with no employees are omitted."""
    return count_by(employees, "position_id")


def total_by_client(orders: DataFrame) -> DataFrame:
    """Sum order amounts per client, regardless of completion status."""
    return orders.groupBy("client_id").agg(F.sum("amount").alias("total"))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Count orders per value of the completion flag, including null."""
    return count_by(orders, "is_completed")


def employee_directory(employees: DataFrame, positions: DataFrame) -> DataFrame:
    """Return employees with their job titles, excluding those with no matching position."""
    employees_with_titles = join_aggregate(
        employees, _select_position_titles(positions), ["position_id"]
    )
    return employees_with_titles.select(
        "employee_id", "surname", "given_name", "position"
    )


def large_orders(
    orders: DataFrame, clients: DataFrame, threshold: int = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return orders with an amount strictly above ``threshold``, along with the client name."""
    orders_above_threshold = orders.filter(col("amount") > threshold)
    return join_aggregate(orders_above_threshold, clients, ["client_id"]).select(
        "order_id", "organization", "amount"
    )


def staff_with_orders(
    employees: DataFrame,
    positions: DataFrame,
    orders: DataFrame,
    position: str = DEVELOPER_TITLE,
) -> DataFrame:
    """Return the distinct surnames of employees in ``position`` who have at least one order."""
    employees_in_position = employee_directory(employees, positions).filter(
        col("position") == position
    )
    employees_with_orders = employees_in_position.join(
        orders.select("employee_id").distinct(), "employee_id", "left_semi"
    )
    return employees_with_orders.select("surname", "position").distinct()


def order_details(
    orders: DataFrame, clients: DataFrame, employees: DataFrame, positions: DataFrame
) -> DataFrame:
    """Enrich orders with the client's name and phone and the employee's surname and position."""
    contacts = clients.select(
        "client_id", "organization", col("phone").alias("client_phone")
    )
    employees_with_titles = employee_directory(employees, positions)
    return join_aggregate(
        join_aggregate(orders, contacts, ["client_id"]),
        employees_with_titles,
        ["employee_id"],
    ).select(
        "order_id",
        "amount",
        "completion_date",
        "is_completed",
        "organization",
        "client_phone",
        "surname",
        "position",
    )


def employee_workload(
    employees: DataFrame, positions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return order metrics and the earliest open due date per employee, including employees with no orders."""
    is_open = ~is_completed()
    employee_client_stats = orders.groupBy("employee_id", "client_id").agg(
        count("*").alias("n_orders"),
        count_if(is_open).alias("n_open"),
        F.sum("amount").alias("total"),
        F.min(when(is_open, col("completion_date"))).alias("first_due"),
    )
    employee_stats = employee_client_stats.groupBy("employee_id").agg(
        *(F.sum(name).alias(name) for name in ("n_orders", "n_open", "total")),
        count("*").alias("n_clients"),
        F.min("first_due").alias("first_due"),
    )
    employees_with_titles = join_aggregate(
        employees, _select_position_titles(positions), ["position_id"], "left"
    )
    metric_cols = [
        zeroifnull(name).alias(name)
        for name in ("n_orders", "n_clients", "n_open", "total")
    ]
    return employees_with_titles.join(employee_stats, "employee_id", "left").select(
        "employee_id", "surname", "position", *metric_cols, "first_due"
    )


def value_by_position(
    employees: DataFrame, positions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the order count, total and mean amount by the assigned employee's job title, with a grand total row."""
    employee_totals = orders.groupBy("employee_id").agg(
        count("*").alias("n"), F.sum("amount").alias("amount")
    )
    totals = rollup_subtotals(
        employee_totals.join(employee_directory(employees, positions), "employee_id"),
        ["position"],
        zeroifnull(F.sum("n")).alias("n_orders"),
        zeroifnull(F.sum("amount")).alias("total"),
    )
    return totals.select(
        (col("depth") == 0).alias("is_total"),
        "position",
        "n_orders",
        "total",
        mean(col("total"), col("n_orders")).alias("avg_amount"),
    )


def amount_percentiles(orders: DataFrame) -> DataFrame:
    """Return the exact order count and approximate p50, p90 and p99 amounts per completion month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        col("amount").cast("double"), list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return orders.groupBy(month_start(col("completion_date")).alias("month_start")).agg(
        count("*").alias("n"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def resend_conflicts(feed: DataFrame) -> DataFrame:
    """Return one row for each column in which a resent order differs from the loaded record."""
    non_key_cols = [name for name in ORDERS.columns if name not in ORDERS.key]
    loaded_orders = get_first_valid_rows(feed, ORDERS).select(
        "order_id",
        col(LOAD_SEQ_COLUMN).alias("loaded_seq"),
        *(col(name).alias(f"loaded_{name}") for name in non_key_cols),
    )
    changed_cols = all_matching_labels(
        {name: ~col(name).eqNullSafe(col(f"loaded_{name}")) for name in non_key_cols}
    )
    resent_orders = join_aggregate(
        with_defaults(feed, ORDERS), loaded_orders, ["order_id"]
    ).filter(col(LOAD_SEQ_COLUMN) > col("loaded_seq"))
    return resent_orders.select(
        LOAD_SEQ_COLUMN,
        explode(changed_cols).alias("column_name"),
        "order_id",
        "loaded_seq",
    )
