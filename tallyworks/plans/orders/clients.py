"""Client account statements and duplicate client detection (entity resolution)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when, zeroifnull

from tallyworks.operators.components import connected_components, link_by_shared_values
from tallyworks.operators.grouping import count_by
from tallyworks.operators.joins import join_aggregate
from tallyworks.operators.ordering import rank_values
from tallyworks.plans.orders.reports import is_completed, total_by_client
from tallyworks.sources.scratch import materialize


def build_statements(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each client's total, completed and open order value, and its rank by total. Ties share a rank."""
    metrics = {
        "n_orders": count("*"),
        "total": F.sum("amount"),
        "completed_total": F.sum(when(is_completed(), col("amount"))),
        "open_total": F.sum(when(~is_completed(), col("amount"))),
    }
    order_totals = orders.groupBy("client_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    accounts = materialize(
        clients.join(order_totals, "client_id", "left").select(
            "client_id",
            "organization",
            *(zeroifnull(name).alias(name) for name in metrics)
        )
    )
    ranks = rank_values(count_by(accounts, "total"), "total", "place")
    return join_aggregate(accounts, ranks.select("total", "place"), ["total"])


def find_duplicate_groups(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each client with the lowest client id, size and order total of its duplicate group.

    Clients are duplicates if they are transitively linked by a shared name or phone number. Empty names
    and placeholder phone numbers (those without a nonzero digit) are excluded from matching.
    """
    identifiers = clients.select(
        col("client_id").alias("id"),
        nullif(col("organization"), lit("")).alias("organization"),
        when(col("phone").rlike("[1-9]"), col("phone")).alias("phone"),
    ).unpivot("id", ["organization", "phone"], "kind", "value")
    components = connected_components(
        link_by_shared_values(identifiers.filter(col("value").isNotNull()))
    )

    members = materialize(
        clients.join(
            components.withColumnRenamed("id", "client_id"), "client_id", "left"
        )
        .join(total_by_client(orders), "client_id", "left")
        .select(
            "client_id", coalesce("group_id", "client_id").alias("group_id"), "total"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), zeroifnull(F.sum("total")).alias("group_total")
    )
    return join_aggregate(members.drop("total"), groups, ["group_id"])
