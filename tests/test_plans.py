"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.operators.grouping import count_by
from tallyworks.operators.hot_keys import BLOCK_ROWS
from tallyworks.operators.joins import join_aggregate
from tallyworks.plans.orders import queries as orders
from tallyworks.plans.shop import queries as shop
from tallyworks.plans.shop.requests import resolve
from tallyworks.plans.students import queries as students


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", [shop.daily_product_sales, shop.daily_revenue])
def test_date_filter_is_pushed_down(spark, sample_dir, plan, report):
    assert re.search(
        r"PushedFilters: .*sale_date.*2025-11-28", plan(report(spark, sample_dir))
    )


def test_daily_product_sales_pushes_down_receipt_id_range(spark, sample_dir, plan):
    plan_text = plan(shop.daily_product_sales(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(receipt_id.*LessThanOrEqual\(receipt_id",
        plan_text,
    )


def test_deduplication_prunes_unused_columns(spark, sample_dir, plan):
    plan_text = plan(orders.total_by_client(spark, sample_dir))
    assert "partial_min_by" in plan_text
    assert "completion_date" not in plan_text and "Sort" not in plan_text


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deciding_requests_shuffles_them_once(spark, sample_dir, plan):
    decisions_df = shop.decisions_dry_run(spark, sample_dir)
    decisions_df.collect()
    plan_text = plan(decisions_df, "simple").partition("Initial Plan")[0]
    exchanges = re.findall(r"- Exchange (\w+)\((\w+)", plan_text)
    assert exchanges == [("hashpartitioning", "product_name")] * len(
        ["requests", "their demand", "catalog"]
    )
    assert plan_text.count("sale_requests.parquet") == 1
    assert plan_text.count("MapInArrow") == 1


def test_resolve_avoids_sort_and_uses_broadcast_join_for_hot_keys(
    spark, configure, plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "8kb",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )
    n_requests = 2 * BLOCK_ROWS
    name_expr = "concat('item ', if(id % 4 = 0, id, 7)) AS product_name"
    requests_df = (
        spark.range(n_requests)
        .union(spark.range(100))
        .selectExpr("id AS request_id", name_expr)
    )
    products_df = spark.range(20_000).selectExpr(
        "id AS product_id",
        "concat('item ', id % 10000) AS product_name",
        "id AS price",
        "1 AS stock",
    )
    resolved_df = resolve(requests_df, products_df)
    actual = resolved_df.toArrow().sort_by("request_id").to_pydict()
    assert actual["request_id"] == list(range(n_requests))
    assert actual["product_id"] == [
        7 if key % 4 else key if key < 10_000 else None for key in range(n_requests)
    ]
    plan_text = plan(resolved_df, "simple").partition("Initial Plan")[0]
    assert "Sort" not in plan_text and re.search(
        r"BroadcastHashJoin .*LeftOuter", plan_text
    )


@pytest.mark.parametrize(
    "report",
    [students.grade_bands, students.student_standing, orders.client_statements],
)
def test_ranking_avoids_single_partition_shuffle(spark, sample_dir, plan, report):
    assert "SinglePartition" not in plan(report(spark, sample_dir))


def test_top_students_avoids_global_sort(spark, sample_dir, plan):
    assert "TakeOrderedAndProject" in plan(students.top_students(spark, sample_dir))


@pytest.mark.parametrize(
    "report", [students.scholarship_lists, shop.top_products_per_day]
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, plan, report):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(report(spark, sample_dir), "simple")
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_aggregate_uses_skew_join_for_hot_key(spark, configure, plan):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    skewed_key = when(col("id") % 10 == 0, col("id")).otherwise(7)
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_aggregate(df, count_by(df, "key"), ["key"]).agg(
        F.max("n"), F.sum("id")
    )
    assert joined_df.collect()[0][0] == 90_000
    assert "skew=true" in plan(joined_df, "simple")
