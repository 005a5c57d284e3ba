"""Streaming results match batch results despite out-of-order input and a retried micro-batch."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.quality.queries import INPUTS
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.plans.shop.opening import initialize_shop
from tallyworks.plans.shop.till import Till
from tallyworks.sources.store import Batch
from tallyworks.sources.tables import read_table
from tallyworks.streaming import orders, shop, sql, students
from tallyworks.streaming.plumbing import read_inbox_stream
from tallyworks.streaming.replay import replay_table
from tests.awkward import generate_edge_case_tables, write_table, write_tables
from tests.compare import assert_matches_sql

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("archive"), TABLES)


@pytest.fixture
def standing(spark, data_dir):
    return lambda table_name: read_table(spark, data_dir, INPUTS[table_name])


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream rows in three micro-batches. The second fails after publishing, before Spark commits its checkpoint."""
    original_publish = Batch.publish

    def publish_then_fail(batch):
        original_publish(batch)
        raise OSError("connection lost")

    def stream_rows(table_name, rows, start_query):
        def run_query():
            start_query(
                read_inbox_stream(spark, str(tmp_path / "inbox"), INPUTS[table_name])
            ).awaitTermination()

        batch_size = len(rows) // 3 + 1
        for i in range(3):
            write_table(
                tmp_path / f"inbox/{i}.parquet",
                table_name,
                rows[i * batch_size : (i + 1) * batch_size],
            )
            if i == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="connection lost"
                ):
                    patch.setattr(Batch, "publish", publish_then_fail)
                    run_query()
            run_query()

    return stream_rows


def get_shuffled_rows(table_name):
    return random.Random(0).sample(TABLES[table_name], len(TABLES[table_name]))


def test_order_ingest(deliver, store, data_dir):
    deliver(
        "client_orders",
        sorted(TABLES["client_orders"]),
        lambda df: orders.start_order_ingest(df, store),
    )
    assert_matches_sql(
        cast_decimals_to_double(store.read("client_totals")),
        sql.STREAM_ORDER_INGEST,
        data_dir,
    )
    orders_df = store.read("client_orders")
    assert orders_df.count() == orders_df.select("order_id").distinct().count()


def test_request_quality(deliver, store, data_dir, standing):
    products = standing("products")
    deliver(
        "sale_requests",
        get_shuffled_rows("sale_requests"),
        lambda df: shop.start_request_quality_stream(df, products, store),
    )
    assert_matches_sql(
        store.read("request_quality"), sql.STREAM_REQUEST_QUALITY, data_dir
    )


def test_daily_sales(deliver, store, data_dir, standing):
    receipts = standing("receipts")
    products = standing("products")
    deliver(
        "sale_items",
        get_shuffled_rows("sale_items"),
        lambda df: shop.start_daily_sales_stream(df, receipts, products, store),
    )
    assert_matches_sql(
        cast_decimals_to_double(store.read("daily_sales")),
        sql.STREAM_DAILY_PRODUCT_SALES,
        data_dir,
    )


def test_program_scores(deliver, store, data_dir, standing):
    deliver(
        "students",
        get_shuffled_rows("students"),
        lambda df: students.start_program_scores_stream(df, store),
    )
    scores = students.get_current_program_scores(store, standing("study_programs"))
    assert_matches_sql(scores, sql.STREAM_PROGRAM_SCORES, data_dir)


def test_replay_emits_all_rows_and_defers_duplicates_to_last_batch(
    spark, data_dir, tmp_path
):
    batches = []

    def start_query(requests):
        writer = requests.writeStream.option(
            "checkpointLocation", str(tmp_path)
        ).trigger(availableNow=True)
        return writer.foreachBatch(
            lambda df, _: batches.append([row.request_id for row in df.collect()])
        ).start()

    replay_table(spark, data_dir, INPUTS["sale_requests"], start_query)
    first, second, last = batches
    assert sorted(first + second + last) == sorted(
        row[0] for row in TABLES["sale_requests"]
    )
    assert len({*first, *second}) == len(first + second) and max(first) < min(second)
    assert set(first) & set(last) and set(second) & set(last)


def test_sales_stream_reads_micro_batch_once(
    spark, store, data_dir, standing, tmp_path
):
    initialize_shop(store, standing("products"))
    write_table(tmp_path / "inbox/1.parquet", "sale_requests", TABLES["sale_requests"])
    query = shop.start_sales_stream(
        read_inbox_stream(spark, str(tmp_path / "inbox"), INPUTS["sale_requests"]),
        Till(store),
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        TABLES["sale_requests"]
    )
    assert_matches_sql(
        cast_decimals_to_double(store.read("daily_takings")),
        sql.STREAM_DAILY_REVENUE,
        data_dir,
    )


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, store, tmp_path):
    batch = store.begin()
    batch.advance(last_micro_batch_of_program_tallies=4)
    batch.publish()
    with pytest.raises(FileNotFoundError):
        students.start_program_scores_stream(
            read_inbox_stream(spark, str(tmp_path), INPUTS["students"]), store
        )
