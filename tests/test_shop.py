"""Test the shop pipeline on a small synthetic dataset with hand-calculated expected results."""

import os
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tallyworks.plans.loads import ConstraintError
from tallyworks.plans.shop import catalog, publishing, sales
from tallyworks.plans.shop.job import run_shop_job
from tallyworks.plans.shop.opening import initialize_shop, seed_catalog
from tallyworks.plans.shop.requests import decide_requests
from tallyworks.plans.shop.tables import PRODUCTS, RECEIPTS, SALE_ITEMS, SALE_REQUESTS
from tallyworks.plans.shop.till import Till
from tallyworks.sources.scratch import ship_library
from tallyworks.sources.store import Batch, Store
from tallyworks.streaming.plumbing import read_inbox_stream
from tallyworks.streaming.shop import start_sales_stream
from tests.awkward import write_table
from tests.compare import collect_sorted_rows

DAY = date(2026, 2, 3)
EXPECTED_REVENUE = Decimal("1501.2")
CATALOG = [
    (20, "Самовар", Decimal(500), "Кухня", Decimal(3)),
    (70, "Шнур", Decimal("2.40"), "Дом", Decimal(25)),
    (90, "Самовар", Decimal(1), "Кухня", Decimal(100)),
]
RAW_REQUEST_INPUTS = [
    ("Самовар", "2"),
    ("Самовар", "2"),
    ("Самовар", "1"),
    ("Шнур", "1.5"),
    ("Шнур", "24"),
    ("", "abc"),
    ("", "1"),
    ("самовар", "1"),
    ("Шнур", "-1"),
]
REQUESTS = [
    (request_id, datetime(2026, 2, 3, 12), *raw_fields)
    for request_id, raw_fields in enumerate(RAW_REQUEST_INPUTS, start=1)
]
EXPECTED_OUTCOMES = [
    (1, "accepted", 1, 1),
    (2, "insufficient_stock", None, 1),
    (3, "accepted", 2, 0),
    (4, "accepted", 3, 23.5),
    (5, "insufficient_stock", None, 23.5),
    (6, "bad_quantity", None, None),
    (7, "no_product", None, None),
    (8, "unknown_product", None, None),
    (9, "accepted", 4, 24.5),
]


@pytest.fixture
def products(table):
    return table(CATALOG, PRODUCTS.schema)


@pytest.fixture
def requests(table):
    return table(REQUESTS, SALE_REQUESTS.schema)


@pytest.fixture
def history(table, products):
    receipts = [(1, date(2026, 1, 1)), (2, date(2026, 1, 2)), (3, None)]
    sale_items = [
        (10 * receipt_id, receipt_id, 20, Decimal(1), Decimal(450))
        for receipt_id in (1, 2, 3, 8)
    ]
    return sales.History(
        table(sale_items, SALE_ITEMS.schema), table(receipts, RECEIPTS.schema), products
    )


@pytest.fixture
def shop(store, products):
    initialize_shop(store, products)
    return store


def reopen_store(store):
    return Store(store.spark, store.root)


def read_ledger_outcomes(store):
    return collect_sorted_rows(
        reopen_store(store)
        .read("ledger")
        .select("request_id", "status", "receipt_id", "stock_after")
    )


def assert_tables_consistent(store):
    reopened = reopen_store(store)
    assert read_ledger_outcomes(reopened) == EXPECTED_OUTCOMES
    assert collect_sorted_rows(reopened.read("receipts")) == [
        (receipt_id, DAY) for receipt_id in (1, 2, 3, 4)
    ]
    assert collect_sorted_rows(
        reopened.read("sale_items").select("receipt_id", "quantity")
    ) == [(1, 2), (2, 1), (3, 1.5), (4, -1)]
    assert collect_sorted_rows(reopened.read("products").select("stock", "sold")) == [
        (0, 3),
        (24.5, 0.5),
        (100, 0),
    ]
    assert collect_sorted_rows(reopened.read("daily_takings")) == [
        (DAY, 4, EXPECTED_REVENUE)
    ]


def inject_stock_update_failure(monkeypatch, on_call):
    original_update, calls = Batch.update, []

    def update_or_fail(batch, name, *args):
        if name == "products":
            calls.append(name)
            if len(calls) == on_call:
                raise OSError("disk full")
        original_update(batch, name, *args)

    monkeypatch.setattr(Batch, "update", update_or_fail)


def test_post_keeps_tables_consistent_and_is_idempotent(shop, requests):
    Till(shop).post(requests)
    version = shop.version
    Till(shop).post(requests)
    assert shop.version == version
    assert_tables_consistent(shop)
    assert collect_sorted_rows(catalog.available_products(shop.read("products"))) == [
        (70, "Шнур"),
        (90, "Самовар"),
    ]


def test_post_result_is_independent_of_block_size(shop, requests):
    Till(shop, block_rows=1).post(requests)
    assert_tables_consistent(shop)


def test_stage_can_be_called_multiple_times_in_one_batch(shop, requests):
    batch = shop.begin()
    Till(shop).stage(batch, requests.filter("request_id < 3"))
    Till(shop).stage(batch, requests)
    batch.publish()
    assert_tables_consistent(shop)


def test_post_backlog_resumes_after_write_failure(shop, requests, monkeypatch):
    inject_stock_update_failure(monkeypatch, on_call=2)
    with pytest.raises(OSError):
        Till(shop).post_backlog(requests, n_batches=3)
    assert read_ledger_outcomes(shop) == EXPECTED_OUTCOMES[:3]
    assert reopen_store(shop).read("receipts").count() == 2
    Till(reopen_store(shop)).post_backlog(requests, n_batches=1)
    assert_tables_consistent(shop)


def test_sales_stream_handles_duplicates_failures_and_restarts(
    spark, shop, tmp_path, monkeypatch
):
    def run_stream():
        start_sales_stream(
            read_inbox_stream(spark, str(tmp_path / "inbox"), SALE_REQUESTS),
            Till(reopen_store(shop)),
        ).awaitTermination()

    write_table(tmp_path / "inbox/1.parquet", "sale_requests", REQUESTS[:2])
    run_stream()
    write_table(
        tmp_path / "inbox/2.parquet", "sale_requests", REQUESTS[::-1] + REQUESTS[3:5]
    )
    inject_stock_update_failure(monkeypatch, on_call=1)
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_stream()
    assert read_ledger_outcomes(shop) == EXPECTED_OUTCOMES[:2]
    run_stream()
    assert_tables_consistent(shop)


def test_late_request_is_processed_in_arrival_order(shop, requests):
    Till(shop).post(requests.filter("request_id = 2"), delivery=1)
    Till(shop).post(requests.filter("request_id <= 2"), delivery=2)
    assert read_ledger_outcomes(shop) == [
        (1, "insufficient_stock", None, 1),
        (2, "accepted", 1, 1),
    ]
    assert collect_sorted_rows(
        shop.read("ledger").select("request_id", "delivery", "is_late")
    ) == [(1, 2, True), (2, 1, False)]


@pytest.mark.parametrize("batching", ["take what has arrived", "poll", "backlog"])
def test_multi_file_input_produces_same_ledger_in_every_batching_mode(
    spark, shop, tmp_path, batching
):
    inbox = tmp_path / "inbox"
    for age_minutes, request in enumerate(REQUESTS):
        write_table(inbox / f"{age_minutes}.parquet", "sale_requests", [request])
        os.utime(inbox / f"{age_minutes}.parquet", (0, time.time() - 60 * age_minutes))
    if batching == "backlog":
        Till(shop).post_backlog(spark.read.parquet(str(inbox)), n_batches=2)
    else:
        trigger_interval = "1 second" if batching == "poll" else None
        query = start_sales_stream(
            read_inbox_stream(spark, str(inbox), SALE_REQUESTS),
            Till(shop),
            trigger_interval,
        )
        query.processAllAvailable()
        query.stop()
    assert read_ledger_outcomes(shop) == EXPECTED_OUTCOMES


def test_batch_cleans_up_scratch_tables_and_checkpoints(
    spark, shop, requests, configure, tmp_path
):
    ship_library(spark)
    folders = tmp_path / "shared", Path(
        urlparse(spark.sparkContext.getCheckpointDir()).path
    )
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(folders[0]),
        }
    )
    paths_before = {path for folder in folders for path in folder.glob("*")}
    Till(shop, block_rows=2).post_backlog(requests, n_batches=2)
    assert {path for folder in folders for path in folder.iterdir()} <= paths_before


def test_small_batches_do_not_scan_or_rewrite_unaffected_files(
    spark, table, tmp_path, monkeypatch
):
    def build_requests(day):
        return [
            (10 * day + i, datetime(2026, 3, day), f"item {day}", "1") for i in range(3)
        ]

    def get_table_files(name, condition="true"):
        return {
            path
            for (path,) in store.read(name)
            .filter(condition)
            .select("_metadata.file_name")
            .collect()
        }

    def get_scanned_files(name):
        return {
            Path(part.path).name
            for part in scanned_parts
            if part.path.startswith(f"{name}/")
        }

    store = Store(spark, str(tmp_path), max_file_rows=5)
    original_scan = Store._scan
    scanned_parts = []
    product_rows = [
        (key, f"item {key}", Decimal(2), "all", Decimal(9)) for key in range(100)
    ]
    initialize_shop(store, table(product_rows, PRODUCTS.schema))
    for day in range(1, 13):
        Till(store).post(table(build_requests(day), SALE_REQUESTS.schema))

    affected_files = {
        "ledger": get_table_files("ledger", "request_id = 11"),
        "products": get_table_files("products", "product_id = 13"),
    }
    unaffected_files = {
        name: get_table_files(name) - affected_files.get(name, set())
        for name in store.table_names
    }
    assert min(map(len, unaffected_files.values())) >= 4
    with monkeypatch.context() as patch:
        patch.setattr(
            Store,
            "_scan",
            lambda *args: scanned_parts.extend(args[-1]) or original_scan(*args),
        )
        Till(store).post(
            table([build_requests(1)[1], *build_requests(13)], SALE_REQUESTS.schema)
        )
        assert all(
            files.isdisjoint(get_scanned_files(name))
            for name, files in unaffected_files.items()
        )
        scanned_parts.clear()
        report_df = sales.day_report(
            sales.read_stored_day(store, "2026-03-05"), "2026-03-05"
        )
    assert all(
        files <= get_table_files(name) for name, files in unaffected_files.items()
    )
    assert (
        store.read("ledger").count(),
        store.read("products").filter("stock = 6").count(),
    ) == (39, 13)
    assert collect_sorted_rows(report_df) == [
        (False, "item 5", 3, 6),
        (True, None, 3, 6),
    ]
    assert get_scanned_files("sale_items") == get_table_files(
        "sale_items", "sale_date = '2026-03-05'"
    )


def test_require_positive_rejects_returns(requests, products):
    assert (
        decide_requests(requests, products, require_positive=True)
        .filter("request_id = 9")
        .first()
        .status
        == "bad_quantity"
    )


def test_job_assigns_ids_above_historical_max_and_is_idempotent(
    store, history, requests, tmp_path
):
    def run_job():
        return collect_sorted_rows(
            run_shop_job(
                Till(reopen_store(store)), history, requests, str(tmp_path / "exports")
            )
        )

    report = run_job()
    assert report == run_job()
    assert report[-2:] == [
        (DAY, "Самовар", 3, 1500, EXPECTED_REVENUE),
        (DAY, "Шнур", 0.5, Decimal("1.2"), EXPECTED_REVENUE),
    ]
    new_items_df = (
        reopen_store(store)
        .read("sale_items")
        .filter("sale_id > 80")
        .select("sale_id", "receipt_id")
    )
    assert collect_sorted_rows(new_items_df) == [(81, 9), (82, 10), (83, 11), (84, 12)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reading_daily_sales_with_day_revenue_does_not_shuffle(history, capsys):
    report_df = sales.compute_daily_sales_with_day_revenue(history)
    assert collect_sorted_rows(report_df) == [
        (date(2026, 1, day), "Самовар", 1, 450, 450) for day in (1, 2)
    ]
    report_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_price_change_does_not_alter_historical_revenue(history):
    repriced = history._replace(products=history.products.withColumn("price", lit(0)))
    assert collect_sorted_rows(sales.get_sales_for_day(repriced, "2026-01-01")) == [
        ("Самовар", 1, 450)
    ]


def test_catalog_is_seeded_once_and_supports_posting_sales(store, products, requests):
    with pytest.raises(ConstraintError):
        seed_catalog(store, products.withColumn("stock", col("stock") - 4))
    assert seed_catalog(store, products)
    assert not seed_catalog(store, products.withColumn("category", lit("Другое")))
    assert not initialize_shop(store, products)
    assert collect_sorted_rows(store.read("categories")) == [(1, "Кухня"), (2, "Дом")]
    Till(store).post(requests)
    assert collect_sorted_rows(
        store.read("products").select("product_id", "category_id")
    ) == [(1, 1), (2, 2), (3, 1)]
    assert_tables_consistent(store)


def test_seed_catalog_skips_initialized_shop(shop, products):
    assert not seed_catalog(shop, products)


def test_republish_day_leaves_other_partitions_unchanged(spark, history, tmp_path):
    def read_quantities():
        return collect_sorted_rows(
            publishing.read_published(spark, str(tmp_path)).select(
                "sale_date", "quantity"
            )
        )

    first_day = date(2026, 1, 1)
    second_day = date(2026, 1, 2)
    publishing.publish_sales(history, str(tmp_path))
    second_day_files = set(tmp_path.glob(f"sale_date={second_day}/*"))
    corrected = history._replace(
        sale_items=history.sale_items.withColumn("quantity", lit(5))
    )
    publishing.republish_day(corrected, str(tmp_path), first_day)
    assert read_quantities() == [(None, 1), (first_day, 5), (second_day, 1)]
    publishing.republish_day(
        history._replace(sale_items=history.sale_items.limit(0)),
        str(tmp_path),
        first_day,
    )
    assert read_quantities() == [(None, 1), (second_day, 1)]
    assert set(tmp_path.glob(f"sale_date={second_day}/*")) == second_day_files
