import csv
import shutil

import pytest

from tallyworks.cli import main
from tallyworks.plans.orders.sql import LARGE_ORDERS, ORDER_TOTAL
from tallyworks.plans.shop.sql import DECREMENT_STOCK, ISSUE_RECEIPTS
from tests.compare import run_sql

pytestmark = pytest.mark.usefixtures("spark")


def run(command, **options):
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def read_exported_rows(folder):
    rows = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def list_file_names(folder):
    return {path.name for path in folder.iterdir()}


def test_orders_job_is_idempotent(sample_dir, tmp_path):
    for _ in range(2):
        assert (
            run(
                "orders",
                input=sample_dir,
                store=tmp_path / "store",
                output=tmp_path / "out",
            )
            == 0
        )
    assert len(list_file_names(tmp_path / "out")) == 11
    assert (
        len(read_exported_rows(tmp_path / "out/large_orders"))
        == run_sql(LARGE_ORDERS, sample_dir).num_rows
    )


def test_feeds_with_orphan_rows_are_rejected_but_can_be_quarantined(
    awkward_dir, tmp_path, capsys
):
    store = tmp_path / "store"
    output_dir = tmp_path / "out"
    assert run("orders", input=awkward_dir, store=store, output=output_dir) == 1
    assert "Nothing was loaded" in capsys.readouterr().err
    assert run("quarantine-orders", input=awkward_dir, store=store) == 0
    assert (
        run(
            "sql",
            store=store,
            query="SELECT reason FROM client_orders_quarantine",
            output=output_dir / "why",
        )
        == 0
    )
    assert {row["reason"] for row in read_exported_rows(output_dir / "why")} == {
        "missing_value",
        "orphan",
        "repeated_key",
    }


def test_incremental_ingestion_does_not_double_count_redelivered_orders(
    sample_dir, tmp_path
):
    store = tmp_path / "store"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("first", "resent"):
        shutil.copy(f"{sample_dir}/client_orders.parquet", inbox / f"{name}.parquet")
        assert run("ingest-orders", inbox=inbox, store=store) == 0
    assert (
        run(
            "sql",
            store=store,
            query="SELECT sum(total) AS total FROM client_totals",
            output=tmp_path / "sum",
        )
        == 0
    )
    assert (
        float(read_exported_rows(tmp_path / "sum")[0]["total"])
        == run_sql(ORDER_TOTAL, sample_dir)["total"][0].as_py()
    )


def test_student_jobs_export_all_reports(sample_dir, tmp_path):
    assert run("student-reports", input=sample_dir, output=tmp_path) == 0
    assert run("student-analysis", input=sample_dir, output=tmp_path) == 0
    assert len(list_file_names(tmp_path)) == 4 + 8 + 3
    assert read_exported_rows(tmp_path / "total") == [
        {"n": str(len(read_exported_rows(tmp_path / "table_students")))}
    ]
    scores = [
        int(row["score"])
        for row in read_exported_rows(tmp_path / "bands")
        if row["score"]
    ]
    assert scores == sorted(scores, reverse=True)


def test_audit_exports_all_four_checks(sample_dir, tmp_path):
    assert run("audit", input=sample_dir, output=tmp_path) == 0
    assert list_file_names(tmp_path) == {
        "check_not_null",
        "check_unique",
        "check_foreign_keys",
        "check_conditions",
    }


def test_runs_report_by_name(sample_dir, tmp_path):
    assert run("report", name="top_students", input=sample_dir, output=tmp_path) == 0
    assert [row["place"] for row in read_exported_rows(tmp_path)] == [
        "1",
        "2",
        "3",
        "4",
        "5",
    ]


def test_shop_job_exports_stock_and_sales_reports(sample_dir, tmp_path):
    assert (
        run(
            "shop",
            input=sample_dir,
            store=tmp_path / "store",
            output=tmp_path / "out",
            batches=2,
        )
        == 0
    )
    assert list_file_names(tmp_path / "out") == {
        "stock_list",
        "available_products",
        "daily_sales",
    }


def test_seeded_shop_ingests_sales_and_reports_daily_revenue_and_stock(
    sample_dir, tmp_path
):
    store = tmp_path / "store"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{sample_dir}/sale_requests.parquet", inbox)
    daily_revenue_sql = f"SELECT sale_date, sum(total) AS total FROM ({ISSUE_RECEIPTS}) GROUP BY 1 ORDER BY 1"
    first_day = run_sql(daily_revenue_sql, sample_dir).to_pylist()[0]

    assert run("seed-shop", input=sample_dir, store=store) == 0
    assert run("till", inbox=inbox, store=store) == 0
    assert run("compact", store=store) == 0
    assert (
        run(
            "day-report",
            store=store,
            day=first_day["sale_date"],
            output=tmp_path / "day",
        )
        == 0
    )
    (total_row,) = (
        row for row in read_exported_rows(tmp_path / "day") if row["is_total"] == "true"
    )
    assert float(total_row["revenue"]) == pytest.approx(first_day["total"])

    stored_files = set(store.rglob("*"))
    assert run("publish-lists", store=store, output=tmp_path / "lists") == 0
    expected_stocks = sorted(run_sql(DECREMENT_STOCK, sample_dir)["stock"].to_pylist())
    assert (
        sorted(
            float(row["stock"])
            for row in read_exported_rows(tmp_path / "lists/stock_list")
        )
        == expected_stocks
    )
    assert len(read_exported_rows(tmp_path / "lists/available_products")) == sum(
        stock > 0 for stock in expected_stocks
    )
    assert set(store.rglob("*")) == stored_files
