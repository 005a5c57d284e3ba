"""Test the orders job and reports on a small synthetic dataset with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyworks.plans.orders import job, queries
from tallyworks.plans.orders.feeds import read_feeds
from tallyworks.sources.store import Store
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows

DAY = date(2025, 4, 1)
FEEDS = {
    "job_positions": [(1, 1, "Разработчик"), (2, 2, "Курьер"), (3, 2, "Директор")],
    "employees": [
        (1, 1, "Лунёв", "Ян", "007", 1),
        (2, 2, "Лунёв", "Лев", None, 1),
        (3, 3, "Тихая", "Ия", "", 1),
        (4, 4, "Скорый", "Ким", None, 2),
    ],
    "client_orgs": [
        (1, 1, 'Артель "Ель", филиал', "011"),
        (2, 2, "Ельник", "011"),
        (3, 3, "Ельник", "000-000"),
        (4, 4, "Бор", "000-000"),
    ],
    "client_orders": [
        (1, 1, 1, 1, None, DAY, 1, True, DAY),
        (2, 1, 1, 1, Decimal("10000.01"), DAY, 1, True, DAY),
        (3, 2, 3, 2, Decimal("10000.00"), DAY, 1, False, DAY),
        (4, 2, 3, 2, Decimal("99999.00"), DAY, 0, True, DAY),
        (5, 3, 1, 4, Decimal("-500.00"), None, None, True, DAY),
        (6, 4, 3, 4, Decimal("500.01"), None, 1, True, DAY),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("firm"), FEEDS)


def test_rerun_completes_job_after_export_failure(
    spark, data_dir, store, tmp_path, monkeypatch
):
    def fail_export(*_):
        raise OSError("disk full")

    def run_job():
        return job.run_orders_job(
            Store(spark, store.root),
            read_feeds(spark, data_dir),
            str(tmp_path / "exports"),
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job, "export_tables", fail_export)
        run_job()
    rerun = run_job()

    assert rerun.load.committed and rerun.load.inserted("client_orders") == 0
    expected = {
        "job_positions": [(1, "Разработчик"), (2, "Курьер")],
        "order_headline_figures": [
            (4, Decimal("10000.01"), Decimal("20000.02"), 5000.005, -500, "5000.01")
        ],
        "headcount_by_position": [(1, 3), (2, 1)],
        "total_by_client": [(1, Decimal("9500.01")), (3, Decimal("10500.01"))],
        "orders_by_status": [(None, 1), (0, 1), (1, 2)],
        "large_orders": [(1, 'Артель "Ель", филиал', Decimal("10000.01"))],
        "staff_with_orders": [("Лунёв", "Разработчик")],
    }
    assert {
        name: collect_sorted_rows(rerun.exports[name]) for name in expected
    } == expected
    assert collect_sorted_rows(rerun.exports["employees"].select("phone")) == [
        (None,),
        (None,),
        (None,),
        ("007",),
    ]


def test_resend_conflicts_include_only_changed_fields(spark, data_dir):
    assert collect_sorted_rows(queries.order_resend_conflicts(spark, data_dir)) == [
        (4, "amount", 2, 3)
    ]


def test_duplicate_clients_are_linked_transitively_ignoring_placeholders(
    spark, data_dir
):
    duplicate_group = [(client_id, 1, 3, 20000.02) for client_id in (1, 2, 3)]
    assert collect_sorted_rows(queries.client_duplicate_groups(spark, data_dir)) == [
        *duplicate_group,
        (4, 4, 1, 0.0),
    ]


def test_reports_accept_custom_filter_parameters(spark, data_dir):
    assert collect_sorted_rows(
        queries.large_orders(spark, data_dir, threshold=500).select("order_id")
    ) == [(1,), (2,), (4,)]
    assert collect_sorted_rows(
        queries.staff_with_orders(spark, data_dir, position="Курьер")
    ) == [("Скорый", "Курьер")]
