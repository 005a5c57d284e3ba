import codecs
import csv
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.orders.tables import ORDERS
from tallyworks.plans.shop.tables import RECEIPTS
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.scratch import (
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from tallyworks.sources.specs import Field, TableSpec
from tallyworks.sources.store import MAX_SMALL_PARTS, StaleStoreError, Store
from tallyworks.sources.tables import conform_to_schema
from tests.awkward import EDGE_CASE_STRINGS
from tests.compare import collect_sorted_rows

NOTES_SPEC = TableSpec(
    "notes", (Field("id", "bigint"), Field("text", "string")), key=("id",)
)
TAGS_SPEC = TableSpec("tags", NOTES_SPEC.fields, NOTES_SPEC.key)


@pytest.fixture
def notes(table):
    return lambda *rows: table(rows, NOTES_SPEC.schema)


def reopen_store(store):
    return Store(store.spark, store.root)


def test_conform_to_schema_defaults_missing_columns_and_preserves_explicit_nulls(table):
    missing_column_df = conform_to_schema(
        table([(1, "9.5")], "order_id int, amount string"), ORDERS
    )
    explicit_null_df = conform_to_schema(
        table([(1, None)], "order_id int, is_completed int"), ORDERS
    )
    assert collect_sorted_rows(missing_column_df) == [
        (1, None, None, Decimal("9.5"), None, 0)
    ]
    assert explicit_null_df.first().is_completed is None


def test_conform_to_schema_defaults_values_flagged_as_omitted(table):
    feed_df = table(
        [(1, None, True), (2, 1, False), (3, 1, True)],
        "order_id int, is_completed int, status_sent boolean",
    )
    assert collect_sorted_rows(
        conform_to_schema(feed_df, ORDERS).select("order_id", "is_completed")
    ) == [(1, None), (2, 0), (3, 1)]


def test_missing_receipt_date_defaults_to_current_utc_date(table, configure):
    configure(
        {
            "spark.sql.session.timeZone": (
                "+14:00" if datetime.now(timezone.utc).hour >= 11 else "-12:00"
            )
        }
    )
    start_date = datetime.now(timezone.utc).date()
    sale_date = (
        conform_to_schema(table([(1,)], "receipt_id bigint"), RECEIPTS)
        .first()
        .sale_date
    )
    assert start_date <= sale_date <= datetime.now(timezone.utc).date()


def test_batch_becomes_visible_atomically_on_publish(store, notes):
    store.create_tables(NOTES_SPEC, TAGS_SPEC)
    batch = store.begin()
    batch.append("notes", notes((1, "a")))
    batch.upsert("tags", notes((1, "b")))
    batch.advance(last_id=1)
    snapshot_before = reopen_store(store)
    batch.publish()
    snapshot_after = reopen_store(store)
    assert (
        collect_sorted_rows(snapshot_before.read("notes")),
        collect_sorted_rows(snapshot_before.read("tags")),
        snapshot_before.progress,
    ) == ([], [], {})
    assert (
        collect_sorted_rows(snapshot_after.read("notes")),
        collect_sorted_rows(snapshot_after.read("tags")),
    ) == ([(1, "a")], [(1, "b")])
    assert snapshot_after.progress == {"last_id": 1}


def test_create_tables_preserves_existing_rows_and_rejects_schema_mismatch(
    store, notes
):
    store.create_tables(NOTES_SPEC)
    batch = store.begin()
    batch.append("notes", notes((1, "a")))
    batch.publish()
    store.create_tables(NOTES_SPEC, TAGS_SPEC)
    assert collect_sorted_rows(store.read("notes")) == [(1, "a")]
    with pytest.raises(ValueError, match="another schema"):
        store.create_tables(NOTES_SPEC.with_fields(Field("extra", "int")))


def test_publish_rejects_stale_concurrent_writer(store, notes):
    store.create_tables(NOTES_SPEC)
    first_batch = store.begin()
    second_batch = reopen_store(store).begin()
    first_batch.append("notes", notes((1, "first")))
    second_batch.append("notes", notes((1, "second")))
    first_batch.publish()
    with pytest.raises(StaleStoreError):
        second_batch.publish()
    assert collect_sorted_rows(reopen_store(store).read("notes")) == [(1, "first")]


def test_repeated_upserts_keep_latest_values_without_accumulating_files(store, notes):
    store.create_tables(NOTES_SPEC)
    expected = {}
    for i in range(10):
        changes = {None: f"null {i}", i % 4: f"turn {i}"}
        batch = store.begin()
        batch.upsert("notes", notes(*changes.items()))
        batch.publish()
        expected |= changes
    assert set(collect_sorted_rows(reopen_store(store).read("notes"))) == set(
        expected.items()
    )
    assert store.read("notes").count() == len(expected)
    assert len({Path(file).parent for file in store.read("notes").inputFiles()}) == 1


def get_file_id_ranges(store):
    file_stats_df = (
        store.read("notes").groupBy("_metadata.file_path").agg(F.min("id"), F.max("id"))
    )
    return sorted(row[1:] for row in file_stats_df.collect())


def are_disjoint(ranges):
    return all(high < low for (_, high), (low, _) in zip(ranges, ranges[1:]))


@pytest.fixture
def compacted(spark, tmp_path, notes):
    """Return a store with ids 0 to 299, appended out of order and then compacted into several files."""
    store = Store(spark, str(tmp_path / "with space"), max_file_rows=100)
    store.create_tables(NOTES_SPEC)
    batch = store.begin()
    for start_id in range(3):
        batch.append("notes", notes(*((key, "old") for key in range(start_id, 300, 3))))
    batch.compact("notes")
    batch.publish()
    return store


def test_compaction_produces_files_with_disjoint_key_ranges(compacted):
    assert len(get_file_id_ranges(compacted)) == 6 and are_disjoint(
        get_file_id_ranges(compacted)
    )
    assert collect_sorted_rows(reopen_store(compacted).read("notes")) == [
        (key, "old") for key in range(300)
    ]


def test_upsert_rewrites_only_affected_key_ranges(compacted, notes):
    files_before = set(compacted.read("notes").inputFiles())
    batch = compacted.begin()
    changes = [(-(2**63), "new"), (0, "new"), (299, "new"), (2**63 - 1, "new")]
    batch.upsert("notes", notes(*changes))
    batch.publish()
    assert len(files_before - set(compacted.read("notes").inputFiles())) == 2
    assert are_disjoint(get_file_id_ranges(compacted))
    assert (
        collect_sorted_rows(
            compacted.read("notes", around=notes(*changes)).filter("text = 'new'")
        )
        == changes
    )
    assert compacted.read("notes").count() == 302


def test_small_files_are_compacted_without_rewriting_large_files(compacted, notes):
    large_files = set(compacted.read("notes").inputFiles())
    batch = compacted.begin()
    for key in range(300, 301 + MAX_SMALL_PARTS):
        batch.append("notes", notes((key, "new")))
    batch.publish()
    files = set(compacted.read("notes").inputFiles())
    assert large_files < files and len(files - large_files) == 2
    assert compacted.read("notes").count() == 301 + MAX_SMALL_PARTS


def test_large_multi_partition_write_is_not_compacted_by_next_append(
    spark, compacted, notes
):
    batch = compacted.begin()
    n_rows = 2 * MAX_SMALL_PARTS
    df = materialize(
        spark.range(n_rows).selectExpr(
            "id + 300 AS id", "'new' AS text", "int(id / 2) AS task"
        )
    )
    batch.append("notes", df.repartitionById(MAX_SMALL_PARTS, "task"), in_ranges=True)
    files_before = set(batch.read("notes").inputFiles())
    assert len(files_before) == 6 + MAX_SMALL_PARTS
    batch.append("notes", notes((1000, "new")))
    assert files_before < set(batch.read("notes").inputFiles())
    assert batch.read("notes").count() == 301 + n_rows


def test_latest_version_is_found_after_interrupted_publish(store):
    for version in range(1, 102):
        batch = store.begin()
        batch.advance(last_id=version)
        batch.publish()
    Path(store.root, "_manifests/00/00/02").mkdir()
    assert (reopen_store(store).version, reopen_store(store).progress) == (
        101,
        {"last_id": 101},
    )


def test_store_rejects_legacy_manifest_layout(spark, tmp_path):
    (tmp_path / "_manifests").mkdir()
    (tmp_path / "_manifests/0000000001.json").write_text("{}")
    with pytest.raises(ValueError, match="version 0.1"):
        Store(spark, str(tmp_path))


def test_scratch_tables_use_configured_checkpoint_dir(notes, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in file for file in materialize(notes((1, "a"))).inputFiles()
    )


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark, notes):
    persistent_df = materialize(notes((1, "a")))
    with short_lived_tables():
        (temp_df,) = run_concurrently(spark, [lambda: materialize(persistent_df)])
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert collect_sorted_rows(persistent_df) == [(1, "a")]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_csv_round_trips_text_with_spark_and_stdlib_readers(spark, table, tmp_path):
    rows = [
        (text, row_id, text)
        for row_id, text in enumerate(
            [None, "first", "x" * 100_000, *EDGE_CASE_STRINGS]
        )
    ]
    export_df = table(rows, "first string, id bigint, last string").repartition(3)
    write_csv(export_df, str(tmp_path))
    spark_rows = (
        read_csv(spark, str(tmp_path), export_df.schema).orderBy("id").collect()
    )
    assert spark_rows == [
        (text or None, row_id, text or None) for text, row_id, _ in rows
    ]

    stdlib_rows = []
    for part in tmp_path.glob("*.csv"):
        assert part.read_bytes().startswith(codecs.BOM_UTF8 + b"first,id,last\n")
        with part.open(encoding="utf-8-sig", newline="") as csv_file:
            stdlib_rows += list(csv.reader(csv_file))[1:]
    assert sorted(stdlib_rows) == sorted(
        [text or "", str(row_id), text or ""] for text, row_id, _ in rows
    )


def test_csv_round_trips_numbers_and_dates(spark, table, tmp_path):
    rows = [
        (None, None, None),
        (Decimal("-9999999999999999.99"), 1 / 3, date(2025, 1, 31)),
    ]
    export_df = table(rows, "amount decimal(18,2), mean double, day date")
    write_csv(export_df, str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), export_df.schema)) == rows


def test_single_column_csv_preserves_nulls_and_byte_order_mark(spark, table, tmp_path):
    write_csv(table([(None,), ("",), ("a",)], "text string").coalesce(1), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), "text string")) == [
        (None,),
        (None,),
        ("a",),
    ]
    assert (
        next(tmp_path.glob("*.csv"))
        .read_bytes()
        .startswith(codecs.BOM_UTF8 + b"text\n")
    )


def test_empty_export_overwrites_previous_export(notes, tmp_path):
    write_csv(notes((1, "old")), str(tmp_path))
    write_csv(notes(), str(tmp_path))
    assert [part.read_bytes() for part in tmp_path.glob("*.csv")] == [
        codecs.BOM_UTF8 + b"id,text\n"
    ]


def test_export_refuses_to_overwrite_unrelated_files(notes, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            write_csv(notes((1, "a")), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "keep"
