import pytest

from tallyworks.plans.loads import (
    ConstraintError,
    add_to_totals,
    validate_and_append,
    insert_or_ignore,
    load_with_quarantine,
)
from tallyworks.sources.specs import Check, Field, ForeignKey, TableSpec
from tests.compare import collect_sorted_rows

SHELVES_SPEC = TableSpec(
    "shelves", (Field("shelf_id", "bigint", required=True),), key=("shelf_id",)
)
BOXES_SPEC = TableSpec(
    "boxes",
    (
        Field("box_id", "bigint", required=True),
        Field("label", "string", required=True),
        Field("shelf_id", "bigint"),
        Field("weight", "int"),
    ),
    key=("box_id",),
    foreign_keys=(ForeignKey("shelf_id", "shelves"),),
    checks=(Check("has_weight", "weight", "weight > 0"),),
)


@pytest.fixture
def feeds(table):
    def build_feed(rows, spec):
        return table(
            [(load_seq, *row) for load_seq, row in enumerate(rows)],
            f"load_seq bigint, {spec.schema}",
        )

    return lambda shelves, boxes: {
        SHELVES_SPEC: build_feed(shelves, SHELVES_SPEC),
        BOXES_SPEC: build_feed(boxes, BOXES_SPEC),
    }


@pytest.fixture
def stocked(store, feeds):
    insert_or_ignore(store, feeds([(1,)], [(1, "stored", 1, 5)]))
    return store


def test_validate_and_append_allows_nulls_in_checks_and_foreign_keys(stocked, table):
    assert (
        validate_and_append(
            stocked, BOXES_SPEC, table([(2, "")], "box_id int, label string")
        )
        == 1
    )
    assert collect_sorted_rows(stocked.read("boxes")) == [
        (1, "stored", 1, 5),
        (2, "", None, None),
    ]


def test_validate_and_append_counts_each_invalid_row_once_and_writes_nothing(
    stocked, table
):
    valid_rows = [(2, "a", 1, 1)]
    existing_key_rows = [(1, "a", 1, 1)]
    duplicate_rows = [(3, "a", 1, 1), (3, None, 9, 0)]
    invalid_rows = [(4, None, 1, 1), (5, "a", 9, 1), (6, "a", 1, 0), (None, "a", 1, 1)]
    with pytest.raises(ConstraintError) as exc_info:
        validate_and_append(
            stocked,
            BOXES_SPEC,
            table(
                valid_rows + existing_key_rows + duplicate_rows + invalid_rows,
                BOXES_SPEC.schema,
            ),
        )
    assert (exc_info.value.offered, exc_info.value.bad_rows) == (8, 7)
    assert stocked.read("boxes").count() == 1


def test_insert_or_ignore_prefers_existing_row_then_first_valid_row(stocked, feeds):
    boxes = [
        (1, "resent", 9, 5),
        (2, None, 1, 1),
        (2, "weightless", 1, 0),
        (2, "first", 2, 1),
        (2, "second", 9, 1),
    ]
    result = insert_or_ignore(
        stocked, feeds([(2,)], boxes + [(3, "old shelf", 1, None)])
    )
    assert (result.committed, result.inserted("boxes")) == (True, 2)
    assert collect_sorted_rows(stocked.read("boxes")) == [
        (1, "stored", 1, 5),
        (2, "first", 2, 1),
        (3, "old shelf", 1, None),
    ]


def test_reloading_same_rows_does_not_publish_new_version(stocked, feeds):
    version = stocked.version
    assert (
        insert_or_ignore(stocked, feeds([(1,)], [(1, "stored", 1, 5)])).inserted(
            "boxes"
        )
        == 0
    )
    assert stocked.version == version


def test_foreign_key_violation_leaves_all_tables_unchanged(stocked, feeds):
    result = insert_or_ignore(
        stocked, feeds([(2,)], [(2, "sound", 2, 1), (3, "orphan", 9, 1)])
    )
    assert (result.committed, result.orphans) == (False, {"shelves": 0, "boxes": 1})
    assert (stocked.read("shelves").count(), stocked.read("boxes").count()) == (1, 1)


def test_quarantine_stores_each_rejected_row_once_with_all_columns_and_first_reason(
    stocked, feeds
):
    boxes = [
        (1, "resent", 1, 1),
        (2, None, 9, 0),
        (2, "a", 9, 0),
        (2, "b", 9, 1),
        (2, "c", 2, 1),
        (2, "d", 1, 1),
    ]
    for _ in range(2):
        load_with_quarantine(stocked, feeds([(2,)], boxes))
    assert collect_sorted_rows(stocked.read("boxes")) == [
        (1, "stored", 1, 5),
        (2, "c", 2, 1),
    ]
    reasons = {
        0: "repeated_key",
        1: "missing_value",
        2: "failed_check",
        3: "orphan",
        5: "repeated_key",
    }
    assert collect_sorted_rows(stocked.read("boxes_quarantine")) == [
        (load_seq, *boxes[load_seq], reason) for load_seq, reason in reasons.items()
    ]


def test_totals_accumulate_across_batches_including_null_keys(store, table):
    totals_spec = TableSpec(
        "totals", (Field("name", "string"), Field("n", "bigint")), key=("name",)
    )
    store.create_tables(totals_spec)
    for increments in (
        [("a", 1), ("b", 2), (None, 3)],
        [("a", 10), (None, 30), ("c", 5)],
    ):
        batch = store.begin()
        add_to_totals(batch, totals_spec, table(increments, totals_spec.schema))
        batch.publish()
    assert collect_sorted_rows(store.read("totals")) == [
        (None, 33),
        ("a", 11),
        ("b", 2),
        ("c", 5),
    ]
