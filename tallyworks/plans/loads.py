"""Three strategies for loading rows into a store, which differ in how they handle invalid rows.

* ``validate_and_append`` rejects the entire batch.
* ``insert_or_ignore`` skips incomplete and duplicate rows, but commits nothing if any row is an orphan.
* ``load_with_quarantine`` loads the valid rows and quarantines the rest with a rejection reason.

A *feed* contains a table's incoming rows, each with a unique load sequence number in ``load_seq``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyworks.functions.labels import first_matching_label
from tallyworks.operators.constraints import (
    count_invalid_rows,
    fails_any_check,
    is_incomplete,
    mark_orphans,
)
from tallyworks.operators.grouping import first_per_key
from tallyworks.operators.joins import exclude_existing_keys
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize
from tallyworks.sources.specs import Field, TableSpec
from tallyworks.sources.store import Batch, Store
from tallyworks.sources.tables import conform_to_schema, with_defaults

LOAD_SEQ_COLUMN = "load_seq"

Feeds = Mapping[TableSpec, DataFrame]


class ConstraintError(ValueError):
    """Raised when an entire batch is rejected because some rows violate the table's constraints."""

    def __init__(self, table: str, n_rows: int, n_invalid: int):
        super().__init__(
            f"{n_invalid} of the {n_rows} rows offered to {table} break its rules"
        )
        self.offered, self.bad_rows = n_rows, n_invalid


@dataclass(frozen=True)
class LoadResult:
    """Counts of a load's new rows and of the orphans among them, keyed by table name."""

    new_rows: dict[str, int]
    orphans: dict[str, int]

    @property
    def committed(self) -> bool:
        return not any(self.orphans.values())

    def inserted(self, table: str) -> int:
        return self.new_rows[table] if self.committed else 0


def require_sound(
    rows: DataFrame,
    spec: TableSpec,
    stored: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> int:
    """Return the row count, or raise ConstraintError if any row violates a constraint."""
    n_rows, n_invalid = count_invalid_rows(rows, spec, stored, parents).first()
    if n_invalid:
        raise ConstraintError(spec.name, n_rows, n_invalid)
    return n_rows


def validate_and_append(
    store: Store, spec: TableSpec, rows: DataFrame, *, check_foreign_keys: bool = True
) -> int:
    """Append all rows and return the row count, or raise ConstraintError without appending any."""
    store.create_tables(spec)
    batch = store.begin()
    rows = conform_to_schema(rows, spec)
    n_rows = require_sound(
        rows,
        spec,
        batch.read(spec.name),
        _read_parent_tables(batch, spec) if check_foreign_keys else None,
    )
    batch.append(spec.name, rows)
    batch.publish()
    return n_rows


def get_first_valid_rows(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply defaults, then return the earliest row per key that is complete and passes the check constraints."""
    valid_rows = with_defaults(feed, spec).filter(
        ~is_incomplete(spec) & ~fails_any_check(spec)
    )
    return first_per_key(valid_rows, spec.key, LOAD_SEQ_COLUMN)


def filter_new_rows(
    tables: Store | Batch, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    """Return the ``rows`` whose key is not yet in the table. Files that cannot contain these keys are skipped."""
    return exclude_existing_keys(rows, tables.read(spec.name, around=rows), *spec.key)


def stage_new_rows(batch: Batch, spec: TableSpec, feed: DataFrame) -> DataFrame:
    """Stage the first valid row for each new key and return the staged rows."""
    return batch.append(
        spec.name, conform_to_schema(_get_new_valid_rows(batch, spec, feed), spec)
    )


def insert_or_ignore(
    store: Store, feeds: Feeds, *, check_foreign_keys: bool = True
) -> LoadResult:
    """Load feeds idempotently, keeping existing rows and inserting the first valid row for each new key.

    All tables are committed atomically. Nothing is committed if a new row references a parent that is
    in neither the store nor this load.
    """
    store.create_tables(*feeds)
    batch = store.begin()
    new_rows = run_concurrently(
        store.spark,
        [partial(stage_new_rows, batch, spec, feed) for spec, feed in feeds.items()],
    )

    def count_rows_and_orphans(spec: TableSpec, rows: DataFrame) -> tuple[int, int]:
        if not (check_foreign_keys and spec.foreign_keys):
            return rows.count(), 0
        return (
            mark_orphans(rows, spec, _read_parent_tables(batch, spec))
            .agg(count("*"), count_if("is_orphan"))
            .first()
        )

    counts = run_concurrently(
        store.spark,
        [partial(count_rows_and_orphans, *table) for table in zip(feeds, new_rows)],
    )
    result = LoadResult(
        new_rows={spec.name: n_rows for spec, (n_rows, _) in zip(feeds, counts)},
        orphans={spec.name: n_orphans for spec, (_, n_orphans) in zip(feeds, counts)},
    )
    if result.committed and any(result.new_rows.values()):
        batch.publish()
    return result


def add_to_totals(batch: Batch, spec: TableSpec, increments: DataFrame) -> None:
    """Add ``increments`` to a table whose non-key columns are sums. Only the affected key ranges are rewritten.

    ``increments`` is evaluated twice, so materialize it if it is expensive to compute.
    """
    increments = conform_to_schema(increments, spec)
    sums = [F.sum(name).alias(name) for name in spec.columns if name not in spec.key]
    batch.update(
        spec.name,
        increments,
        lambda stored: stored.union(increments).groupBy(*spec.key).agg(*sums),
    )


def quarantine_table_name(spec: TableSpec) -> str:
    """Return the name of the table that holds the rejected rows from ``spec``'s feed."""
    return f"{spec.name}_quarantine"


def load_with_quarantine(store: Store, feeds: Feeds) -> None:
    """Load valid rows and quarantine the rest with all their columns. ``feeds`` must list parent tables first.

    A quarantined row's ``reason`` is the first match among ``missing_value``, ``failed_check``, ``orphan``
    and ``repeated_key``. Children of a quarantined parent are orphans. Processed sequence numbers are
    recorded, so reloading the same rows is a no-op.
    """
    quarantine_specs = [_quarantine_spec(spec, feed) for spec, feed in feeds.items()]
    store.create_tables(*feeds, *quarantine_specs, *map(_load_seq_spec, feeds))
    batch = store.begin()
    deferred_writes = []
    for spec, feed in feeds.items():
        seq_spec = _load_seq_spec(spec)
        unprocessed_rows = filter_new_rows(batch, seq_spec, feed)
        flagged_rows = materialize(
            mark_orphans(unprocessed_rows, spec, _read_parent_tables(batch, spec)).drop(
                "broken_keys"
            )
        )
        is_orphan = col("is_orphan")
        valid_rows = _get_new_valid_rows(batch, spec, flagged_rows.filter(~is_orphan))
        batch.append(spec.name, conform_to_schema(valid_rows, spec))

        violations = {
            "missing_value": is_incomplete(spec),
            "failed_check": fails_any_check(spec),
            "orphan": is_orphan,
        }
        reason = coalesce(first_matching_label(violations), lit("repeated_key"))
        rejected_rows = flagged_rows.join(
            valid_rows, LOAD_SEQ_COLUMN, "left_anti"
        ).withColumn("reason", reason)
        deferred_writes.append(
            partial(batch.append, quarantine_table_name(spec), rejected_rows)
        )
        deferred_writes.append(partial(batch.append, seq_spec.name, flagged_rows))
    run_concurrently(store.spark, deferred_writes)
    batch.publish()


def _get_new_valid_rows(batch: Batch, spec: TableSpec, feed: DataFrame) -> DataFrame:
    return get_first_valid_rows(filter_new_rows(batch, spec, feed), spec)


def _quarantine_spec(spec: TableSpec, feed: DataFrame) -> TableSpec:
    fields = (
        *(Field(name, dtype) for name, dtype in feed.dtypes),
        Field("reason", "string", required=True),
    )
    return TableSpec(quarantine_table_name(spec), fields, key=(LOAD_SEQ_COLUMN,))


def _load_seq_spec(spec: TableSpec) -> TableSpec:
    return TableSpec(
        f"{spec.name}_arrivals",
        (Field(LOAD_SEQ_COLUMN, "bigint", required=True),),
        key=(LOAD_SEQ_COLUMN,),
    )


def _read_parent_tables(batch: Batch, spec: TableSpec) -> dict[str, DataFrame]:
    return {key.parent: batch.read(key.parent) for key in spec.foreign_keys}
