"""Persistent Parquet tables with atomic multi-table commits.

Every write goes to its own directory, and no data is overwritten or deleted. A write is committed once a
JSON manifest lists its files. A job that fails partway therefore leaves only orphan files that readers
never see.

Each table is range-partitioned by its layout expression, such as an id or a day, and the manifest records
each part's min and max layout value. A batch therefore reads and rewrites only the ranges containing its rows.
"""

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tallyworks.functions.ranges import bucketize
from tallyworks.operators.joins import join_aggregate
from tallyworks.sources import files
from tallyworks.sources.scratch import materialize, create_scratch_folder
from tallyworks.sources.specs import TableSpec
from tallyworks.sources.tables import empty_table, estimate_input_bytes

MAX_FILE_ROWS = 4_000_000
# Compact once this many small parts accumulate. A part is small if its write had under this fraction of max_file_rows.
MAX_SMALL_PARTS, _SMALL_SHARE = 32, 1 / 16
# Used to estimate a write's row count from its input size. It affects only the file layout.
_MIN_ROW_BYTES = 8
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_COMPRESSION = "zstd"


class StaleStoreError(RuntimeError):
    """Raised when a concurrent writer committed first. Reopen the store and retry."""


class _Part(NamedTuple):
    """A data file, or the directory of a small write, with its min and max layout value and row count."""

    path: str
    low: int
    high: int
    n_rows: int


@dataclass(frozen=True)
class _Table:
    schema: str
    key: list[str]
    layout: str
    parts: list[_Part]

    @property
    def place(self) -> Column:
        return expr(f"coalesce(CAST({self.layout} AS bigint), {_LOWEST})")

    @property
    def figures(self) -> list[Column]:
        return [
            F.min(self.place).alias("low"),
            F.max(self.place).alias("high"),
            count("*").alias("n_rows"),
        ]

    def arranged(self, df: DataFrame, *num_partitions: int) -> DataFrame:
        """Range-partition ``df`` by layout value, then by key to split skewed values such as a busy day."""
        return df.repartitionByRange(*num_partitions, self.place, *self.key)

    def parts_around(self, df: DataFrame | None) -> list[_Part]:
        """Return the parts whose range contains a row of ``df``, collecting at most two values per part."""
        if df is None or len(self.parts) < 2:
            return self.parts
        boundaries = sorted(
            {
                bound
                for part in self.parts
                for bound in (part.low, min(part.high + 1, _HIGHEST))
            }
        )
        bucket_mins_df = df.groupBy(
            bucketize(self.place, boundaries).alias("stretch")
        ).agg(F.min(self.place))
        min_values = sorted(value for _, value in bucket_mins_df.collect())
        return [
            part
            for part in self.parts
            if bisect_left(min_values, part.low) < bisect_right(min_values, part.high)
        ]


class Store:
    """A snapshot of the tables under ``root`` at open time, plus this instance's own later commits.

    ``progress`` holds high-water marks, such as the last id issued, that are committed atomically with
    the rows they describe.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_file_rows: int = MAX_FILE_ROWS
    ):
        self.spark = spark
        self.root = root
        self.max_file_rows = max_file_rows
        self.progress: dict[str, int] = {}
        self._tables: dict[str, _Table] = {}
        self.version = self._newest_version()
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self.progress = manifest["progress"]
            for name, table in manifest["tables"].items():
                self._tables[name] = _Table(
                    **table | {"parts": [_Part(*part) for part in table["parts"]]}
                )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store scoped to the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "store"))

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    def create_tables(self, *specs: TableSpec) -> None:
        """Create any missing tables. Existing tables keep their rows and must match the declared schema."""
        new_tables = {}
        for spec in specs:
            if spec.name not in self._tables:
                new_tables[spec.name] = _Table(
                    spec.schema, list(spec.key), spec.layout or spec.default_layout, []
                )
            elif self._tables[spec.name].schema != spec.schema:
                raise ValueError(
                    f"Table {spec.name} exists with another schema: {self._tables[spec.name].schema}"
                )
        if new_tables:
            self._publish(self.version + 1, new_tables, {})

    def read(self, name: str, around: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of a table's committed rows, unaffected by later batches.

        If ``around`` is given, prune the scan to files whose range contains one of its rows. It must have
        the table's layout columns.
        """
        return self._scan(self._tables[name], self._tables[name].parts_around(around))

    def begin(self) -> "Batch":
        """Begin a transaction whose changes become visible atomically."""
        return Batch(self)

    def _scan(self, table: _Table, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.root}/{part.path}" for part in parts)
        )

    def _manifest_path(self, version: int) -> str:
        """Return the manifest path, nested by digit pairs so that no directory has more than 100 entries."""
        digits = f"{version:08d}"
        return f"{self.root}/_manifests/{digits[:2]}/{digits[2:4]}/{digits[4:6]}/{digits[6:]}.json"

    def _newest_version(self) -> int:
        if files.find_last_path(self.spark, f"{self.root}/_manifests", "*.json"):
            raise ValueError(
                f"{self.root} has the layout of version 0.1; export it with that version and load it anew"
            )
        latest_path = files.find_last_path(
            self.spark, f"{self.root}/_manifests", "??/??/??/??.json"
        )
        return (
            int(latest_path.removesuffix(".json").replace("/", ""))
            if latest_path
            else 0
        )

    def _publish(
        self, version: int, updated_tables: dict[str, _Table], progress: dict[str, int]
    ) -> None:
        tables = self._tables | updated_tables
        progress = self.progress | progress
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "progress": progress,
        }
        try:
            files.create_file(
                self.spark, self._manifest_path(version), json.dumps(manifest).encode()
            )
        except FileExistsError as error:
            raise StaleStoreError(
                f"{self.root} has changed since it was read"
            ) from error
        self.version, self._tables, self.progress = version, tables, progress


class Batch:
    """A transaction whose writes are invisible until ``publish``. Different tables may be written concurrently."""

    def __init__(self, store: Store):
        self.store = store
        self._version = store.version + 1
        self._before = (store._tables, store.progress)
        self._tables = dict(store._tables)
        self.progress = dict(store.progress)

    def read(self, name: str, around: DataFrame | None = None) -> DataFrame:
        """Read a table like ``Store.read``, including this batch's uncommitted writes."""
        return self.store._scan(
            self._tables[name], self._tables[name].parts_around(around)
        )

    def append(self, name: str, df: DataFrame, *, in_ranges: bool = False) -> DataFrame:
        """Append ``df`` to a table and return a scan of the written files to avoid recomputation.

        Set ``in_ranges`` to skip the shuffle if ``df`` is already range-partitioned by the table's layout.
        """
        table = self._tidied(name)
        if self._fits_one_part(df):
            return self.store._scan(table, self._write_whole(name, df))
        return self.store._scan(
            table, self._write_ranges(name, df if in_ranges else table.arranged(df))
        )

    def update(
        self, name: str, around: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the parts selected by ``around`` with the result of applying ``transform`` to their rows."""
        table = self._tidied(name)
        affected_parts = table.parts_around(around)
        updated_df = transform(self.store._scan(table, affected_parts))
        # A new part must not span a large retained part, or range overlap would grow with every update.
        boundaries = sorted(
            part.low
            for part in {*table.parts} - {*affected_parts, *self._small_parts(name)}
        )
        if not boundaries and self._fits_one_part(updated_df):
            self._write_whole(name, updated_df, affected_parts)
        else:
            self._write_ranges(
                name, table.arranged(updated_df), affected_parts, boundaries
            )

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert ``df`` by the table's key. An update must not change a row's layout value."""
        df, key_cols = materialize(self._conform(name, df)), self._tables[name].key
        self.update(
            name,
            df,
            lambda target_df: join_aggregate(
                target_df, df.select(*key_cols), key_cols, "left_anti"
            ).union(df),
        )

    def compact(self, name: str) -> None:
        """Rewrite a table as evenly sized files with consecutive ranges, without changing its rows."""
        if self._tables[name].parts:
            self._fold(name, self._tables[name].parts)

    def advance(self, **counters: int | None) -> None:
        """Advance progress counters to the given values, ignoring None and lower values."""
        for name, value in counters.items():
            if value is not None:
                self.progress[name] = max(value, self.progress.get(name, value))

    def publish(self) -> None:
        """Atomically commit the batch's writes and progress counters."""
        if (self._tables, self.progress) != self._before:
            self.store._publish(self._version, self._tables, self.progress)

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self._tables[name].schema)
        return df.select(*schema.names).to(schema)

    def _small_parts(self, name: str) -> list[_Part]:
        """Return the parts from small writes. Large writes are already range-partitioned, regardless of task count."""
        write_ids = {
            part: part.path.removeprefix(name).split("/")[1]
            for part in self._tables[name].parts
        }
        row_counts = Counter()
        for part, write_id in write_ids.items():
            row_counts[write_id] += part.n_rows
        return [
            part
            for part, write_id in write_ids.items()
            if row_counts[write_id] < _SMALL_SHARE * self.store.max_file_rows
        ]

    def _tidied(self, name: str) -> _Table:
        small_parts = self._small_parts(name)
        if len(small_parts) >= MAX_SMALL_PARTS:
            self._fold(name, small_parts)
        return self._tables[name]

    def _fold(self, name: str, parts: Sequence[_Part]) -> None:
        """Compact ``parts`` into files of about half of ``max_file_rows``, leaving room for growth."""
        table = self._tables[name]
        num_files = math.ceil(
            2 * sum(part.n_rows for part in parts) / self.store.max_file_rows
        )
        self._write_ranges(
            name, table.arranged(self.store._scan(table, parts), num_files), parts
        )

    def _fits_one_part(self, df: DataFrame) -> bool:
        return estimate_input_bytes(df) <= _MIN_ROW_BYTES * self.store.max_file_rows

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._version:08d}-{uuid.uuid4().hex[:12]}"

    def _write_whole(
        self, name: str, df: DataFrame, old_parts: Sequence[_Part] = ()
    ) -> list[_Part]:
        """Write a small DataFrame as a single part without repartitioning, replacing ``old_parts``."""
        table = self._tables[name]
        folder = self._new_folder(name)
        self._conform(name, df).write.parquet(
            f"{self.store.root}/{folder}", compression=_COMPRESSION
        )
        written_df = self.store.spark.read.schema(table.schema).parquet(
            f"{self.store.root}/{folder}"
        )
        part = _Part(folder, *written_df.coalesce(1).agg(*table.figures).first())
        return self._exchange(name, old_parts, [part] if part.n_rows else [])

    def _write_ranges(
        self,
        name: str,
        df: DataFrame,
        old_parts: Sequence[_Part] = (),
        boundaries: Sequence[int] = (),
    ) -> list[_Part]:
        """Write range-partitioned ``df`` as one part per file, starting a new file at each of ``boundaries``."""
        table = self._tables[name]
        folder = self._new_folder(name)
        path = f"{self.store.root}/{folder}"
        unique_suffix = folder.removeprefix(name)
        bucket_cols = (
            {"_stretch": bucketize(table.place, boundaries)} if boundaries else {}
        )
        sorted_df = (
            self._conform(name, df)
            .withColumns(bucket_cols)
            .sortWithinPartitions(*bucket_cols, table.place)
        )
        writer = sorted_df.write.option("maxRecordsPerFile", self.store.max_file_rows)
        writer.parquet(path, partitionBy=list(bucket_cols), compression=_COMPRESSION)

        written_df = self.store.spark.read.schema(table.schema).parquet(path)
        file_stats = (
            written_df.groupBy("_metadata.file_path").agg(*table.figures).collect()
        )
        return self._exchange(
            name,
            old_parts,
            [
                _Part(folder + file.rpartition(unique_suffix)[2], *stats)
                for file, *stats in file_stats
            ],
        )

    def _exchange(
        self, name: str, old_parts: Sequence[_Part], new_parts: list[_Part]
    ) -> list[_Part]:
        self._tables[name] = replace(
            self._tables[name],
            parts=sorted({*self._tables[name].parts, *new_parts} - {*old_parts}),
        )
        return new_parts
