"""Persist intermediate results to shared storage so that they survive executor loss."""

import io
import tempfile
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.files import TemporaryFolder, create_file

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "short_lived_tables"
)
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage and return its path. It is deleted on application exit."""
    return TemporaryFolder(spark, get_shared_folder(spark), prefix).path


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors' Python workers, unless it was loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-modules.zip"
        )
        create_file(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back to avoid recomputation.

    Unlike a checkpoint, the table supports column pruning and has a known size, which Spark uses to
    decide whether to broadcast it in later joins.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "table")
    _scoped_temp_folders.get([]).append(folder)
    rows.write.parquet(
        f"{folder.path}/rows", compression=compression, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialized in this context on exit, so that they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()
