"""Small-file I/O and directory listing on any Hadoop-compatible file system available to the session."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_entries(spark: SparkSession, folder: str, pattern: str):
    """List entries whose names match a glob. The listing stays in the JVM because it may be very large."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def all_entries_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return True if every entry in ``folder`` matches the glob ``pattern`` or the folder does not exist."""
    return len(_glob_entries(spark, folder, pattern)) == len(
        _glob_entries(spark, folder, "*")
    )


def find_last_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last matching path relative to ``folder``, or None if nothing matches.

    ``pattern`` contains one glob per directory level, separated by slashes.
    """
    glob, _, remaining_pattern = pattern.partition("/")
    for name in sorted(
        (entry.getPath().getName() for entry in _glob_entries(spark, folder, glob)),
        reverse=True,
    ):
        if not remaining_pattern:
            return name
        if subpath := find_last_path(spark, f"{folder}/{name}", remaining_pattern):
            return f"{name}/{subpath}"
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises FileExistsError if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def change_extension(
    spark: SparkSession, folder: str, old_extension: str, new_extension: str
) -> None:
    """Rename newly written Spark part files so that their extension matches their actual format."""
    file_system, _ = _get_fs_and_path(spark, folder)
    for entry in _glob_entries(spark, folder, f"part-*{old_extension}"):
        target_path = f"{folder}/{entry.getPath().getName().removesuffix(old_extension)}{new_extension}"
        if not file_system.rename(
            entry.getPath(), _get_fs_and_path(spark, target_path)[1]
        ):
            raise OSError(f"Could not create {target_path}")


class TemporaryFolder:
    """A uniquely named temporary folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
