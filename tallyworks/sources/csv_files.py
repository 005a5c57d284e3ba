"""Spreadsheet-compatible CSV exports that round-trip without data loss.

An export is a folder of part files written in parallel. Each file has a header and is encoded as
UTF-8 with a byte-order mark (BOM), which spreadsheets need to decode Cyrillic correctly. Nulls and
empty strings are both written as empty fields and read back as null.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.session import run_concurrently
from tallyworks.sources.files import all_entries_match

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Keep each file small enough for a single worksheet and a single read task.
ROWS_PER_FILE = 1_000_000

# Use LF as the line separator; any other separator would also replace newlines inside values.
_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_FILES_GLOB = "{part-*.csv,_SUCCESS,_temporary}"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV to the folder ``path``, overwriting any previous export.

    Raises FileExistsError if the folder contains anything other than a CSV export.
    """
    if not all_entries_match(rows.sparkSession, path, _EXPORT_FILES_GLOB):
        raise FileExistsError(
            f"{path} holds something that is not part of a CSV export"
        )
    first_column, *other_columns = rows.columns
    # Quote empty values in single-column output; otherwise they become blank lines that readers skip.
    empty_value = "" if other_columns else '""'
    writer = rows.toDF(BYTE_ORDER_MARK + first_column, *other_columns).write.options(
        nullValue=empty_value, emptyValue=empty_value
    )
    writer.options(
        **_DIALECT, **_PRESERVE_WHITESPACE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on values that do not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Export each table or report to ``<folder>/<name>`` and return DataFrames that read the exports."""
    run_concurrently(
        spark,
        [partial(write_csv, df, f"{folder}/{name}") for name, df in tables.items()],
    )
    return {
        name: read_csv(spark, f"{folder}/{name}", df.schema)
        for name, df in tables.items()
    }
