"""Helpers for reading input tables and conforming DataFrames to a declared schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from tallyworks.sources.specs import TableSpec


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets Spark optimize away joins and unions with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, such as a lookup table, as a local relation so that Spark knows its size."""
    if not rows:
        return empty_table(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=struct_type.names),
        struct_type,
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the estimated sizes of the plan's leaf nodes. An input of unknown size is treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def with_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill omitted values with their defaults, preserving explicit nulls."""
    input_cols = set(rows.columns)
    for field in spec.fields:
        if field.name not in input_cols:
            rows = rows.withColumn(field.name, expr(field.default))
        elif field.sent_flag in input_cols:
            provided_value = when(col(field.sent_flag), col(field.name))
            rows = rows.withColumn(
                field.name, provided_value.otherwise(expr(field.default))
            )
    return rows


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply defaults, then select exactly the declared columns, cast to their declared types."""
    return with_defaults(rows, spec).select(
        *(col(field.name).cast(field.type) for field in spec.fields)
    )
