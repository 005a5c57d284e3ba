"""Readers for the raw order feeds, which may contain incomplete or duplicate records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.loads import LOAD_SEQ_COLUMN, get_first_valid_rows
from tallyworks.plans.orders.tables import ORDERS, TABLES_IN_LOAD_ORDER
from tallyworks.sources.specs import Field, TableSpec
from tallyworks.sources.tables import read_table

_ORDER_METADATA_FIELDS = (Field("status_sent", "boolean"), Field("received_on", "date"))


def feed_spec(spec: TableSpec) -> TableSpec:
    """Return the schema of a table's raw feed, including its ingestion metadata columns."""
    metadata_fields = _ORDER_METADATA_FIELDS if spec == ORDERS else ()
    return replace(
        spec, fields=(Field(LOAD_SEQ_COLUMN, "bigint"), *spec.fields, *metadata_fields)
    )


def read_feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's raw feed without filtering or deduplication."""
    return read_table(spark, data_dir, feed_spec(spec))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[TableSpec, DataFrame]:
    """Read all four feeds, parent tables first."""
    return {spec: read_feed(spark, data_dir, spec) for spec in TABLES_IN_LOAD_ORDER}


def read_clean_feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the valid, deduplicated rows that a load would keep, for reporting directly on the raw data."""
    return get_first_valid_rows(read_feed(spark, data_dir, spec), spec)
