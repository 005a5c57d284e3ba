"""Data quality checks on the raw tables in a directory. Checks return violations, so valid tables yield no rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.operators.constraints import (
    find_foreign_key_violations,
    find_check_violations,
    find_missing_values,
)
from tallyworks.operators.grouping import count_by, find_duplicate_keys, union_by_name
from tallyworks.plans.loads import LOAD_SEQ_COLUMN, ConstraintError, validate_and_append
from tallyworks.plans.orders.feeds import feed_spec
from tallyworks.plans.orders.tables import EMPLOYEES, ORDERS, TABLES_IN_LOAD_ORDER
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.plans.shop.tables import PRODUCTS, RECEIPTS, SALE_ITEMS, SALE_REQUESTS
from tallyworks.plans.students.tables import LEVELS, MODES, PROGRAMS, STUDENTS
from tallyworks.session import run_concurrently
from tallyworks.sources.specs import Check, TableSpec
from tallyworks.sources.store import Store
from tallyworks.sources.tables import read_table

# Specs for all raw input tables, keyed by table name.
INPUTS = {
    spec.name: spec
    for spec in (
        *map(feed_spec, TABLES_IN_LOAD_ORDER),
        *(STUDENTS, LEVELS, PROGRAMS, MODES),
        *(PRODUCTS, RECEIPTS, SALE_ITEMS, SALE_REQUESTS),
    )
}

# These checks are not enforced on load; they flag values that the entry forms should not produce.
FLAG_0_OR_1 = Check("flag_0_or_1", "is_completed", "is_completed IN (0, 1)")
QUANTITY_1_TO_1000 = Check(
    "quantity_1_to_1000", "quantity", "quantity BETWEEN 1 AND 1000"
)


def _read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, INPUTS[name])


def _table_name_column(spec: TableSpec) -> Column:
    return lit(spec.name).alias("table_name")


def _raw_row_key(spec: TableSpec) -> Column:
    """Return the raw table's first column, which uniquely identifies a row, as ``row_key``."""
    return col(INPUTS[spec.name].columns[0]).alias("row_key")


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table, for reconciliation against the source."""
    return union_by_name(
        count_by(read_table(spark, data_dir, spec)).select(
            _table_name_column(spec), "n"
        )
        for spec in INPUTS.values()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of the order feeds."""
    return union_by_name(
        find_missing_values(_read_raw_table(spark, data_dir, spec.name), spec).select(
            _table_name_column(spec),
            LOAD_SEQ_COLUMN,
            "column_name",
            col(*spec.key).alias("row_key"),
        )
        for spec in TABLES_IN_LOAD_ORDER
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the order feeds and sale requests."""
    return union_by_name(
        find_duplicate_keys(
            _read_raw_table(spark, data_dir, spec.name), *spec.key
        ).select(_table_name_column(spec), col(*spec.key).alias("row_key"), "n")
        for spec in (*TABLES_IN_LOAD_ORDER, SALE_REQUESTS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row in employees, orders, students and sale items."""

    def find_violations(spec: TableSpec) -> DataFrame:
        parents = {
            fk.parent: _read_raw_table(spark, data_dir, fk.parent)
            for fk in spec.foreign_keys
        }
        violations = find_foreign_key_violations(
            _read_raw_table(spark, data_dir, spec.name), spec, parents
        )
        return violations.select(
            _table_name_column(spec), _raw_row_key(spec), "column_name", "missing_id"
        )

    return union_by_name(
        map(find_violations, (EMPLOYEES, ORDERS, STUDENTS, SALE_ITEMS))
    )


def check_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative stock, completion flags other than 0 or 1, and quantities outside the range 1 to 1000."""
    specs_to_check = (
        PRODUCTS,
        replace(ORDERS, checks=(FLAG_0_OR_1,)),
        replace(SALE_ITEMS, checks=(QUANTITY_1_TO_1000,)),
    )
    return cast_decimals_to_double(
        union_by_name(
            find_check_violations(
                _read_raw_table(spark, data_dir, spec.name), spec
            ).select(_table_name_column(spec), _raw_row_key(spec), "rule", "bad_value")
            for spec in specs_to_check
        )
    )


def strict_append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try an all-or-nothing append of each of five inputs to an empty table; return input, invalid and stored counts."""

    def try_append(spec: TableSpec) -> DataFrame:
        store = Store.temporary(spark)
        input_df = read_table(spark, data_dir, spec)
        try:
            input_count, invalid_count = (
                validate_and_append(store, spec, input_df, check_foreign_keys=False),
                0,
            )
        except ConstraintError as error:
            input_count, invalid_count = error.offered, error.bad_rows
        return count_by(store.read(spec.name)).select(
            _table_name_column(spec),
            lit(input_count).cast("bigint").alias("offered"),
            lit(invalid_count).cast("bigint").alias("bad_rows"),
            col("n").alias("stored"),
        )

    input_specs = [
        INPUTS[spec.name]
        for spec in (EMPLOYEES, ORDERS, STUDENTS, PRODUCTS, SALE_ITEMS)
    ]
    return union_by_name(
        run_concurrently(spark, [partial(try_append, spec) for spec in input_specs])
    )
