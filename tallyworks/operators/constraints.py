"""Find rows that violate table constraints. As in SQL, nulls violate only NOT NULL constraints."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallyworks.functions.labels import all_matching_labels
from tallyworks.operators.joins import join_aggregate
from tallyworks.sources.specs import TableSpec

Tables = Mapping[str, DataFrame]


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _null_conditions(spec: TableSpec) -> dict[str, Column]:
    return {name: col(name).isNull() for name in spec.required}


def _check_failure_conditions(spec: TableSpec) -> dict[str, Column]:
    return {check.name: ~expr(check.condition) for check in spec.checks}


def is_incomplete(spec: TableSpec) -> Column:
    """Return a predicate that is true when any required column is null."""
    return _any(_null_conditions(spec).values())


def fails_any_check(spec: TableSpec) -> Column:
    """Return a predicate that is true when any check constraint evaluates to false."""
    return coalesce(_any(_check_failure_conditions(spec).values()), lit(False))


def find_missing_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per NOT NULL violation, with the required column in ``column_name``."""
    return df.filter(is_incomplete(spec)).withColumn(
        "column_name", explode(all_matching_labels(_null_conditions(spec)))
    )


def find_check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per check constraint violation, with the ``rule`` and the offending ``bad_value``."""
    failure_conditions = _check_failure_conditions(spec)
    value_exprs = [
        when(col("rule") == check.name, col(check.column)) for check in spec.checks
    ]
    return (
        df.filter(_any(failure_conditions.values()))
        .withColumn("rule", explode(all_matching_labels(failure_conditions)))
        .withColumn("bad_value", coalesce(*value_exprs, lit(None)))
    )


def mark_orphans(df: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    """Add ``broken_keys`` (the foreign key columns with no matching parent row) and an ``is_orphan`` flag."""
    violations = {}
    joined = df
    for key in spec.foreign_keys:
        match_col = f"_found_{key.column}"
        parent_keys = (
            parents[key.parent]
            .select(key.column)
            .distinct()
            .withColumn(match_col, lit(True))
        )
        joined = join_aggregate(joined, parent_keys, [key.column], "left")
        violations[key.column] = col(key.column).isNotNull() & col(match_col).isNull()
    return joined.select(
        *df.columns,
        all_matching_labels(violations).alias("broken_keys"),
        _any(violations.values()).alias("is_orphan"),
    )


def find_foreign_key_violations(
    df: DataFrame, spec: TableSpec, parents: Tables
) -> DataFrame:
    """Return one row per foreign key violation, with its ``column_name`` and ``missing_id``."""
    id_exprs = [
        when(col("column_name") == key.column, col(key.column))
        for key in spec.foreign_keys
    ]
    return (
        mark_orphans(df, spec, parents)
        .filter("is_orphan")
        .select(*df.columns, explode("broken_keys").alias("column_name"))
        .withColumn("missing_id", coalesce(*id_exprs, lit(None)))
    )


def count_invalid_rows(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    parents: Tables | None = None,
) -> DataFrame:
    """Return a single row counting all input rows (``offered``) and those that violate a constraint (``bad_rows``).

    All rows with a duplicate key are invalid, as are rows whose key is already in ``existing``. Foreign keys
    are checked only if ``parents`` is provided.
    """
    is_invalid = is_incomplete(spec) | fails_any_check(spec)
    if parents is not None:
        df = mark_orphans(df, spec, parents)
        is_invalid = is_invalid | col("is_orphan")
    counts = df.groupBy(*spec.key).agg(
        count("*").alias("holders"), count_if(is_invalid).alias("faulty")
    )
    has_key_conflict = col("holders") > 1
    if existing is not None:
        counts = counts.join(
            existing.select(*spec.key, lit(True).alias("taken")), list(spec.key), "left"
        )
        has_key_conflict |= col("taken").isNotNull()
    n_invalid = when(has_key_conflict, col("holders")).otherwise(col("faulty"))
    return counts.agg(
        zeroifnull(F.sum("holders")).alias("offered"),
        zeroifnull(F.sum(n_invalid)).alias("bad_rows"),
    )
