"""Estimating numbers of distinct values in a fixed amount of memory."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, lit, xxhash64

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_LOG2_REGISTERS = 14


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash of the columns that is sensitive to the position of nulls."""
    return xxhash64(
        lit(seed),
        *(expr for name in columns for expr in (col(name), col(name).isNull()))
    )


def distinct_sketch(*columns: str) -> Column:
    """Aggregate the columns' value combinations, including nulls, into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(row_hash(*columns), _LOG2_REGISTERS)
