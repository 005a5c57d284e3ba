"""Range lookups of integers against sorted driver-side lists."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_remove, get, lit, split, when

# Unroll up to this many boundaries into CASE WHEN branches, which support codegen. An array loop is interpreted.
_MAX_BRANCHES = 64


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant array from a single string literal, which is much faster than one literal per value."""
    return array_remove(split(lit(" ".join(map(str, values))), " "), "").cast(
        "array<bigint>"
    )


def bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    """Return the bucket index, the number of ascending ``boundaries`` <= ``value``, using binary search."""
    if 0 < len(boundaries) <= _MAX_BRANCHES:
        return _build_bucket_expr(value, boundaries, 0, len(boundaries))
    boundary_array = integer_array(boundaries)
    strides = integer_array(
        1 << bit for bit in reversed(range(len(boundaries).bit_length()))
    ).cast("array<int>")

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance_index)


def _build_bucket_expr(
    value: Column, boundaries: Sequence[int], low: int, high: int
) -> Column:
    """Build a nested CASE WHEN binary search for a bucket index known to be in ``[low, high]``."""
    if low == high:
        return lit(low)
    mid = (low + high) // 2
    upper = _build_bucket_expr(value, boundaries, mid + 1, high)
    lower = _build_bucket_expr(value, boundaries, low, mid)
    return when(value >= boundaries[mid], upper).otherwise(lower)
