"""Column expressions that map conditions to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(None).cast("string")
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return array_compact(labels.cast("array<string>"))


def band(value: Column, lower_bounds: Mapping[str, int], otherwise: str) -> Column:
    """Return the first band whose lower bound is <= ``value``, or ``otherwise`` for null or unmatched values."""
    return coalesce(
        first_matching_label(
            {label: value >= bound for label, bound in lower_bounds.items()}
        ),
        lit(otherwise),
    )
