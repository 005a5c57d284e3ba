"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from tallyworks.sources.scratch import materialize


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key. Null keys match, as they do in ``groupBy``.

    Adaptive query execution can split a skewed join only if both sides come directly from a shuffle.
    A plain join would reuse the aggregate's partitioning and disable that optimization, whereas
    null-safe join keys force a shuffle on each side. A small ``agg_df`` is still broadcast.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_key_range(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max key range of ``other`` before joining the two.

    The bounds are pushed down to the Parquet scan. If IDs roughly increase over time and ``other``
    covers a short period, most files of a long history are skipped instead of shuffled.
    """
    # Spark would merge min and max into a single subquery, whose fields it does not push down to the scan.
    sort_orders = (asc_nulls_last(key), desc_nulls_last(key))
    min_key, max_key = (
        other.select(key).orderBy(sort_order).limit(1).scalar()
        for sort_order in sort_orders
    )
    return df.filter(col(key).between(min_key, max_key))


def exclude_existing_keys(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``, which may be much larger.

    Keys outside the existing key range need no lookup. The rest, usually a few redeliveries, are materialized
    first so that Spark can tell whether they are few enough to look up without shuffling ``existing``. Full rows
    are joined only within the range of late-arriving new keys, and only once: reading the result needs no shuffle.
    """
    existing_keys = existing.select(key)
    needs_lookup = _in_key_range(existing_keys, key)
    in_range_keys = df.filter(needs_lookup).select(key)
    new_rows = df.filter(~needs_lookup | col(key).isNull())
    if in_range_keys.isEmpty():
        return df
    lookup_keys = materialize(in_range_keys).filter(col(key).isNotNull()).distinct()
    late_keys = materialize(
        lookup_keys.join(
            existing_keys.join(lookup_keys, key, "left_semi"), key, "left_anti"
        )
    )
    if late_keys.isEmpty():
        return new_rows
    return new_rows.unionByName(
        materialize(
            df.filter(_in_key_range(late_keys, key)).join(late_keys, key, "left_semi"),
            "zstd",
        )
    )


def _in_key_range(keys_df: DataFrame, key: str) -> Column:
    """Return a predicate testing whether ``key`` is in the min/max range of ``keys_df``; false if it has no keys."""
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return lit(False) if min_key is None else col(key).between(min_key, max_key)
