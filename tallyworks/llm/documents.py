"""Shared helpers for the text operators: document row keys and word n-grams.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Both may contain nulls or
duplicates, and additional columns with any names are allowed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)


def row_key() -> Column:
    """Build a non-null key that identifies a row by its ``doc_id`` and a hash of its ``text``."""
    return concat_ws(":", xxhash64("text"), "doc_id").alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the original columns, nested in a ``doc`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("doc"))


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col_name, lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def ngram_at(words: Column, start: Column, n: int) -> Column:
    """Return up to ``n`` words from the 0-based index ``start``, joined by spaces."""
    return concat_ws(" ", *(get(words, start + offset) for offset in range(n)))


def word_ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams in order. Fewer than ``n`` words yield one shorter n-gram; an empty array yields none."""

    def build_ngrams(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - n, lit(0)))
        return when(
            size(tokens) > 0, transform(starts, lambda i: ngram_at(tokens, i, n))
        ).otherwise(tokens)

    return bind(words, build_ngrams)
