"""Column expressions for text search and personal name matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_replace,
    replace,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

# Data-entry placeholders for a missing name, lowercased and with punctuation removed.
_NAME_PLACEHOLDERS = ("", "null", "none", "unknown", "нет", "неизвестно")
_NAME_NOISE_PATTERN = r'(?s)[,("](?<=[\p{L}\p{M}]\s{0,3}.).*|[^\p{L}\p{N}]'
_MIN_FUZZY_MATCH_LENGTH = 5


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII input uses a fast path."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def contains_text(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case for ASCII letters only."""
    if not any(char in string.ascii_letters for char in substring):
        return text.contains(substring)
    return lower_ascii(text).contains(lower_ascii(lit(substring)))


def canonical_name(name: Column) -> Column:
    """Normalize a name for matching. Return null if it is empty or a placeholder.

    Lowercases the name and strips whitespace, punctuation, combining marks and the diaeresis on ё.
    Also removes any trailing note that starts with a comma, parenthesis or double quote.
    """
    lowercased = replace(lower(name), lit("ё"), lit("е"))
    composed = replace(lowercased, lit("и\N{COMBINING BREVE}"), lit("й"))
    normalized = regexp_replace(composed, _NAME_NOISE_PATTERN, "")
    return when(~normalized.isin(*_NAME_PLACEHOLDERS), normalized)


def typo_keys(name: Column) -> Column:
    """Return blocking keys that match names one insertion, deletion, substitution or transposition apart.

    The keys are hashes of the name and each of its single-character deletions. Short names get only
    their own hash, because a single edit would make them a different name.
    """
    length = F.length(name)
    start_pos = when(length >= _MIN_FUZZY_MATCH_LENGTH, 1).otherwise(length + 1)
    return array_distinct(
        transform(
            sequence(start_pos, length + 1),
            lambda pos: xxhash64(overlay(name, lit(""), pos, 1)),
        )
    )
