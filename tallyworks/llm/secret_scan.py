"""Detect credentials in text using regex rules and sliding-window entropy.

The scan is a single projection of built-in expressions, with no shuffle and no Python UDFs.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallyworks.llm.documents import bind, text_or_empty


class SecretRule(NamedTuple):
    """A regex for a known secret format. The full match is reported if ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


class CharacterClass(NamedTuple):
    """A detector that flags runs of ``alphabet`` in which any ``window`` reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


def entropy_threshold(
    n_symbols: int, window: int, max_miss_rate: float = 0.01
) -> float:
    """Return the entropy threshold that misses at most ``max_miss_rate`` of random windows over ``n_symbols`` symbols.

    Entropy depends only on the character counts, so its exact distribution is computed by enumerating them.
    """

    def integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for first in range(1, min(total, max_part) + 1):
            yield from (
                (first, *rest) for rest in integer_partitions(total - first, first)
            )

    def entropy(counts: Sequence[int]) -> float:
        return math.log2(window) - sum(n * math.log2(n) for n in counts) / window

    miss_rate = 0.0
    for counts in sorted(integer_partitions(window, window), key=entropy):
        symmetry_factor = math.prod(
            map(math.factorial, (*counts, *Counter(counts).values()))
        )
        miss_rate += (
            math.perm(n_symbols, len(counts))
            * math.factorial(window)
            / (symmetry_factor * n_symbols**window)
        )
        if miss_rate > max_miss_rate:
            break
    # Subtract a small tolerance so rounding cannot reject a window with exactly these counts.
    return entropy(counts) - 1e-6


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
WINDOW = 20
# Smaller alphabets come first. The single-case classes must detect base32, which uses only 32 of their characters.
CHARACTER_CLASSES = tuple(
    CharacterClass(kind, alphabet, WINDOW, entropy_threshold(n_symbols, WINDOW))
    for kind, alphabet, n_symbols in (
        ("hex_entropy", string.hexdigits, 16),
        ("lower_entropy", string.ascii_lowercase + string.digits, 32),
        ("upper_entropy", string.ascii_uppercase + string.digits, 32),
        ("base64_entropy", string.ascii_letters + string.digits + "+/_-", 64),
    )
)
# High-entropy false positives: UUIDs, integrity hashes, placeholders, alphabet sequences, identifiers or paths
# made of words, and digit strings the length of account or tracking numbers.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy",
    r"(?i)abcdefghij|0123456789",
    r"^[A-Z]?[a-z/_-]+$|^[A-Z_]+$|^([A-Z]?[a-z]{2,}+[/_-]?){1,40}$",
    r"^[0-9]{1,31}$",
)

# Sums of n * log2(n) use fixed-point integers so rounding errors do not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 32


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, each with ``kind``, ``start``, ``end`` and ``entropy``.

    Each rule and class independently finds leftmost, non-overlapping matches, so one secret may produce spans
    of several kinds. Offsets are in code points and end-exclusive. Spans are sorted by start, with ties broken
    by rule order and then class order. Runs containing an ``allow_list`` match produce no entropy span; rule
    spans are always kept and have null entropy. The secret values are not returned. Identical spans found by
    several classes are deduplicated, keeping the first class.

    Null and empty texts have no spans. Duplicate rows and rows with a null id each produce an output row. Other
    columns are ignored, texts are never truncated, and empty input produces empty output.
    """
    text = text_or_empty()
    spans_by_kind = [_rule_spans(text, rule) for rule in rules] + [
        _entropy_spans(text, cls, allow_list) for cls in classes
    ]
    kinds = lit([detector.kind for detector in (*rules, *classes)])

    def add_sort_keys(spans: Column, order: int) -> Column:
        return transform(
            spans,
            lambda span: _struct(start=span["start"], order=lit(order), span=span),
        )

    def label_span(entry: Column) -> Column:
        span = entry["span"]
        return _struct(
            kind=kinds[entry["order"]],
            start=span["start"],
            end=span["end"],
            entropy=span["entropy"],
        )

    def deduplicate_spans(entries: Column) -> Column:
        def is_first_occurrence(entry: Column, index: Column) -> Column:
            def is_duplicate(other: Column) -> Column:
                span = other["span"]
                same_offsets = (span["start"] == entry["start"]) & (
                    span["end"] == entry["span"]["end"]
                )
                return same_offsets & span["entropy"].isNotNull()

            lookback = least(index, lit(len(classes)))
            return ~exists(
                F.slice(entries, index - lookback + 1, lookback), is_duplicate
            )

        return F.filter(entries, is_first_occurrence)

    sorted_entries = sort_array(
        concat(
            *(add_sort_keys(spans, order) for order, spans in enumerate(spans_by_kind))
        )
    )
    return docs.select(
        "doc_id",
        transform(bind(sorted_entries, deduplicate_spans), label_span).alias("spans"),
    )


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy of ``window`` consecutive characters of ``value``, or null if it is shorter.

    The entropy is log2(window) - sum(n * log2(n)) / window over the character counts n. Each step adds one
    character to the window and removes another, updating the sum incrementally for just those two.
    """
    weights = [
        round(_FIXED_POINT_SCALE * n * math.log2(max(n, 1))) for n in range(window + 1)
    ]
    deltas = array(
        *(
            lit(after - before).cast("long")
            for before, after in zip(weights, weights[1:])
        )
    )

    def min_window_sum(codes: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts = state["counts"]
            incoming = codes[index]
            outgoing = get(codes, index - window)
            change = deltas[counts[incoming]] - zeroifnull(
                get(deltas, get(counts, outgoing) - 1)
            )
            total = state["total"] + when(incoming == outgoing, 0).otherwise(change)
            min_total = when(index >= window - 1, least(state["lowest"], total))
            return _struct(
                counts=_update_counts(counts, incoming, outgoing),
                total=total,
                lowest=min_total,
            )

        zeros = array_repeat(lit(0), len(alphabet))
        initial_state = _struct(
            counts=zeros, total=lit(0).cast("long"), lowest=lit(None).cast("long")
        )
        return aggregate(
            transform(codes, lambda _, index: index), initial_state, slide_window
        )["lowest"]

    codes = transform(split(value, ""), lambda char: position(char, lit(alphabet)) - 1)
    return (weights[window] - bind(codes, min_window_sum)) / (
        window * _FIXED_POINT_SCALE
    )


def _update_counts(counts: Column, incoming: Column, outgoing: Column) -> Column:
    def update_count(n: Column, code: Column) -> Column:
        return (
            n + (code == incoming).cast("int") - code.eqNullSafe(outgoing).cast("int")
        )

    return transform(counts, update_count)


def _rule_spans(text: Column, rule: SecretRule) -> Column:
    matches = F.filter(
        _find_matches(text, rule.pattern, rule.group),
        lambda match: length(match["value"]) >= rule.min_chars,
    )
    return transform(matches, lambda match: _span(match, lit(None).cast("double")))


def _entropy_spans(
    text: Column, cls: CharacterClass, allow_list: Sequence[str]
) -> Column:
    candidates = _find_matches(
        text, f"[{_to_regex_ranges(cls.alphabet)}]{{{cls.window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    scored = transform(
        candidates,
        lambda match: _span(
            match, max_window_entropy(match["value"], cls.alphabet, cls.window)
        ),
    )
    return F.filter(scored, lambda span: span["entropy"] >= cls.min_entropy)


def _to_regex_ranges(alphabet: str) -> str:
    """Convert an alphabet to ranges for a regex character class."""
    codes = set(map(ord, alphabet))
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return "".join(
        f"{re.escape(chr(start))}-{re.escape(chr(end))}"
        for start, end in zip(starts, ends)
    )


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the ``start`` and ``end`` offsets of each match and the ``value`` of its capture ``group``.

    End offsets are prefix sums of the lengths of the matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        spans = zip_with(
            matches,
            ends,
            lambda match, end: _struct(start=end - length(match), end=end),
        )
        results = zip_with(
            values,
            spans,
            lambda value, span: _struct(
                value=value, start=span["start"], end=span["end"]
            ),
        )
        return when(size(matches) > 0, results).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array by stride doubling. Appending one at a time would be quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums, lambda total, index: total + zeroifnull(get(sums, index - stride))
        )

    def compute_sums(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, add_shifted
        )

    return bind(numbers, compute_sums)


def _span(match: Column, entropy: Column) -> Column:
    return _struct(start=match["start"], end=match["end"], entropy=entropy)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
