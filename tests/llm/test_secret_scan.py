"""All credentials in this module are synthetic test data."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col

from tallyworks.llm import queries
from tallyworks.llm.secret_scan import (
    CHARACTER_CLASSES,
    entropy_threshold,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpus import make_edge_case_documents

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zp2Lx9Vb4Nm1Ks8Td3Wf6Hy5Gc0RjU"


def compute_expected_peak_entropy(value, window_size):
    window_counts = (
        Counter(value[start : start + window_size]).values()
        for start in range(len(value) - window_size + 1)
    )
    return max(
        (
            -sum(n / window_size * math.log2(n / window_size) for n in counts)
            for counts in window_counts
        ),
        default=None,
    )


def compute_expected_spans(text, classes=CHARACTER_CLASSES):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_chars) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    entropy_spans = {}
    for kind, alphabet, window_size, min_entropy in classes:
        for match in re.finditer(f"[{re.escape(alphabet)}]+", text or ""):
            if (
                compute_expected_peak_entropy(match[0], window_size) or 0
            ) >= min_entropy:
                entropy_spans.setdefault(match.span(), kind)
    spans += [(kind, *span) for span, kind in entropy_spans.items()]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_secret_spans(docs, **options):
    return [
        (doc_id, tuple(span[:3] for span in spans))
        for doc_id, spans in scan_secrets(docs, **options).collect()
    ]


def test_offsets_count_code_points_and_ties_are_ordered_by_kind(cluttered):
    text = (
        "😀é Token: '"
        + "0f1e2d3c4b5a6978" * 2
        + "' token=short token=token: hidden-by-the-failed-match"
    )
    assert collect_secret_spans(cluttered([(1, text)])) == [
        (1, (("assign", 3, 43), ("hex", 11, 43), ("hex_entropy", 11, 43)))
    ]


def test_assignment_span_includes_name_but_min_length_applies_only_to_value(cluttered):
    docs = cluttered([(1, 'é "API_KEY" : "abc123" and password = abc12')])
    assert collect_secret_spans(docs) == [(1, (("assign", 3, 21),))]


def test_spans_match_brute_force_on_random_and_edge_case_texts(cluttered):
    rng = random.Random(4)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "\n",
        " ",
        "😀",
        "AKIA",
        "ZX81QW3E",
        "abc",
    ]
    fragments += ["deadbeef0451", "93c7A2", RANDOM_KEY[:13], RANDOM_KEY[13:]]
    rows = make_edge_case_documents() + [
        (doc_id, "".join(rng.choices(fragments, k=150))) for doc_id in range(200)
    ]
    expected = [(doc_id, compute_expected_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        *SECRET_PATTERNS,
        *(char_class.kind for char_class in CHARACTER_CLASSES),
    }
    assert Counter(collect_secret_spans(cluttered(rows), allow_list=[])) == Counter(
        expected
    )


def test_sliding_window_entropy_matches_brute_force(cluttered):
    rng = random.Random(5)
    values = [
        "".join(rng.choices("abcdef"[: 1 + size % 6], k=size))
        for size in (*range(1, 40), 3000)
    ]
    entropy = max_window_entropy(col("value"), "abcdef", 8)
    actual = dict(
        cluttered([(value,) for value in values], "value string")
        .select("value", entropy)
        .collect()
    )
    assert actual == {
        value: pytest.approx(compute_expected_peak_entropy(value, 8), abs=1e-8)
        for value in values
    }


def test_detects_short_and_single_case_random_keys(cluttered):
    base64 = string.ascii_letters + string.digits + "+/"
    base32 = string.ascii_uppercase + "234567"
    lower_alnum = string.ascii_lowercase + string.digits
    key_formats = [
        (base64, 22),
        ("0123456789ABCDEF", 24),
        (lower_alnum, 24),
        (lower_alnum, 32),
        (base32, 32),
    ]
    # Randomly generated test keys.
    rng = random.Random(7)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet, size in key_formats
        for _ in range(200)
    ]
    actual = collect_secret_spans(
        cluttered([(doc_id, f"use {key}== here") for doc_id, key in enumerate(keys)])
    )
    hits = Counter(
        doc_id // 200
        for doc_id, spans in actual
        if (4, 4 + len(keys[doc_id])) in {span[1:] for span in spans}
    )
    assert min(hits[format_index] for format_index in range(len(key_formats))) >= 196


@pytest.mark.parametrize("max_miss_rate", [0.001, 0.01, 0.3])
def test_threshold_matches_quantile_of_window_entropies(max_miss_rate):
    entropies = sorted(
        compute_expected_peak_entropy(value, 6) for value in product("abcd", repeat=6)
    )
    quantile = entropies[int(max_miss_rate * len(entropies))]
    assert quantile - 1e-5 < entropy_threshold(4, 6, max_miss_rate) < quantile


def test_does_not_flag_long_words_or_numbers(cluttered):
    assert collect_secret_spans(
        cluttered(
            [(1, "uncharacteristically 94001738562049183756 readTheWholeInputFile")]
        )
    ) == [(1, ())]


def test_detects_key_inside_low_entropy_padding(cluttered):
    assert collect_secret_spans(
        cluttered([(1, "z" * 500 + RANDOM_KEY + "z" * 500)])
    ) == [(1, (("base64_entropy", 0, 1032),))]


def test_allow_list_suppresses_entropy_spans_but_not_rule_matches(cluttered):
    allowed_values = [
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "QuickBrownFoxJumpsOverLazyDog",
    ]
    docs = cluttered(
        [(1, " ".join(allowed_values)), (2, f"secret={RANDOM_KEY}example")]
    )
    assert dict(collect_secret_spans(docs)) == {1: (), 2: (("assign", 0, 46),)}
    assert len(dict(collect_secret_spans(docs, allow_list=[]))[1]) == len(
        allowed_values
    )


def test_detects_every_secret_in_long_text(cluttered):
    text = "é passwd=hunter22;" * 30_000
    assert collect_secret_spans(cluttered([(1, text)])) == [
        (1, compute_expected_spans(text))
    ]


def test_empty_input_returns_no_rows(cluttered):
    assert collect_secret_spans(cluttered([])) == []


def test_sample_document_spans_match_brute_force(spark, sample_dir, sample_texts):
    actual = queries.secret_spans(spark, sample_dir).collect()
    assert len(actual) == len(sample_texts)
    for row in actual:
        spans = compute_expected_spans(sample_texts[row.doc_id], classes=[])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
