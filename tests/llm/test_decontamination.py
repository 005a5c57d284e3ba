import math
import random
import re
from collections import Counter

import pytest

from tallyworks.llm import decontamination
from tallyworks.llm.decontamination import (
    MatchConfig,
    find_contamination,
    remove_contaminated,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import lower_ascii, make_edge_case_documents

BENCHMARK_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark question.
BENCHMARK_TEXT = "Which of the seven rivers runs past the old mill in Élan town?"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def runs(words, length):
    return (
        [
            words[start : start + length]
            for start in range(max(len(words) - length + 1, 1))
        ]
        if words
        else []
    )


def compute_expected_contamination(rows, items, config):
    windows = [
        (item_id, window)
        for item_id, text in items
        for window in runs(tokenize_words(text), config.window_words)
    ]
    for doc_id, text in rows:
        words, hit_positions, item_ids = tokenize_words(text), set(), set()
        vocabulary = set(words)
        for item_id, window in (
            pair for pair in windows if vocabulary.intersection(pair[1])
        ):
            shingles = runs(window, config.shingle_words)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[pos : pos + len(shingle)] == shingle
                    for pos, shingle in enumerate(shingles, start)
                )
                if n_matches >= math.ceil(config.min_containment * len(shingles)):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(hit_positions)
        ), tuple(sorted(item_ids - {None}))


def collect_contamination(docs, benchmark, config=MatchConfig()):
    for row in find_contamination(docs, benchmark, config).collect():
        hit_positions = tuple(
            pos for span in row.spans for pos in range(span.start, span.end)
        )
        yield row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids)


def test_flags_ten_word_overlap_but_not_nine(cluttered):
    rows = [
        (1, "So: WHICH of the seven rivers, runs-past the old mill!"),
        (2, "which of the seven rivers runs past the old"),
        (3, "the seven rivers runs past the old mill in élan town"),
        (4, f"{BENCHMARK_TEXT} and again {BENCHMARK_TEXT}"),
    ]
    docs = cluttered(rows)
    benchmark = cluttered([(7, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    actual = collect_sorted_rows(
        find_contamination(docs, benchmark).select("doc_id", "spans", "item_ids")
    )
    assert actual == [
        (1, [(1, 11)], [7]),
        (2, [], []),
        (3, [], []),
        (4, [(0, 13), (15, 28)], [7]),
    ]
    assert (
        collect_sorted_rows(remove_contaminated(docs, benchmark))
        == collect_sorted_rows(docs)[1:3]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("matching", "n_slots"),
    [(MatchConfig(), 1 << 21), (MatchConfig(), 1), (MatchConfig(8, 2, 0.5), 4)],
)
def test_hits_match_brute_force_regardless_of_filter_saturation(
    cluttered, monkeypatch, matching, n_slots
):
    monkeypatch.setattr(decontamination, "_FILTER_SLOTS", n_slots)
    rng = random.Random(2)

    def generate_random_text(n_words):
        return " ".join(rng.choices(["x", "y"], k=n_words))

    items = [
        (item_id, generate_random_text(length))
        for item_id, length in enumerate([4, 7, 9, 10, 11, 14, 25])
    ]
    items += [
        (20, "one"),
        (21, "two words"),
        (21, "end"),
        (22, items[5][1]),
        (None, "12345"),
        (23, None),
        (24, "?!"),
    ]
    rows = (
        make_edge_case_documents()
        + [(doc_id, generate_random_text(rng.randint(1, 60))) for doc_id in range(60)]
        + [(70, items[6][1])] * 2
    )
    actual = collect_contamination(
        cluttered(rows), cluttered(items * 2, BENCHMARK_SCHEMA), matching
    )
    assert Counter(actual) == Counter(
        compute_expected_contamination(rows, items, matching)
    )


def test_detects_contamination_at_end_of_long_text(cluttered):
    docs = cluttered([(1, "filler " * 200_000 + BENCHMARK_TEXT)])
    assert collect_sorted_rows(
        find_contamination(docs, cluttered([(7, BENCHMARK_TEXT)], BENCHMARK_SCHEMA))
    ) == [(1, 200_013, 13, [(200_000, 200_013)], [7])]


def test_handles_empty_corpus_or_benchmark(cluttered):
    assert (
        list(
            collect_contamination(
                cluttered([]), cluttered([(7, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert list(
        collect_contamination(
            cluttered([(1, BENCHMARK_TEXT)]), cluttered([], BENCHMARK_SCHEMA)
        )
    ) == [(1, 13, 0, (), ())]
