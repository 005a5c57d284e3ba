import random
from collections import Counter, defaultdict

import pytest

from tallyworks.llm.line_dedup import dedup_lines, remove_duplicate_lines
from tests.compare import collect_sorted_rows
from tests.llm.corpus import lower_ascii, make_edge_case_documents, generate_text


def compute_expected_line_dedup(rows, min_documents):
    def normalise(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= 10:
                doc_ids_by_line[normalise(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(doc_ids := doc_ids_by_line[normalise(line)]) < min_documents
            or doc_id == min(doc_ids)
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def report(docs, **options):
    return collect_sorted_rows(
        dedup_lines(docs, **options).select(
            "doc.doc_id", "kept_text", "n_lines", "n_dropped"
        )
    )


def test_keeps_line_in_lowest_doc_id_and_normalises_only_ascii(cluttered):
    rows = [
        (1, "Ten chars!\nTen chars!\nnine char\nÉcole primaire\n😀😀😀😀😀😀😀😀😀"),
        (
            2,
            "first\n \tTEN CHARS!\r\nnine char\nécole primaire\n😀😀😀😀😀😀😀😀😀\nten chars!\n",
        ),
        (3, "ten chars!"),
    ]
    assert report(cluttered(rows)) == [
        (1, rows[0][1], 5, 0),
        (2, "first\nnine char\nécole primaire\n😀😀😀😀😀😀😀😀😀\n", 7, 2),
        (3, "", 1, 1),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("min_documents", [2, 4])
def test_dedup_matches_brute_force_on_edge_cases_and_hot_key(cluttered, min_documents):
    rng = random.Random(0)
    line_pool = [generate_text(seed, 3) for seed in range(300)] + [
        "Accept all cookies"
    ] * 150
    rows = make_edge_case_documents() + [
        (doc_id, "\n".join(rng.choices(line_pool, k=6))) for doc_id in range(150)
    ]
    assert Counter(report(cluttered(rows), min_documents=min_documents)) == Counter(
        compute_expected_line_dedup(rows, min_documents)
    )


def test_remove_duplicate_lines_preserves_columns_and_recomputes_n_chars(cluttered):
    rows = [(1, "shared footer", 13), (2, "own\nshared footer", 17), (3, None, None)]
    docs = cluttered(rows, "doc_id bigint, text string, n_chars bigint")
    cleaned_df = remove_duplicate_lines(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert [row[:3] for row in collect_sorted_rows(cleaned_df)] == [
        rows[0],
        (2, "own", 3),
        rows[2],
    ]
    assert {value for row in collect_sorted_rows(cleaned_df) for value in row[3:]} == {
        "extra"
    }


def test_empty_input_returns_no_rows(cluttered):
    assert report(cluttered([])) == []
