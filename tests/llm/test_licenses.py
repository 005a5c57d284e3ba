import random
import re
from itertools import combinations, product

import pytest

from tallyworks.llm import queries
from tallyworks.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyworks.llm.licenses import ROWS_PER_BAND, plan_bands, scan_licenses
from tallyworks.llm.tables import read_input
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_documents, generate_text

SAMPLE_NOTICES = {
    "All rights reserved": "All-Rights-Reserved",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
}


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def containment(template_words, words):
    template_bigrams = set(zip(template_words, template_words[1:]))
    return len(template_bigrams.intersection(zip(words, words[1:]))) / len(
        template_bigrams
    )


@pytest.mark.parametrize("n_shingles", [2, 3, 5, 10, 11, 14, 15, 19, 20])
def test_planned_similarity_holds_for_all_corruptions_and_alignments(n_shingles):
    min_matches, width, similarity, _ = plan_bands(n_shingles, 0.8, 0.001)
    for corrupted_positions in combinations(
        range(n_shingles), n_shingles - min_matches
    ):
        for offset in range(width // 2):
            starts = range(offset, n_shingles - width + 1, width // 2)
            min_mismatches = min(
                sum(start <= pos < start + width for pos in corrupted_positions)
                for start in starts
            )
            assert (width - min_mismatches) / (width + min_mismatches) >= similarity


@pytest.mark.parametrize("min_containment", [0.51, 0.8, 1])
def test_band_plan_bounds_miss_rate_for_all_lengths(min_containment):
    for n_shingles in range(2, 400):
        plan = plan_bands(n_shingles, min_containment, 0.001)
        assert (1 - plan.similarity**ROWS_PER_BAND) ** plan.n_bands <= 0.001


def test_identifies_every_template_at_every_alignment(cluttered):
    rows, expected = [], []
    for template_id, template in enumerate(TEMPLATES):
        for offset in range(5):
            doc_id = len(rows)
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, offset)}\n# {template.text.upper()} {generate_text(doc_id, offset % 2 * 30)}",
                )
            )
            expected.append(
                (
                    doc_id,
                    template.license,
                    template_id,
                    offset,
                    offset + len(tokenize_words(template.text)),
                    1.0,
                )
            )
    assert (
        collect_sorted_rows(scan_licenses(cluttered(rows + make_edge_case_documents())))
        == expected
    )


def test_edited_notices_match_iff_containment_meets_threshold(cluttered):
    # Deliberately corrupted copies of a synthetic notice.
    rng = random.Random(6)
    notice = [f"term{i}" for i in range(61)]
    rows = []
    expected = {}
    for doc_id in range(400):
        corrupted_positions = set(rng.sample(range(len(notice)), rng.randint(1, 9)))
        words = [
            "other" if pos in corrupted_positions else word
            for pos, word in enumerate(notice)
        ]
        words.insert(rng.randrange(len(words)), "added" * (doc_id % 2))
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, doc_id % 17),
                        *words,
                        generate_text(doc_id, 9),
                    ]
                ),
            )
        )
        if (score := containment(notice, tokenize_words(rows[-1][1]))) >= 0.8:
            expected[doc_id] = score
    matches_df = scan_licenses(
        cluttered(rows), [LicenseTemplate("Made-Up", " ".join(notice))]
    )
    assert 100 < len(expected) < 300
    assert collect_sorted_rows(matches_df.select("doc_id", "containment")) == sorted(
        expected.items()
    )


def test_scattered_shingles_do_not_match(cluttered):
    text = f" {generate_text(1, 20)} ".join(
        ["released under", "under the", "the MIT", "MIT license", "all rights"]
    )
    assert collect_sorted_rows(scan_licenses(cluttered([(1, text)]))) == []


def test_handles_adjacent_notices_duplicate_rows_and_long_text(cluttered):
    adjacent_notices = "All rights reserved. Released under the MIT License."
    rows = [
        (1, adjacent_notices),
        (1, adjacent_notices),
        (None, "all rights reserved"),
        (2, "word " * 200_000 + "All rights reserved"),
    ]
    assert collect_sorted_rows(
        scan_licenses(cluttered(rows)).select("doc_id", "license", "start")
    ) == [
        (None, "All-Rights-Reserved", 0),
        (1, "All-Rights-Reserved", 0),
        (1, "MIT", 3),
        (2, "All-Rights-Reserved", 200_000),
    ]


def test_detects_every_pair_of_adjacent_notices_with_exact_spans(cluttered):
    rows, expected = [], []
    for doc_id, pair in enumerate(product(enumerate(TEMPLATES), repeat=2)):
        end = doc_id % 4
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, end),
                        *(template.text for _, template in pair),
                    ]
                ),
            )
        )
        for template_id, template in pair:
            start = end
            end = end + len(tokenize_words(template.text))
            expected.append((doc_id, template.license, template_id, start, end, 1.0))
    assert sorted(collect_sorted_rows(scan_licenses(cluttered(rows)))) == sorted(
        expected
    )


def test_edited_notice_has_exact_span_and_preserves_adjacent_matches(cluttered):
    # Deliberately shortened, lengthened and reordered copies of a synthetic notice.
    notice = [f"term{i}" for i in range(61)]
    short_template = TEMPLATES[0]
    variants = [
        notice[6:],
        notice[:-6],
        notice[:30] + notice[36:],
        [*notice[:30], *["added"] * 6, *notice[30:]],
    ]
    variants.append(notice[-8:] + notice[8:-8] + notice[:8])
    rows = [
        (doc_id, " ".join([short_template.text, *words, short_template.text]))
        for doc_id, words in enumerate(variants)
    ]
    matches_df = scan_licenses(
        cluttered(rows), [short_template, LicenseTemplate("Made-Up", " ".join(notice))]
    )
    assert collect_sorted_rows(
        matches_df.select("doc_id", "start", "end", "containment")
    ) == [
        (doc_id, *match)
        for doc_id, words in enumerate(variants)
        for match in [
            (0, 3, 1),
            (3, len(words) + 3, containment(notice, words)),
            (len(words) + 3, len(words) + 6, 1),
        ]
    ]


def test_dropped_match_does_not_suppress_other_matches(cluttered):
    # Synthetic notices. The middle one overlaps the other two.
    words = [f"term{i}" for i in range(30)]
    notices = {"Long": words[:16], "Middle": words[14:26], "Short": words[24:]}
    templates = [
        LicenseTemplate(name, " ".join(notice)) for name, notice in notices.items()
    ]
    matches_df = scan_licenses(cluttered([(1, " ".join(words))]), templates)
    assert collect_sorted_rows(matches_df.select("license", "start", "end")) == [
        ("Long", 0, 16),
        ("Short", 24, 30),
    ]


def test_empty_input_returns_no_rows(cluttered):
    assert collect_sorted_rows(scan_licenses(cluttered([]))) == []


@pytest.mark.parametrize(
    "templates",
    [
        [],
        [LicenseTemplate("Short", "two words")],
        [LicenseTemplate("Long", "word " * 300_000)],
    ],
)
def test_rejects_invalid_templates(cluttered, templates):
    with pytest.raises(ValueError):
        scan_licenses(cluttered([]), templates)


def test_sample_document_notices_match_substring_search(spark, larger_sample_dir):
    rows = (
        read_input(spark, larger_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, license_id)
        for doc_id, text in rows
        for notice, license_id in SAMPLE_NOTICES.items()
        if " ".join(tokenize_words(notice)) in " ".join(tokenize_words(text))
    }
    actual = queries.license_notices(spark, larger_sample_dir).collect()
    assert (
        expected
        and {(row.doc_id, row.license) for row in actual if row.containment == 1}
        == expected
    )
