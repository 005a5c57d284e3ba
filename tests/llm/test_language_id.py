import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tallyworks.llm import language_id, queries
from tallyworks.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_profiles,
    letter_hypervector,
    encode_texts,
)
from tallyworks.llm.tables import read_input
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_documents, generate_text

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Three synthetic test languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi nu re sa ti vo",
    "bb": "sch ung ver ach ein tz",
    "cc": "да не по ст ов ий",
}


def generate_labelled_docs(doc_ids, n_words):
    languages = list(SYLLABLES_BY_LANGUAGE)
    return [
        (
            doc_id,
            generate_text(
                doc_id, n_words, SYLLABLES_BY_LANGUAGE[languages[doc_id % 3]]
            ),
            languages[doc_id % 3],
        )
        for doc_id in doc_ids
    ]


@pytest.fixture
def profiles(cluttered):
    invalid_rows = [(90, None, "dd"), (91, "123", "dd"), (92, "no label", None)]
    return train_profiles(
        cluttered(
            generate_labelled_docs(range(30), 80) + invalid_rows, LABELLED_DOCS_SCHEMA
        )
    )


def collect_predictions(docs, profiles):
    return collect_sorted_rows(
        identify_languages(docs, profiles).select(
            "doc.doc_id", "doc.text", "lang_pred", "score"
        )
    )


@pytest.mark.parametrize(
    "text", ["a", "Ab,  ÉB! 12 ab", generate_text(1, 900, "a b c d e f g h i j k ж")]
)
def test_encoding_sums_trigram_products_of_rotated_letter_vectors(text):
    def encode_letter(char, position):
        return np.roll(
            1 - 2 * np.unpackbits(letter_hypervector(char, 128)).astype(int),
            8 * position,
        )

    normalised = f" {' '.join(''.join(char if char.isalpha() else ' ' for char in text.lower()).split())} "
    trigrams = [normalised[start : start + 3] for start in range(len(normalised) - 2)]
    expected = sum(
        encode_letter(a, 0) * encode_letter(b, 1) * encode_letter(c, 2)
        for a, b, c in trigrams
    )
    assert (
        list(encode_texts(["other words", text], 128))[1].tolist() == expected.tolist()
    )


def test_identifies_language_of_unseen_short_texts(cluttered, profiles):
    unseen_rows = generate_labelled_docs(range(100, 160), 4)
    assert profiles.languages == ["aa", "bb", "cc"]
    assert [
        row[:3]
        for row in collect_predictions(
            cluttered([row[:2] for row in unseen_rows]), profiles
        )
    ] == unseen_rows


def test_edge_case_rows_get_predictions_and_only_texts_without_letters_are_undetermined(
    cluttered, profiles
):
    docs = cluttered(make_edge_case_documents())
    predictions = collect_predictions(docs, profiles)
    assert [row[:2] for row in predictions] == collect_sorted_rows(
        docs.select("doc_id", "text")
    )
    for _, text, language, score in predictions:
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (language != "und")


def test_detects_language_at_end_of_long_text(cluttered, profiles):
    assert (
        collect_predictions(
            cluttered(
                [
                    (
                        1,
                        "0 " * 3_000_000
                        + generate_text(1, 9, SYLLABLES_BY_LANGUAGE["cc"]),
                    )
                ]
            ),
            profiles,
        )[0][2]
        == "cc"
    )


def test_predicts_dominant_language_despite_short_foreign_passage(cluttered, profiles):
    body = generate_text(1, 170_000, SYLLABLES_BY_LANGUAGE["cc"])
    passage = generate_text(2, 1_700, SYLLABLES_BY_LANGUAGE["aa"])
    predictions = collect_predictions(
        cluttered([(1, f"{body} {passage}"), (2, f"{passage} {body}")]), profiles
    )
    assert len(body) > 1_000_000
    assert [row[2:] for row in predictions] == [("cc", pytest.approx(1, abs=0.05))] * 2


def test_breaks_ties_alphabetically(cluttered):
    docs = cluttered(
        [(1, "same words", "zz"), (2, "same words", "mm")], LABELLED_DOCS_SCHEMA
    )
    assert [row[2] for row in collect_predictions(docs, train_profiles(docs))] == [
        "mm",
        "mm",
    ]


def test_filter_drops_unknown_scripts_and_texts_without_letters(cluttered, profiles):
    docs = cluttered(
        [
            (1, generate_text(1, 20)),
            (2, generate_text(2, 50, "γα λο μι νυ")),
            (3, "42"),
            (4, None),
        ]
    )
    assert (
        collect_sorted_rows(filter_by_language(docs, profiles))
        == collect_sorted_rows(docs)[:1]
    )


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(cluttered):
    empty_profiles = train_profiles(cluttered([], LABELLED_DOCS_SCHEMA))
    docs = cluttered([(1, "words"), (2, "42")])
    assert [row[2:] for row in collect_predictions(docs, empty_profiles)] == [
        ("und", 0.0)
    ] * 2
    assert (
        collect_sorted_rows(filter_by_language(docs, empty_profiles))
        == collect_sorted_rows(docs)[:1]
    )
    assert collect_predictions(cluttered([]), empty_profiles) == []


def test_too_many_labels_raise_instead_of_truncating(cluttered, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="distinct values"):
        train_profiles(
            cluttered(generate_labelled_docs(range(3), 5), LABELLED_DOCS_SCHEMA)
        )


def test_accuracy_on_held_out_sample_documents(spark, larger_sample_dir):
    labelled_df = read_input(spark, larger_sample_dir, "documents")
    predictions = (
        queries.predicted_languages(spark, larger_sample_dir)
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    relabelled = when(crc32(col("doc_id").cast("string")) % 5 == 0, "xx").otherwise(
        col("lang")
    )
    docs = read_input(spark, sample_dir, "documents").withColumn("lang", relabelled)
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    actual_df, expected_df = (
        queries.predicted_languages(spark, input_dir)
        for input_dir in (tmp_path, sample_dir)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
