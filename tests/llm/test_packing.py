import os
import sys
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.hilbert import hilbert_keys
from tallyworks.llm.packing import CHUNK_TOKENS, assemble_sequences, pack_documents
from tallyworks.llm.tables import read_tokenizer
from tallyworks.llm.tokens import ID_TYPE, CachingEncoder
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_documents, generate_text

VOCABULARY = read_tokenizer()
TOKENIZER = Tokenizer.from_str(VOCABULARY)
ENCODER = CachingEncoder(VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\v\x1c\xa0.,!?;:'",
    *"'s 'LL it The ΟΣ İ é 7 <|endoftext|> <|ENDOFTEXT|>".split(),
    "\u0301",
    "\u0338",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


def sort_and_validate_segments(segments, sequence_length):
    """Return the segments sorted by position, asserting that they fill the sequences without gaps or overlaps."""
    segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length
    return segments


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=2,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    assert ENCODER.by_word
    assert [
        unpack_token_ids(ids) for ids in ENCODER.encode(pa.array(texts)[1:]).to_pylist()
    ] == list(map(ids_of, texts[1:]))


def test_encoding_matches_tokenizer_for_every_character_before_full_stop():
    characters = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    texts = [
        f"J{char}."
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    assert [
        unpack_token_ids(ids) for ids in ENCODER.encode(pa.array(texts)).to_pylist()
    ] == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    text = "Two  Words.\n"
    packed_ids = CachingEncoder(tokenizer_json).encode(pa.array([text]))[0].as_py()
    assert (
        unpack_token_ids(packed_ids)
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_segments_reconstruct_every_document_and_fill_sequences(cluttered):
    rows = (
        make_edge_case_documents()
        + [(1, "a " * (CHUNK_TOKENS + 5))] * 2
        + [(doc_id, "the same") for doc_id in range(2, 60)]
    )
    segments_df = pack_documents(cluttered(rows), VOCABULARY, sequence_length=500)
    documents = []
    for segment in sort_and_validate_segments(segments_df.collect(), 500):
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            documents[-1][0],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(unpack_token_ids(segment.ids))
    expected = [
        (doc_id, len(ids_of(text)) + 1, (*ids_of(text), 1)) for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in documents
    ) == Counter(expected)

    sequences = (
        assemble_sequences(segments_df, 500, pad_id=9).orderBy("sequence_id").collect()
    )
    token_stream = [token for *_, ids in documents for token in ids]
    assert unpack_token_ids(b"".join(row.ids for row in sequences)) == token_stream + [
        9
    ] * (-len(token_stream) % 500)
    assert sum(row.n_tokens for row in sequences) == len(token_stream)


def test_packs_similar_documents_together_regardless_of_partitioning(cluttered):
    topics = [
        generate_text(topic, 300, syllables)
        for topic, syllables in enumerate(["ka lo mi", "sch ung tz", "да не по"])
    ]
    docs = cluttered(
        [
            (doc_id, f"{topics[doc_id % 3]} {generate_text(doc_id, 2)}")
            for doc_id in range(90)
        ]
    )
    segments = sort_and_validate_segments(
        pack_documents(docs, VOCABULARY).collect(), 2048
    )
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )
    assert np.count_nonzero(np.diff([segment.doc_id % 3 for segment in segments])) <= 8
    assert collect_sorted_rows(pack_documents(docs.coalesce(1), VOCABULARY)) == sorted(
        segments
    )


def test_empty_input_returns_no_rows(cluttered):
    assert (
        collect_sorted_rows(
            assemble_sequences(pack_documents(cluttered([]), VOCABULARY))
        )
        == []
    )


def test_sample_document_checksums_cover_each_token_once(
    spark, sample_dir, sample_texts
):
    token_counts = defaultdict(int)
    for segment in sort_and_validate_segments(
        queries.packed_pieces(spark, sample_dir).collect(), 2048
    ):
        ids = np.array([*ids_of(sample_texts[segment.doc_id]), 1], ID_TYPE)
        assert (segment.start, segment.doc_tokens) == (
            token_counts[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.start : segment.start + segment.length].tobytes()
        )
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text in sample_texts.items()
    }
