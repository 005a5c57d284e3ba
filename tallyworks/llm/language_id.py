"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed pseudo-random vector of +1 and -1. A trigram's vector is the product of its letter
vectors, each rotated by its position, and a text's vector is the sum over all its trigrams, including repeats.
A language's prototype is the sum of its text vectors, and a text is assigned to the prototype with the highest
cosine similarity. Training shuffles one vector per task and language; prediction needs no shuffle.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import shake_128
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tallyworks.llm.batches import Batches, map_batches

UNDETERMINED = "und"
DIMENSIONS = 1024
# Unrelated vectors have a cosine similarity of about 1 / sqrt(DIMENSIONS); the threshold is three times that.
MIN_SCORE = 0.1
# Prototypes are serialized with every task. A column with more distinct labels is not a language column.
MAX_LANGUAGES = 10_000

_GRAM = 3
_LETTER_BITS = sys.maxunicode.bit_length()
# Maximum number of 0/1 rows that can be summed in uint8 without overflow.
_ROWS_PER_SUM = 255


class LanguageProfiles(NamedTuple):
    """Sorted language labels and their unit-length prototype vectors."""

    languages: list[str]
    prototypes: np.ndarray


def train_profiles(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Train one prototype per ``lang`` by summing its ``text`` vectors. Skip rows with no label or no letters."""
    if dimensions < 64 or dimensions % 64:
        raise ValueError("The number of dimensions must be a positive multiple of 64.")

    def sum_by_language(batches: Batches) -> Batches:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for lang, vector in zip(
                batch["lang"].to_pylist(),
                encode_texts(batch["text"].to_pylist(), dimensions),
            ):
                if vector is not None:
                    sums[lang] += vector
        for lang, vector in sums.items():
            yield pa.record_batch(
                {
                    "lang": [lang] * dimensions,
                    "axis": np.arange(dimensions),
                    "value": vector,
                }
            )

    labelled = examples.select(col("lang").cast("string"), "text").dropna()
    language_vectors = (
        map_batches(labelled, sum_by_language, "lang string, axis bigint, value bigint")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("vector"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if language_vectors.num_rows > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} distinct values."
        )
    sums = (
        language_vectors["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguageProfiles(language_vectors["lang"].to_pylist(), _l2_normalize(sums))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row as a ``doc`` struct with ``lang_pred`` and a cosine similarity ``score`` clipped to [0, 1].

    Prediction uses the full text and no other columns. Texts that are null, empty or have no letters get ``und``
    with score 0, as do all texts if ``profiles`` has no languages. Ties go to the language that sorts first.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    languages, prototypes = profiles

    def classify(vector: np.ndarray | None) -> tuple[str, float]:
        if vector is None or not languages:
            return UNDETERMINED, 0.0
        similarities = (prototypes * _l2_normalize(vector)).sum(axis=1)
        return languages[similarities.argmax()], min(max(similarities.max(), 0.0), 1.0)

    def predict_languages(batches: Batches) -> Batches:
        for batch in batches:
            vectors = encode_texts(
                batch["doc"].field("text").to_pylist(), prototypes.shape[1]
            )
            predictions, scores = zip(*map(classify, vectors))
            yield pa.record_batch(
                {"doc": batch["doc"], "lang_pred": predictions, "score": scores}
            )

    schema = f"doc struct<{docs.schema.toDDL()}>, lang_pred string, score double"
    return map_batches(docs.select(struct("*").alias("doc")), predict_languages, schema)


def filter_by_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score`` for a trained language, unchanged.

    Texts with no letters are always dropped. If ``profiles`` has no languages, the rest cannot be scored and are kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(docs, profiles).filter(is_accepted).select("doc.*")


def encode_texts(
    texts: Sequence[str | None], dimensions: int
) -> Iterator[np.ndarray | None]:
    """Yield the hypervector of each text, or None if it has no letters.

    Encoding is case-insensitive, and separators between words collapse to a single space. Vectors are stored
    as packed bits, with a set bit representing -1, so multiplication reduces to XOR.
    """
    code_points = [
        np.frombuffer(f" {text or ''} ".encode("utf-32-le"), "<u4") for text in texts
    ]
    code_to_id, alphabet = _build_alphabet(np.concatenate(code_points))
    is_letter = np.array([letter.isalpha() for letter in alphabet])
    letter_vectors = np.stack(
        [letter_hypervector(letter, dimensions) for letter in alphabet]
    )
    rotations = [np.roll(letter_vectors, pos, axis=1) for pos in range(_GRAM)]
    for text_codes in code_points:
        letter_ids = code_to_id.take(text_codes)
        yield (
            _bundle_vectors(*_bind_trigrams(letter_ids, rotations))
            if is_letter.take(letter_ids).any()
            else None
        )


def letter_hypervector(letter: str, dimensions: int) -> np.ndarray:
    """Derive a letter's pseudo-random vector from a hash, so it is identical on all executors without a lookup."""
    return np.frombuffer(shake_128(letter.encode()).digest(dimensions // 8), np.uint8)


def _build_alphabet(code_points: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Return a lookup table from code point to ID, and the lowercase letter or mark for each ID. ID 0 is a space."""
    counts = np.bincount(code_points)
    letter_to_id = {" ": 0}
    code_to_id = np.zeros(len(counts), np.int64)
    for code in np.flatnonzero(counts):
        if unicodedata.category(chr(code))[0] in "LM":
            code_to_id[code] = letter_to_id.setdefault(
                chr(code).lower()[0], len(letter_to_id)
            )
    return code_to_id, list(letter_to_id)


def _bind_trigrams(
    letter_ids: np.ndarray, rotations: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector and occurrence count of each distinct trigram."""
    letter_ids = letter_ids[np.append(True, (letter_ids[1:] | letter_ids[:-1]) > 0)]
    n_trigrams = len(letter_ids) - _GRAM + 1
    trigrams = sum(
        letter_ids[pos : pos + n_trigrams] << pos * _LETTER_BITS for pos in range(_GRAM)
    )
    trigrams, counts = np.unique(trigrams, return_counts=True)
    trigram_vectors = 0
    for pos, vectors in enumerate(rotations):
        trigram_vectors ^= vectors.take(
            trigrams >> pos * _LETTER_BITS & (1 << _LETTER_BITS) - 1, axis=0
        )
    return trigram_vectors, counts


def _bundle_vectors(packed_vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the vectors, weighted by ``counts``. Counts are processed bit by bit so partial sums fit in uint8."""
    negative_counts = np.zeros(packed_vectors.shape[1] * 8, np.int64)
    for bit in range(int(counts.max()).bit_length()):
        rows = packed_vectors.compress(counts >> bit & 1, axis=0)
        for start in range(0, len(rows), _ROWS_PER_SUM):
            partial_sums = np.unpackbits(
                rows[start : start + _ROWS_PER_SUM], axis=1
            ).sum(axis=0, dtype=np.uint8)
            negative_counts += partial_sums.astype(np.int64) << bit
    return counts.sum() - 2 * negative_counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
