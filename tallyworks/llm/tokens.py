"""Encode batches of text as token ids using a ``tokenizers`` vocabulary.

Token ids are serialized as contiguous little-endian unsigned 32-bit integers.
"""

import string
import unicodedata
from collections.abc import Callable, Hashable
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Per-worker word cache limit, at about 150 bytes per entry. Frequent words tend to appear before the cache fills.
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_ENTRY_BYTES = 64
# Punctuation that starts a new token after a letter. Other punctuation may start a contraction or a special token.
_PUNCTUATION = ".,;:!?"
_NON_LETTER_SENTINEL = "\0"
_PROBE_TEXT = f"It's a\tTest,  this: Él ÜBER\r\nstraße!? ΟΔΟΣ. é ́x 世界 12.5 a.b., {string.punctuation} The end."


class _BoundedCache(dict):
    """A memoization cache that skips oversized results and stops adding entries once full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        result = self._compute(key)
        if len(self) < _MAX_CACHE_ENTRIES and len(result) <= _MAX_CACHE_ENTRY_BYTES:
            self[key] = result
        return result


class CachingEncoder:
    """An encoder that matches the tokenizer's output, without added special tokens, truncation or padding.

    Repeated words dominate tokenization time. If a probe text shows that the tokenizer ignores whitespace
    and case, results are cached per word so that each distinct word is tokenized only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words, self._letters = _BoundedCache(self._encode_word), _BoundedCache(
            self._spell_letter
        )
        self._mark_ids = pa.array(
            map(self._encode_whole, [*_PUNCTUATION, ""]), pa.binary()
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.by_word = all(
            token.content[0] in "<[" and token.content.split() == [token.content]
            for token in added_tokens
        )
        self.by_word = self.by_word and self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the serialized token ids of each text. ``texts`` must not contain nulls."""
        if not self.by_word:
            return pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._encode_forms(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_forms(self, forms: pa.StringArray) -> pa.BinaryArray:
        """Encode surface forms that contain no whitespace. "Word", "word" and "word," share one cache key."""
        punct_index = pc.index_in(
            pc.utf8_slice_codeunits(forms, -1), pa.array(list(_PUNCTUATION))
        )
        stripped = pc.if_else(
            punct_index.is_valid(), pc.utf8_slice_codeunits(forms, 0, -1), forms
        )
        last_chars = pc.utf8_slice_codeunits(stripped, -1)
        # Some letters, such as İ, end in a combining accent once normalized, which merges with the punctuation.
        letters = [
            char
            for char in last_chars.unique().to_pylist()
            if char.translate(self._letters) != _NON_LETTER_SENTINEL
        ]
        is_word = pc.and_(
            pc.utf8_is_alpha(stripped),
            pc.is_in(last_chars, pa.array(letters, pa.string())),
        )
        cache_keys = pc.if_else(
            is_word, pc.ascii_lower(stripped), forms
        ).dictionary_encode()
        words = cache_keys.dictionary.to_numpy(zero_copy_only=False)
        word_ids = pa.array(
            list(map(self._words.__getitem__, words)), pa.binary()
        ).take(cache_keys.indices)
        punct_ids = self._mark_ids.take(
            pc.if_else(is_word, punct_index, None).fill_null(len(_PUNCTUATION))
        )
        return pc.binary_join_element_wise(word_ids, punct_ids, b"")

    def _encode_whole(self, text: str) -> bytes:
        return _ids_to_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        """Encode a word. Purely alphabetic words need no pre-tokenization and are passed directly to the model."""
        normalized = word.translate(self._letters)
        if _NON_LETTER_SENTINEL in normalized or not unicodedata.is_normalized(
            "NFC", word
        ):
            return self._encode_whole(word)
        return _ids_to_bytes([token.id for token in self._model.tokenize(normalized)])

    def _spell_letter(self, code_point: int) -> str:
        """Return a character's normalized mid-word form, or the sentinel if the tokenizer treats it as a non-letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None or not chr(code_point).isalpha():
            return _NON_LETTER_SENTINEL
        (word, _), *rest = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(f"q{chr(code_point)}q")
        )
        return _NON_LETTER_SENTINEL if rest else word[1:-1]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> CachingEncoder:
    """Return the process-wide encoder, so that its word cache is reused across tasks."""
    return CachingEncoder(tokenizer_json)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
