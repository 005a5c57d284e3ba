"""Small synthetic corpora for tests."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key doc line position positions n_lines kept_text words shingles hashes fingerprint score lang_pred spans "
    "start length offset ids first place n window _matched_row_key"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu re sa ti vo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with null, empty, blank and very long text, duplicate rows, and duplicate, null and extreme ids."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f"),
        (1004, "one"),
        (1005, "Two WORDS"),
        (
            1006,
            "ÉCOLE İstanbul ΟΔΟΣ 世界 😀 e\N{COMBINING ACUTE ACCENT} a\N{NO-BREAK SPACE}b \0 end",
        ),
        (1007, "\n".join(generate_text(seed, 30) for seed in range(5000, 6000))),
        *[(1008, generate_text(1008, 40))] * 3,
        (1009, generate_text(1009, 40)),
        (1009, generate_text(1010, 40)),
        (None, generate_text(1008, 40)),
        (None, generate_text(1011, 40)),
        (None, None),
        (-(2**63), "12345 !?"),
        (2**63 - 1, generate_text(1012, 5)),
    ]
