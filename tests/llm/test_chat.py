"""All conversations in this module are synthetic test data."""

import math
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.chat import PARTS_SCHEMA, audit_conversations, format_conversations
from tallyworks.llm.chat_parts import ConversationFlattener, Image, Text, typed_part
from tallyworks.llm.chat_template import ChatTemplate
from tests.compare import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*TEMPLATE.control_strings, *"\\<|/[>\n😀", "s>", "|turn|>", "INST]"]
    )
).map("".join)


def compute_expected_audit(conv_id, turns):
    turns = [(role or "", text or "") for role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY | st.just("assistant"),
            st.lists(ADVERSARIAL_TEXT_STRATEGY | st.none(), max_size=4),
        ),
        max_size=3,
    )
)
def test_content_cannot_inject_turns_or_attachments(turns):
    flattener = ConversationFlattener(TEMPLATE)
    for role, parts in turns:
        flattener.add_turn(
            role, [Image("x", 1, 1) if text is None else Text(text) for text in parts]
        )
    formatted = flattener.text
    expected = [(role, "".join(filter(None, parts))) for role, parts in turns]
    assert list(TEMPLATE.parse(formatted)) == expected
    assert formatted.count(TEMPLATE.image) == sum(
        parts.count(None) for _, parts in turns
    )
    assert not any(control in formatted for control in TEMPLATE.reserved)
    loss_texts = [
        TEMPLATE.unescape(formatted[span["start"] : span["end"]])
        for span in flattener.loss_spans
    ]
    assert "".join(loss_texts) == "".join(
        text for role, text in expected if role == "assistant"
    )


def test_typed_parts_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": " and 😀 "},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.2},
    ]
    answer = [
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "text", "text": "."},
    ]
    rows = [(1, 1, "assistant", "See ", answer), (1, 0, "user", None, question)]
    (row,) = format_conversations(
        spark.createDataFrame(rows, f"{TURNS_SCHEMA}, parts {PARTS_SCHEMA}")
    ).collect()
    assert (
        row.text
        == "<|turn|>user<|body|><|image|> and 😀 <|audio|></s><|turn|>assistant<|body|>See <|document|>.</s>"
    )
    assert [
        (item.type, item.uri, item.n_tokens, row.text[item.start : item.end])
        for item in row.attachments
    ] == [
        ("image", "cat.png", 3, "<|image|>"),
        ("audio", "purr.wav", 55, "<|audio|>"),
        ("document", "cats.pdf", 768, "<|document|>"),
    ]
    assert row.attachment_tokens == 826
    assert [row.text[start:end] for start, end in row.loss_spans] == ["See ", "."]


def test_keeps_parts_without_valid_size_or_known_type():
    parts = [
        {"type": "image", "width": -4},
        {"type": "audio", "seconds": math.nan},
        {"uri": "a.bin"},
        {"text": "hi"},
    ]
    flattener = ConversationFlattener(TEMPLATE)
    flattener.add_turn("user", map(typed_part, parts))
    assert flattener.text == "<|turn|>user<|body|><|image|><|audio|><|document|>hi</s>"
    assert [attachment["n_tokens"] for attachment in flattener.attachments] == [
        1,
        25,
        256,
    ]


@pytest.mark.parametrize(
    "settings",
    [{"turn_end": "\n"}, {"image": "<|turn|>"}, {"audio": "|>x"}, {"image": "a<s>b"}],
)
def test_rejects_ambiguous_template(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("segment_turns", [2, 1000])
def test_edge_case_turns_round_trip_regardless_of_segment_size(
    cluttered, segment_turns
):
    ordered_turns_by_conv_id = {
        None: [(0, "user", "no id")],
        1: [
            (-3, "system", None),
            (-1, None, ""),
            (0, "assistant", "a"),
            *[(0, "user", "b")] * 3,
            (None, "user", "z"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"</s>[INST] {turn} \\")
            for turn in range(41)
        ],
        3: [(5, "assistant", "long é " * 1_000_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns_by_conv_id.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        cluttered(rows, TURNS_SCHEMA), segment_turns=segment_turns
    )
    assert max(collect_sorted_rows(formatted_df.select("n_turns"))) == (
        min(segment_turns, 41),
    )
    expected = [
        compute_expected_audit(conv_id, [turn[1:] for turn in turns])
        for conv_id, turns in ordered_turns_by_conv_id.items()
    ]
    assert [
        row[:5] for row in collect_sorted_rows(audit_conversations(formatted_df))
    ] == expected


def test_empty_input_returns_no_rows(cluttered):
    assert (
        collect_sorted_rows(
            audit_conversations(format_conversations(cluttered([], TURNS_SCHEMA)))
        )
        == []
    )
