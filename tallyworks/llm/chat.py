"""Format conversations for fine-tuning, with attachments and a loss mask.

Turns are shuffled once. Very long conversations are split by turn number into blocks that are distributed across
tasks. Each task holds only one segment of a block in memory at a time, so conversations can be of any length.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import count, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, col, lit

from tallyworks.llm.batches import map_records
from tallyworks.llm.chat_parts import ConversationFlattener, Text, typed_part
from tallyworks.llm.chat_template import ChatTemplate
from tallyworks.llm.documents import text_or_empty
from tallyworks.operators.grouping import count_by, union_by_name
from tallyworks.operators.joins import join_aggregate
from tallyworks.sources.scratch import materialize

PARTS_SCHEMA = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"
_FORMATTED_SCHEMA = (
    "conv_id bigint, block bigint, segment int, n_turns int, text string, "
    "loss_spans array<struct<start bigint, end bigint>>, "
    "attachments array<struct<type string, uri string, start bigint, end bigint, n_tokens bigint>>, "
    "attachment_tokens bigint"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, attachment_tokens bigint"
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1000,
) -> DataFrame:
    """Render each conversation as ``text`` with ``loss_spans``, ordered ``attachments`` and ``attachment_tokens``.

    ``turns_df`` has ``conv_id``, ``turn`` and ``role``, plus ``text``, typed ``parts`` (see ``PARTS_SCHEMA``) or
    both, in which case the text comes first. Spans are end-exclusive code point offsets. The loss mask covers the
    text of the trained roles, excluding markers and placeholders. A conversation with more than ``segment_turns``
    turns is flagged ``is_split`` and split into rows of at most that many, sequenced by ``block`` and ``segment``.

    Null roles and texts are treated as empty, null parts are skipped, and texts are never truncated. Null turn
    numbers sort last. Turns with the same number are all kept, ordered by role and content. Turns with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.
    """

    def format_partition(records: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, block), block_turns in groupby(
            records, itemgetter("conv_id", "block")
        ):
            for segment, turns in zip(
                count(), iter(lambda: list(islice(block_turns, segment_turns)), [])
            ):
                yield {
                    "conv_id": conv_id,
                    "block": block,
                    "segment": segment,
                    **_flatten_turns(turns, template),
                }

    def column_or_null(name: str, column_type: str) -> Column:
        return (
            col(name)
            if name in turns_df.columns
            else lit(None).cast(column_type).alias(name)
        )

    def format_blocks(df: DataFrame, block: Column, is_split: bool) -> DataFrame:
        blocks_df = df.withColumn("block", block.cast("long")).repartition(
            "conv_id", "block"
        )
        sorted_df = blocks_df.sortWithinPartitions(
            "conv_id", "block", asc_nulls_last("turn"), "role", "text", "parts"
        )
        return map_records(sorted_df, format_partition, _FORMATTED_SCHEMA).withColumn(
            "is_split", lit(is_split)
        )

    content_cols = (
        text_or_empty("role").alias("role"),
        column_or_null("text", "string"),
        column_or_null("parts", PARTS_SCHEMA),
    )
    typed_df = turns_df.select(
        col("conv_id").cast("long"), col("turn").cast("long"), *content_cols
    )
    long_ids_df = materialize(
        count_by(typed_df, "conv_id").filter(col("n") > segment_turns)
    )
    short_df, long_df = (
        join_aggregate(typed_df, long_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    block_id = call_function("div", col("turn"), lit(segment_turns))
    return format_blocks(short_df, lit(0), is_split=False).union(
        format_blocks(long_df, block_id, is_split=True)
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted conversation and compute counts and digests for reconciliation with its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Partial digests cannot be merged, so all segments
    of a split conversation stream through one task. Other conversations are processed without a shuffle.
    """

    def audit_partition(records: Iterator[dict]) -> Iterator[dict]:
        for conv_id, segments in groupby(records, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_audit_segments(segments, template)}

    split_df = formatted_df.filter("is_split").repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "segment"
    )
    return union_by_name(
        map_records(df, audit_partition, _AUDIT_SCHEMA)
        for df in (formatted_df.filter("NOT is_split"), sorted_df)
    )


def _flatten_turns(turns: list[dict], template: ChatTemplate) -> dict:
    flattener = ConversationFlattener(template)
    for turn in turns:
        flattener.add_turn(
            turn["role"],
            [Text(turn["text"]), *map(typed_part, filter(None, turn["parts"] or []))],
        )
    return {
        "n_turns": len(turns),
        "text": flattener.text,
        "loss_spans": flattener.loss_spans,
        "attachments": flattener.attachments,
        "attachment_tokens": sum(
            attachment["n_tokens"] for attachment in flattener.attachments
        ),
    }


def _audit_segments(segments: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = dict.fromkeys(
        (
            "n_turns",
            "loss_chars",
            "formatted_chars",
            "n_attachments",
            "attachment_tokens",
        ),
        0,
    )
    for segment in segments:
        for role, text in template.parse(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_attachments"] += len(segment["attachments"])
        totals["attachment_tokens"] += segment["attachment_tokens"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
