"""Line-level deduplication across documents, for content such as menus, footers and copied passages.

Duplicate detection shuffles each line's 128-bit hash and position rather than its text. Counts are partially
aggregated before the shuffle, and the join back to the lines is structured so that Spark can split skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from tallyworks.functions.text import lower_ascii
from tallyworks.llm.documents import bind, with_row_key, row_key, text_or_empty
from tallyworks.operators.joins import join_aggregate

_WHITESPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Return each row as a ``doc`` struct with its deduplicated ``kept_text``, ``n_lines`` and ``n_dropped``.

    Line comparison ignores leading and trailing whitespace and ASCII case. A line of at least ``min_chars``
    characters that appears under at least ``min_documents`` distinct IDs is removed from every document except
    the one with the lowest ID, which keeps all of its occurrences.

    A null or empty text counts as one empty line and is returned unchanged. Rows that share an ID count as one
    document, but each gets an output row. Rows with a null ID have duplicate lines removed, but do not count
    toward ``min_documents``. Texts are never truncated, and empty input produces empty output.
    """
    duplicates = _find_duplicate_positions(docs, min_documents, min_chars)
    drop_positions = coalesce("positions", array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    lines = split(text_or_empty("doc.text"), "\n")
    return join_aggregate(with_row_key(docs), duplicates, ["row_key"], "left").select(
        "doc",
        when(size(drop_positions) > 0, bind(lines, rebuild_text))
        .otherwise(col("doc.text"))
        .alias("kept_text"),
        size(lines).cast("long").alias("n_lines"),
        size(drop_positions).cast("long").alias("n_dropped"),
    )


def remove_duplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Replace each row's ``text`` with the output of ``dedup_lines``, and recompute ``n_chars`` if present."""
    doc = col("doc").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        dedup_lines(docs, min_documents, min_chars)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _find_duplicate_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    trimmed_line = btrim("line", lit(_WHITESPACE))
    lines = (
        docs.select(row_key(), "doc_id", "text")
        .select(
            "row_key",
            "doc_id",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .filter(length(trimmed_line) >= min_chars)
        .select(
            "row_key",
            "doc_id",
            "position",
            unhex(md5(lower_ascii(trimmed_line))).alias("line_hash"),
        )
    )
    duplicate_hashes = (
        lines.groupBy("line_hash")
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("owner"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    return (
        join_aggregate(lines, duplicate_hashes, ["line_hash"])
        .filter(~col("doc_id").eqNullSafe(col("owner")))
        .groupBy("row_key")
        .agg(collect_set("position").alias("positions"))
    )
