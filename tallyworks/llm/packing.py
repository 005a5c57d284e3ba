"""Sequence packing that places similar documents in the same training sequence.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and mapped to a
Hilbert key. Documents are range-sorted by that key, concatenated and split into fixed-length sequences, so only
the final sequence needs padding.

Texts are tokenized once. The sort shuffles only keys and lengths, and breaks ties by ID, so duplicates with the
same key are spread across tasks. The result does not depend on partitioning.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from tallyworks.llm.batches import Batches, compute_histograms, map_batches
from tallyworks.llm.documents import text_or_empty
from tallyworks.llm.hilbert import hilbert_keys
from tallyworks.llm.tokens import ID_TYPE, shared_encoder
from tallyworks.operators.ordering import add_exclusive_prefix_sum
from tallyworks.sources.scratch import materialize

CURVE_DIMENSIONS = 4
# Longer documents are stored in chunks of this many tokens, so their pieces also split at chunk boundaries.
CHUNK_TOKENS = 1 << 16

_HASH_BITS = 10
_AXIS_BITS = 63 // CURVE_DIMENSIONS
# Knuth's multiplicative hash constant for 32-bit integers.
_GOLDEN_RATIO = np.uint32(2654435761)
_CHUNK_SCHEMA = (
    "doc_id bigint, curve_key bigint, doc_tokens bigint, chunk_start bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, sequence_length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    ``eos_id`` is appended to each document, and every token belongs to exactly one piece. A piece has ``doc_id``,
    its ``start`` and ``length`` within the document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that
    sequence (both contiguous from 0), the document's ``curve_key``, and its token ``ids`` as little-endian unsigned
    32-bit integers. ``tokenizer_json`` is the content of a ``tokenizers`` file.

    A null or empty text yields only ``eos_id``, and long texts span as many sequences as needed. Ties on the key are
    ordered by ID, nulls first. Duplicate rows are packed separately. Other columns are ignored, and empty input
    produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must have room for a token.")
    chunks = materialize(_tokenize(docs, tokenizer_json, eos_id), compression="zstd")
    sort_cols = ["curve_key", "doc_id", "chunk_no"]
    offsets = add_exclusive_prefix_sum(
        chunks.select(*sort_cols, "n_tokens"), sort_cols, "n_tokens", "first"
    ).select("chunk_no", "first")

    start = col("first")
    end = col("first") + col("n_tokens")
    sequence_ids = sequence(
        *(call_function("div", pos, lit(sequence_length)) for pos in (start, end - 1))
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(start, sequence_start)
    length = least(end, sequence_start + sequence_length) - piece_start
    byte_offset, n_bytes = (
        (n_tokens * ID_TYPE.itemsize).cast("int")
        for n_tokens in (piece_start - start, length)
    )
    return (
        chunks.join(offsets, "chunk_no")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            (col("chunk_start") + piece_start - start).alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            "curve_key",
            substring("ids", byte_offset + 1, n_bytes).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` before padding, and ordered ``pieces``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn("ids", rpad(token_ids, sequence_length * ID_TYPE.itemsize, padding))
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def compute_curve_keys(lengths: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Return each document's Hilbert key, given the concatenated ``token_ids`` and per-document ``lengths``.

    Token counts are square-root scaled and then rounded down, and the projection matrix contains only +1 and -1,
    so sums are exact and keys do not depend on batching. Each coordinate is approximately standard normal.
    """
    counts = compute_histograms(
        lengths, token_ids * _GOLDEN_RATIO >> 32 - _HASH_BITS, 1 << _HASH_BITS
    )
    vectors = np.floor(16 * np.sqrt(counts))
    random_bytes = np.frombuffer(
        shake_128(b"projection").digest(CURVE_DIMENSIONS << _HASH_BITS), np.uint8
    )
    points = vectors @ np.where(random_bytes % 2, 1.0, -1.0).reshape(
        -1, CURVE_DIMENSIONS
    )
    points /= np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_cube_points = (1 + points / np.sqrt(2 + points**2)) / 2
    return hilbert_keys(unit_cube_points * (1 << _AXIS_BITS), _AXIS_BITS)


def _tokenize(docs: DataFrame, tokenizer_json: str, eos_id: int) -> DataFrame:
    """Tokenize documents into chunks of token IDs. ``chunk_no`` is unique and increases within each document."""
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    chunk_bytes = CHUNK_TOKENS * ID_TYPE.itemsize

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            encoded = [
                ids + eos_bytes
                for ids in shared_encoder(broadcast_json.value)
                .encode(batch["text"])
                .to_pylist()
            ]
            lengths = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
            keys = compute_curve_keys(
                lengths, np.frombuffer(b"".join(encoded), ID_TYPE)
            )
            splits = [
                (row, offset)
                for row, ids in enumerate(encoded)
                for offset in range(0, len(ids), chunk_bytes)
            ]
            row_indices, byte_offsets = np.array(splits).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "curve_key": keys[row_indices],
                    "doc_tokens": lengths[row_indices],
                    "chunk_start": byte_offsets // ID_TYPE.itemsize,
                    "ids": [
                        encoded[row][offset : offset + chunk_bytes]
                        for row, offset in splits
                    ],
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_tokens = call_function("div", F.length("ids"), lit(ID_TYPE.itemsize))
    chunks = map_batches(texts, tokenize_batches, _CHUNK_SCHEMA)
    return chunks.withColumns(
        {"n_tokens": n_tokens, "chunk_no": monotonically_increasing_id()}
    )
