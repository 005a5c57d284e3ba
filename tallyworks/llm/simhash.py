"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are scanned once. Fingerprints are deduplicated before the search, so groups of exact duplicates can be
arbitrarily large. Distinct fingerprints are linked by ``pigeonring`` and grouped into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tallyworks.functions.text import lower_ascii
from tallyworks.llm.batches import Batches, compute_histograms, map_batches
from tallyworks.llm.documents import with_row_key, row_key, text_or_empty, word_ngrams
from tallyworks.llm.pigeonring import PigeonringConfig, link_fingerprints
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import join_aggregate
from tallyworks.operators.ordering import top_k_rows
from tallyworks.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint_documents(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id`` and SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A fingerprint bit is set if it is set
    in the XXH64 hashes of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_size`` words is a single shingle, and null, empty or blank text has fingerprint 0.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", pa.array(_bitwise_majority(batch["hashes"]))
            )

    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(_WORD_PATTERN), 0)
    hashes = transform(
        word_ngrams(words, shingle_size), lambda shingle: xxhash64(shingle)
    )
    hashed = docs.select(row_key(), col("doc_id").cast("long"), hashes.alias("hashes"))
    return map_batches(
        hashed,
        compute_fingerprints,
        "row_key string, doc_id bigint, fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Rows whose fingerprints differ in at most ``config.max_distance`` bits are grouped transitively, so all
    texts without words form one group. Duplicate rows each produce an output row. Rows with a null id are
    grouped normally, and a group with only null ids has a null ``component_id``. Other columns are ignored,
    texts are never truncated, and empty input produces empty output.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_size))
    grouped = fingerprints.join(
        _select_group_representatives(fingerprints, config), "fingerprint"
    )
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` group, choosing the lowest id (nulls last)."""
    representatives = _select_group_representatives(
        materialize(fingerprint_documents(docs, shingle_size)), config
    )
    representative_keys = representatives.filter("leads").select("leader.row_key")
    distinct_docs = top_k_rows(with_row_key(docs), ["row_key"], 1, within=["row_key"])
    return distinct_docs.join(representative_keys, "row_key", "left_semi").select(
        "doc.*"
    )


def _select_group_representatives(
    fingerprints: DataFrame, config: PigeonringConfig
) -> DataFrame:
    """Map each distinct fingerprint to its group's representative row (``leader``); ``leads`` flags that row's own."""
    sort_key = struct(col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct, config)
    ).withColumnRenamed("id", "fingerprint")
    members = distinct.join(components, "fingerprint", "left").withColumn(
        "group_id", coalesce("group_id", "fingerprint")
    )
    joined = join_aggregate(
        members,
        members.groupBy("group_id").agg(F.min("first").alias("leader")),
        ["group_id"],
    )
    return materialize(
        joined.select(
            "fingerprint", "leader", (col("first") == col("leader")).alias("leads")
        )
    )


def _bitwise_majority(hashes: pa.ListArray) -> np.ndarray:
    """Return the bitwise majority of each list, counting set bits with one histogram per byte position."""
    lengths = hashes.value_lengths().to_numpy()
    octets = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    bit_counts = np.hstack(
        [compute_histograms(lengths, octet, 256) @ _BYTE_TO_BITS for octet in octets.T]
    )
    return np.packbits(2 * bit_counts > lengths[:, None], axis=1).view(np.int64).ravel()
