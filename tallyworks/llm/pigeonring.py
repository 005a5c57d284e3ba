"""Exact Hamming distance join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is
a starting segment from which every chain of l consecutive segments differs in at most l * d / m bits. Most
segments in such a chain match exactly, and each choice of segments allowed to differ defines a *probe*:
fingerprints share a bucket only if they match on the rest of the chain. Within a bucket, candidate pairs that
exceed the chain's distance budgets are pruned, and the rest are verified against the full Hamming distance.

Near duplicates skew the bucket sizes. Members of a bucket differ only in the bits outside its key, so an
oversized bucket is split recursively by building a new ring over those free bits. Splitting loses no matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, sequence, size

from tallyworks.functions.ranges import integer_array, bucketize
from tallyworks.llm.batches import Batches, map_batches
from tallyworks.operators.components import EDGE_SCHEMA, star_edges
from tallyworks.operators.grouping import count_by, union_by_name
from tallyworks.sources.scratch import materialize

_BUCKET_KEYS = ["probe", "bucket"]
_EDGE_BATCH_SIZE = 1_000_000


class Probe(NamedTuple):
    """Bit masks for a probe's bucket key (``fixed``) and for each prefix of its chain (``prefixes``)."""

    fixed: int
    prefixes: list[int]


@dataclass(frozen=True)
class PigeonringConfig:
    """Settings for finding pairs within ``max_distance`` bits. The other fields affect only performance.

    By default, each fingerprint is assigned to 24 buckets with 32-bit keys. Above a few billion distinct
    fingerprints, a ``chain_length`` of 7 (56 buckets with 40-bit keys) is cheaper.
    """

    max_distance: int = 3
    n_segments: int = 8
    chain_length: int = 5
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.n_segments
            and 1 <= self.chain_length <= self.n_segments
        ):
            raise ValueError(
                "A ring needs more segments than differing bits, and a chain that fits into it."
            )
        if self.bucket_size < 2 ** (self.n_segments - 1):
            raise ValueError(
                "A bucket this small may have too few free bits to be split into that many segments."
            )

    @property
    def budgets(self) -> list[int]:
        """The maximum Hamming distance allowed for each chain prefix, shortest prefix first."""
        return [
            length * self.max_distance // self.n_segments
            for length in range(1, self.chain_length + 1)
        ]

    def probes(self, fixed_mask: int = 0) -> Iterator[Probe]:
        """Yield probes that together cover every pair within ``max_distance`` that matches on ``fixed_mask``."""
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        boundaries = [
            len(free_bits) * i // self.n_segments for i in range(self.n_segments + 1)
        ]
        segments = [
            sum(free_bits[start:end]) for start, end in zip(boundaries, boundaries[1:])
        ]
        for start in range(self.n_segments):
            chain = (segments * 2)[start : start + self.chain_length]
            for wildcards in combinations(range(self.chain_length), self.budgets[-1]):
                if all(
                    n_mismatches <= self.budgets[index]
                    for n_mismatches, index in enumerate(wildcards, 1)
                ):
                    match_mask = sum(
                        segment
                        for index, segment in enumerate(chain)
                        if index not in wildcards
                    )
                    yield Probe(fixed_mask | match_mask, list(accumulate(chain)))


def link_fingerprints(fingerprints: DataFrame, config: PigeonringConfig) -> DataFrame:
    """Return edges ``(id, group_id)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Only the ids of probes with
    oversized buckets are collected to the driver; the maximum number of probes depends only on ``config``.
    """
    members, parent_masks, edge_dfs = (
        fingerprints.select("fingerprint", lit(0).alias("parent")),
        [0],
        [],
    )
    while parent_masks:
        probes = [
            probe for fixed_mask in parent_masks for probe in config.probes(fixed_mask)
        ]
        entries = _assign_buckets(members, probes, len(probes) // len(parent_masks))
        oversized = materialize(
            count_by(entries, *_BUCKET_KEYS)
            .filter(col("n") > config.bucket_size)
            .hint("rebalance")
        )
        probe_ids = sorted(
            probe_id for (probe_id,) in oversized.select("probe").distinct().collect()
        )
        parent_masks = [probes[probe_id].fixed for probe_id in probe_ids]
        if parent_masks:
            parent = bucketize(col("probe"), probe_ids[1:]).alias("parent")
            members = entries.join(oversized, _BUCKET_KEYS, "left_semi").select(
                "fingerprint", parent
            )
            entries = entries.join(oversized, _BUCKET_KEYS, "left_anti")
        edge_dfs.append(_link_within_buckets(entries, probes, config))
    return union_by_name(edge_dfs)


def _assign_buckets(
    members: DataFrame, probes: Sequence[Probe], probes_per_parent: int
) -> DataFrame:
    """Assign each member a ``bucket`` for every ``probe`` of its parent. A parent's probe ids are consecutive."""
    masks = integer_array(
        np.array([probe.fixed for probe in probes], np.uint64).view(np.int64)
    )
    first_id = col("parent") * probes_per_parent
    exploded = members.select(
        "fingerprint",
        explode(sequence(first_id, first_id + probes_per_parent - 1)).alias("probe"),
    )
    return exploded.withColumn(
        "bucket", col("fingerprint").bitwiseAND(masks[col("probe")])
    )


def _link_within_buckets(
    entries: DataFrame, probes: Sequence[Probe], config: PigeonringConfig
) -> DataFrame:
    prefixes = np.array([probe.prefixes for probe in probes], np.uint64)

    def build_edges(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            chains = np.repeat(prefixes[batch["probe"].to_numpy()], sizes, axis=0)
            edges = np.empty((2, 0), np.int64)
            for pairs in _find_close_pairs(
                batch["members"].flatten().to_numpy(), sizes, chains, config
            ):
                edges = np.hstack([edges, pairs])
                if edges.shape[1] > _EDGE_BATCH_SIZE:
                    edges = np.stack(star_edges(*edges))
            yield pa.record_batch(list(star_edges(*edges)), names=["id", "group_id"])

    buckets = (
        entries.repartition(*_BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_list("fingerprint").alias("members"))
    )
    return map_batches(
        buckets.filter(size("members") > 1).select("probe", "members"),
        build_edges,
        EDGE_SCHEMA,
    )


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, chains: np.ndarray, config: PigeonringConfig
) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance``, comparing the members of each contiguous bucket at increasing offsets."""
    bits = members.view(np.uint64)
    left = np.arange(len(members))
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_end[left]]
        candidates = left
        diff_bits = bits[left] ^ bits[left + offset]
        for prefix_index, budget in enumerate(config.budgets):
            within_budget = (
                np.bitwise_count(diff_bits & chains[candidates, prefix_index]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= config.max_distance]
        if len(matches):
            yield np.stack([members[matches], members[matches + offset]])
