import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyworks.llm import queries
from tallyworks.llm.pigeonring import PigeonringConfig, link_fingerprints
from tallyworks.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from tallyworks.operators.components import connected_components
from tests.compare import collect_sorted_rows
from tests.llm.corpus import lower_ascii, make_edge_case_documents, generate_text


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    unvisited = np.array(list(set(fingerprints)), np.uint64)
    while len(unvisited):
        group, unvisited = [unvisited[0]], unvisited[1:]
        for member in group:
            is_neighbour = np.bitwise_count(unvisited ^ member) <= max_distance
            group.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        yield set(map(int, group))


def compute_expected_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for group in cluster_by_hamming_distance(value for _, value in fingerprints):
        members = [row for row in fingerprints if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, min_doc_id) for doc_id, value in members)


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case documents, many exact duplicates, and a chain of near-duplicates one word edit apart."""
    words = generate_text(0, 600).split()
    near_duplicates = []
    for i in range(60):
        words[i * 10] = f"edit{i}"
        near_duplicates.append((200 - i, " ".join(words)))
    return (
        make_edge_case_documents()
        + near_duplicates
        + [(i, generate_text(1, 50).upper()) for i in range(40)]
    )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(chain_length=7),
        PigeonringConfig(3, 4, 1),
        PigeonringConfig(3, 6, 4),
        PigeonringConfig(2, 5, 5),
        PigeonringConfig(0),
    ],
)
@pytest.mark.parametrize("fixed", [0, 0xFFFF00FFFF000000])
def test_probes_and_chain_filters_have_no_false_negatives(ring, fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    distances = range(ring.max_distance + 1)
    xor_masks = np.array(
        [
            sum(bits)
            for distance in distances
            for bits in combinations(free_bits, distance)
        ],
        np.uint64,
    )
    matched = np.zeros(len(xor_masks), bool)
    for probe in ring.probes(fixed):
        limits = [(probe.fixed, 0), *zip(probe.prefixes, ring.budgets)]
        matched |= np.all(
            [
                np.bitwise_count(xor_masks & np.uint64(mask)) <= limit
                for mask, limit in limits
            ],
            axis=0,
        )
    assert matched.all()


def test_default_config_has_24_probe_keys_of_32_bits():
    assert [probe.fixed.bit_count() for probe in PigeonringConfig().probes()] == [
        32
    ] * 24


@pytest.mark.parametrize(
    "settings", [{"n_segments": 3}, {"chain_length": 9}, {"bucket_size": 100}]
)
def test_rejects_config_that_could_miss_edges_or_not_terminate(settings):
    with pytest.raises(ValueError):
        PigeonringConfig(**settings)


@pytest.mark.parametrize("bucket_size", [128, 4096])
def test_skewed_buckets_preserve_connected_components(table, bucket_size):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = {centre ^ rng.getrandbits(20) for _ in range(700)} | {
        rng.getrandbits(64) for _ in range(100)
    }
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(200)
    }
    fingerprints_df = table(
        [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, PigeonringConfig(bucket_size=bucket_size))
    )
    groups = [
        sorted(map(signed, group))
        for group in cluster_by_hamming_distance(fingerprints)
    ]
    assert sum(len(group) > 1 for group in groups) > 30
    assert collect_sorted_rows(components_df) == sorted(
        (member, group[0]) for group in groups for member in group[1:]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_near_duplicate_groups_match_brute_force(cluttered, corpus):
    expected = [
        (doc_id, signed(value), min_doc_id)
        for doc_id, value, min_doc_id in compute_expected_clusters(corpus)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert Counter(
        collect_sorted_rows(find_near_duplicate_groups(cluttered(corpus)))
    ) == Counter(expected)


def test_deduplication_keeps_one_unchanged_row_per_group(cluttered, corpus):
    docs_df = cluttered(corpus)
    expected = list(compute_expected_clusters(corpus))
    deduplicated_rows = collect_sorted_rows(remove_near_duplicates(docs_df))
    assert set(deduplicated_rows) <= set(collect_sorted_rows(docs_df))
    assert len(deduplicated_rows) == len(
        list(cluster_by_hamming_distance(row[1] for row in expected))
    )
    assert {row[0] for row in deduplicated_rows} == {row[2] for row in expected}


def test_empty_input_returns_no_rows(cluttered):
    assert collect_sorted_rows(find_near_duplicate_groups(cluttered([]))) == []


def test_sample_document_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = sorted(
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in compute_expected_clusters(sample_texts.items())
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
