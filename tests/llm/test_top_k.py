import math
import random

import pytest

from tallyworks.llm.top_k import quantize, top_k_by_inner_product
from tests.compare import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def compute_expected_top_k(queries, candidates, k):
    def filter_valid_rows(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid_rows(queries):
        other_vectors = [
            (vec_id, vector)
            for vec_id, vector in filter_valid_rows(candidates)
            if vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_vectors
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def assert_matches_brute_force(create_df, queries, candidates, k, **options):
    actual_df = top_k_by_inner_product(
        create_df(queries, VECTORS_SCHEMA),
        create_df(candidates, VECTORS_SCHEMA),
        k,
        **options
    )
    assert collect_sorted_rows(actual_df) == sorted(
        compute_expected_top_k(queries, candidates, k)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("options", [{}, {"n_bins": 4, "block_values": 200}])
def test_top_k_matches_brute_force_with_ties_skew_and_edge_cases(cluttered, options):
    rng = random.Random(7)
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(4)] if vec_id % 3 else [3, 2, 0, 3])
        for vec_id in range(-50, 250)
    ]
    edge_cases = [
        (300, None),
        (301, [1, None]),
        (None, [3, 3, 3, 3]),
        (302, []),
        (303, [3]),
        (304, [0] * 4),
        (5, [-1] * 4),
    ]
    rows += edge_cases + rows[:4]
    assert_matches_brute_force(
        cluttered, rows[::9] + edge_cases + rows[:1], rows, 7, **options
    )


def test_scores_are_exact_beyond_double_precision(cluttered):
    rows = [(vec_id, [1 << 30, vec_id % 5 - 2]) for vec_id in range(12)]
    assert_matches_brute_force(cluttered, rows[:3], rows, 4, n_bins=1 << 16)


def test_returns_all_candidates_when_fewer_than_k(cluttered):
    rows = [(1, [100, -7]), (2, [-90, 3]), (3, [0, 0])]
    assert_matches_brute_force(cluttered, rows, rows, 20)


@pytest.mark.parametrize(
    "rows", [[], [(1, [5])], [(1, [0]), (2, [0]), (3, [0])], [(1, []), (2, [])]]
)
def test_handles_empty_input_single_vector_and_all_zero_scores(cluttered, rows):
    assert_matches_brute_force(cluttered, rows, rows, 1)


def test_raises_when_scores_could_overflow(cluttered):
    vectors_df = cluttered([(1, [1 << 40]), (2, [1 << 40])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="too long"):
        top_k_by_inner_product(vectors_df, vectors_df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(cluttered):
    embeddings = [
        [0.5, -0.001, 0.0155],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
    ]
    actual = collect_sorted_rows(
        quantize(
            cluttered(
                list(enumerate(embeddings)), "vec_id bigint, embedding array<double>"
            )
        )
    )
    assert [vector for _, vector in actual] == [[32, -1, 0], [], *[None] * 5]
