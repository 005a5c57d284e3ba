"""Test the shared operators against brute-force results, with input spread over many partitions."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from tallyworks.functions.ranges import bucketize
from tallyworks.operators.components import connected_components, link_by_shared_values
from tallyworks.operators.cooccurrence import count_cooccurring_pairs
from tallyworks.operators.grouping import first_per_key, rollup_subtotals
from tallyworks.operators.hot_keys import split_into_blocks, split_hot_keys
from tallyworks.operators.joins import exclude_existing_keys
from tallyworks.operators.ordering import (
    consecutive_ranges,
    add_row_number,
    add_row_number_where,
    rank_values,
)
from tallyworks.operators.runs import find_consecutive_runs
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

EXTREME_IDS = [
    -(1 << 63),
    -1,
    0,
    (1 << 18) - 1,
    1 << 18,
    (1 << 41) - 1,
    1 << 41,
    (1 << 63) - 1,
]


@pytest.fixture
def chance():
    return random.Random(7)


def test_add_row_number_respects_sort_order_with_ties_and_nulls(table, chance):
    rows = [
        (key, chance.choice([None, 5, 5, 5, 9, -1]))
        for key in chance.sample(range(10**6), 500)
    ]
    numbered_df = add_row_number(
        table(rows, "id bigint, score int"), [desc("score"), "id"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert collect_sorted_rows(numbered_df.select("place", "id")) == [
        (row_number, key) for row_number, (key, _) in enumerate(sorted_rows, start=1)
    ]


def test_add_row_number_handles_skewed_and_extreme_ids(table, chance):
    ids = sorted(
        {
            *EXTREME_IDS,
            *range(300),
            *(chance.getrandbits(chance.randint(10, 62)) for _ in range(300)),
        }
    )
    numbered_df = add_row_number(
        table([(key,) for key in reversed(ids)], "id bigint"), ["id"], "number"
    )
    assert collect_sorted_rows(numbered_df) == [
        (key, row_number) for row_number, key in enumerate(ids, start=1)
    ]


def test_ranks_restart_in_each_group(table, chance):
    counts = Counter(
        (chance.choice([1, 1, 1, 2, 3]), chance.randint(0, 60)) for _ in range(900)
    )
    df = table(
        [(*key, n) for key, n in counts.items()], "team int, score int, n bigint"
    )
    expected = [
        (
            team,
            score,
            n,
            1
            + sum(
                m
                for (other_team, other_score), m in counts.items()
                if other_team == team and other_score > score
            ),
        )
        for (team, score), n in sorted(counts.items())
    ]
    assert (
        collect_sorted_rows(rank_values(df, "score", "place", within=["team"]))
        == expected
    )


@pytest.mark.parametrize("ids", [[], [5], [5] * 9 + [6], EXTREME_IDS, list(range(90))])
def test_consecutive_ranges_cover_every_row_once_in_order(table, ids):
    df = table([(key,) for key in ids], "id bigint")
    ids_per_range = [
        [key for (key,) in collect_sorted_rows(df.filter(predicate))]
        for predicate in consecutive_ranges(df, "id", 3)
    ]
    assert sum(ids_per_range, []) == ids
    assert all(ids_per_range) and len(ids_per_range) <= 3


def test_first_per_key_preserves_nulls_in_first_row(table):
    df = table(
        [(1, 2, "late", 5), (1, 1, None, None), (2, 3, "only", 7)],
        "id int, seq int, text string, value int",
    )
    assert collect_sorted_rows(first_per_key(df, ["id"], "seq")) == [
        (1, 1, None, None),
        (2, 3, "only", 7),
    ]


def test_rollup_subtotals_distinguishes_null_key_from_grand_total(table):
    df = table([(None, 1), ("a", 2)], "label string, value int")
    assert collect_sorted_rows(rollup_subtotals(df, ["label"], F.sum("value"))) == [
        (None, 0, 3),
        (None, 1, 1),
        ("a", 1, 2),
    ]
    assert collect_sorted_rows(
        rollup_subtotals(df.limit(0), ["label"], count("value"))
    ) == [(None, 0, 0)]


def test_add_row_number_where_numbers_only_matching_rows_and_partitions_by_range(spark):
    df = spark.range(200_000).selectExpr("id * 7919 % 200000 AS key")
    numbered_df = add_row_number_where(df, "key", col("key") % 3 == 0, "n").withColumn(
        "partition", spark_partition_id()
    )
    actual = numbered_df.toArrow().sort_by("key").to_pydict()
    assert actual["n"] == [None if key % 3 else key // 3 + 1 for key in range(200_000)]
    assert [partition for partition, _ in groupby(actual["partition"])] == [0, 1, 2, 3]


@pytest.mark.parametrize("n_cuts", [0, 1, 2, 7, 8])
def test_bucketize_counts_boundaries_at_or_below_key(table, n_cuts):
    keys_df = table([(key,) for key in (*EXTREME_IDS, 5)], "key bigint").repartition(2)
    actual = collect_sorted_rows(
        keys_df.select("key", bucketize(col("key"), EXTREME_IDS[:n_cuts]))
    )
    assert all(
        bucket == sum(boundary <= key for boundary in EXTREME_IDS[:n_cuts])
        for key, bucket in actual
    )


@pytest.mark.parametrize("n_cuts", [64, 65, 200])
def test_bucketize_is_consistent_for_few_and_many_boundaries(table, n_cuts):
    boundaries = [i // 2 * 3 for i in range(n_cuts)]
    keys_df = table(
        [(key,) for key in (None, *range(-1, 302))], "key bigint"
    ).repartition(2)
    actual = collect_sorted_rows(
        keys_df.select("key", bucketize(col("key"), boundaries))
    )
    assert all(
        bucket == sum(key is not None and boundary <= key for boundary in boundaries)
        for key, bucket in actual
    )


def test_exclude_existing_keys_keeps_late_and_new_keys(table):
    existing_df = table([(1,), (3,), (5,)], "id bigint")
    incoming_df = table([(3,), (3,), (4,), (4,), (9,)], "id bigint")
    assert collect_sorted_rows(
        exclude_existing_keys(incoming_df, existing_df, "id")
    ) == [(4,), (4,), (9,)]


@pytest.mark.parametrize("late", [[], [21], [11, 21, 21, 37]])
def test_new_rows_of_overlapping_batch_are_read_without_join_or_shuffle(
    table, capsys, late
):
    existing_ids = range(10, 40, 2)
    new_ids = [None, 3, *late, 50]
    incoming_df = table(
        [(f"row {key}", key) for key in (*existing_ids, *new_ids)],
        "text string, id bigint",
    )
    result_df = exclude_existing_keys(
        incoming_df, table([(key,) for key in (None, *existing_ids)], "id bigint"), "id"
    )
    assert sorted(row.text for row in result_df.collect()) == sorted(
        f"row {key}" for key in new_ids
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_hot_key_is_split_into_balanced_consecutive_blocks(spark):
    df = spark.range(9000).withColumn("key", when(col("id") % 3 != 0, col("id") % 100))
    split = split_hot_keys(df, "key", block_rows=500)
    assert (
        split.ordinary.count(),
        collect_sorted_rows(split.hot_keys),
        split.n_blocks,
    ) == (6000, [(None,)], 6)
    blocks_df = split_into_blocks(split.hot, "key", "id", split.n_blocks)
    _, sizes, min_ids, max_ids = zip(
        *collect_sorted_rows(
            blocks_df.groupBy("block").agg(count("*"), F.min("id"), F.max("id"))
        )
    )
    assert sum(sizes) == 3000 and max(sizes) < 750
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_consecutive_runs_merge_across_block_boundaries(table, chance, block_rows):
    def generate_value(position):
        return 1 if 200 < position < 450 else chance.choice([1, 1, 1, 2])

    rows = [
        (
            chance.choice([1, 1, 1, 2, 2, position + 3]),
            position,
            generate_value(position),
            2,
        )
        for position in range(600)
    ]
    expected, run_counts = [], Counter()
    for (key, value), run in groupby(sorted(rows), key=lambda row: (row[0], row[2])):
        positions = [row[1] for row in run]
        run_counts[key] += 1
        expected.append(
            (
                key,
                run_counts[key],
                value,
                positions[0],
                positions[-1],
                len(positions),
                2 * len(positions),
            )
        )
    history_df = table(rows, "key bigint, position bigint, value int, amount int")
    assert (
        collect_sorted_rows(
            find_consecutive_runs(
                history_df, "key", "position", "value", "amount", block_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("tile_items", [4, 512])
def test_count_cooccurring_pairs_matches_brute_force(table, chance, tile_items):
    baskets = [
        chance.sample(range(60), size)
        for size in (50, 30, 30, 30, *chance.choices(range(1, 6), k=150))
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in sorted(pair_counts.items())
        if n >= 2
    ]
    assert (
        collect_sorted_rows(
            count_cooccurring_pairs(
                table(basket_items + basket_items[:40], "basket bigint, item bigint"),
                tile_items,
            )
        )
        == expected
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark, table):
    large_basket_df = spark.range(300_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    basket_items_df = large_basket_df.union(
        table([(1, 10), (1, 20), (1, -1)], "basket int, item bigint")
    )
    assert collect_sorted_rows(count_cooccurring_pairs(basket_items_df)) == [
        (10, 20, 2, 2, 2, 2)
    ]


def test_connected_components_handles_long_chains_and_hubs(table, chance):
    ids = chance.sample(range(-1000, 1000), 700)
    chain_ids = ids[:200]
    hub_ids = ids[200:400]
    sparse_ids = ids[400:]
    rows = [
        (key, f"link {i + offset}")
        for i, key in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    rows += [(key, "hub") for key in hub_ids]
    rows += [
        (chance.choice(sparse_ids), f"loose {chance.randrange(300)}")
        for _ in range(400)
    ]

    component_by_id = {key: key for key, _ in rows}
    for value in {value for _, value in rows}:
        linked_components = {
            component_by_id[key] for key, row_value in rows if row_value == value
        }
        component_by_id = {
            key: min(linked_components) if component in linked_components else component
            for key, component in component_by_id.items()
        }
    components_df = connected_components(
        link_by_shared_values(table(rows, "id bigint, value string"))
    )
    assert collect_sorted_rows(components_df) == sorted(
        (key, component)
        for key, component in component_by_id.items()
        if key != component
    )
