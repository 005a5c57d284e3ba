"""Test stock allocation against a sequential reference implementation."""

import random
from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.operators import admission, stock_steps
from tallyworks.operators.admission import allocate_stock
from tallyworks.operators.hot_keys import BLOCK_ROWS
from tallyworks.plans.shop.queries import post_sales
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows

REQUESTS_SCHEMA = "request_id bigint, product_name string, quantity decimal(12,3)"
PRODUCTS_SCHEMA = "product_name string, product_id bigint, stock decimal(12,3)"
TYPICAL_UNITS = (
    [1000] * 50
    + [2000] * 20
    + [3000, 5000, 10_000, 100_000, 500, 333, 100, 2001, 0, -1000, -1001]
)


def admit_requests_sequentially(requests, products):
    stock = {name: opening_stock for name, _, opening_stock in products}
    for request_id, name, quantity in sorted(set(requests)):
        if quantity is None or name not in stock:
            yield request_id, None, None
            continue
        accepted = quantity <= stock[name]
        stock[name] -= quantity * accepted
        yield request_id, accepted, stock[name]


def propagate_opening_stock(blocks, stock):
    """Return each block's opening stock, derived from block summaries, and the number of passes to converge."""

    def summarise_block(block_index, estimated_stock):
        constants = {
            "product_id": 1,
            "block": block_index,
            "opening": stock,
            "guess": estimated_stock,
        }
        columns = {
            name: pa.repeat(value, len(blocks[block_index]))
            for name, value in constants.items()
        }
        return list(
            stock_steps.summarise(
                [pa.record_batch(columns | {"units": blocks[block_index]})]
            )
        )

    summaries, pending_blocks, n_passes = (
        [],
        [(block_index, 0) for block_index in range(len(blocks))],
        0,
    )
    while pending_blocks:
        n_passes += 1
        summaries += [
            batch
            for pending_block in pending_blocks
            for batch in summarise_block(*pending_block)
        ]
        block_states = stock_steps.chain(pa.Table.from_batches(summaries)).to_pylist()
        pending_blocks = [
            (block["block"], block["guess"])
            for block in block_states
            if not block["settled"]
        ]
    return [block["guess"] for block in block_states], n_passes


def compute_expected_opening_stock(blocks, stock):
    for block in blocks if len(blocks) > 1 else []:
        yield stock
        for units in block:
            stock -= units * (units <= stock)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.integers(-9, 9) | st.integers(-(10**12), 10**12), min_size=1),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([1, 7, 1000]),
    st.integers(-50, 50) | st.integers(-(10**12), 10**12),
)
def test_block_opening_stock_is_exact_for_arbitrary_requests(blocks, scale, stock):
    blocks = [[units * scale for units in block] for block in blocks]
    assert propagate_opening_stock(blocks, stock)[0] == list(
        compute_expected_opening_stock(blocks, stock)
    )


@pytest.mark.parametrize("share_in_stock", [-0.001, 0, 0.3, 2])
def test_100_blocks_of_typical_requests_converge_within_four_passes(share_in_stock):
    rng = np.random.default_rng(0)
    units = rng.choice(TYPICAL_UNITS, 300_000)
    stock = int(units.sum() * share_in_stock)
    outlier_indices = rng.choice(len(units), 300)
    restock_indices = rng.choice(len(units), 3)
    units[outlier_indices], units[restock_indices] = 10**11, -(10**7)
    blocks = units.reshape(100, -1).tolist()
    opening_stocks, n_passes = propagate_opening_stock(blocks, stock)
    assert opening_stocks == list(compute_expected_opening_stock(blocks, stock))
    assert n_passes <= 4


def test_rejected_request_leaves_stock_for_smaller_request(table):
    requests_df = table(
        [(1, "lamp", Decimal(2)), (2, "lamp", Decimal(2)), (3, "lamp", Decimal(1))],
        REQUESTS_SCHEMA,
    )
    allocations_df = allocate_stock(
        requests_df, table([("lamp", 1, Decimal(3))], PRODUCTS_SCHEMA)
    )
    actual = collect_sorted_rows(
        allocations_df.select("request_id", "accepted", "stock_after")
    )
    assert actual == [(1, True, 1), (2, False, 1), (3, True, 0)]


@pytest.mark.parametrize("block_rows", [100, 1_000_000])
@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_allocation_matches_sequential_reference(
    table, configure, block_rows, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )
    rng = random.Random(3)
    stocks = {"runs out": "900.5", "ample": "1e8", "empty": "0", "owed": "-1.001"}
    stocks |= {f"rare {i}": str(i) for i in range(40)}
    products = [
        (name, product_id, Decimal(stock))
        for product_id, (name, stock) in enumerate(stocks.items(), start=-1)
    ]
    names = (
        ["runs out"] * 30
        + ["ample", "empty", "owed", "unlisted", None] * 5
        + list(stocks)
    )
    quantities = [None, *(Decimal(units) / 1000 for units in TYPICAL_UNITS)]
    requests = [
        (request_id, rng.choice(names), rng.choice(quantities))
        for request_id in rng.sample(range(10**9), 3000)
    ]
    requests += rng.choices(requests, k=200) + [(-1, "rare 7", Decimal(1))] * 1000
    rng.shuffle(requests)

    allocations_df = allocate_stock(
        table(requests, REQUESTS_SCHEMA), table(products, PRODUCTS_SCHEMA), block_rows
    )
    assert collect_sorted_rows(
        allocations_df.select("request_id", "accepted", "stock_after")
    ) == list(admit_requests_sequentially(requests, products))


def test_only_requests_for_oversubscribed_products_are_scanned_in_python(
    table, monkeypatch
):
    original_scan, scanned_dfs = admission._scan, []
    monkeypatch.setattr(
        admission, "_scan", lambda df: scanned_dfs.append(df) or original_scan(df)
    )
    requested_items = [
        ("ample", 3),
        ("ample", -1),
        ("short", 2),
        ("short", None),
        ("short", 2),
        ("unlisted", 1),
        (None, 1),
    ]
    requests = [
        (request_id, name, quantity and Decimal(quantity))
        for request_id, (name, quantity) in enumerate(requested_items)
    ]
    products = [("ample", 1, Decimal(3)), ("short", 2, Decimal(3))]
    allocations_df = allocate_stock(
        table(requests, REQUESTS_SCHEMA), table(products, PRODUCTS_SCHEMA)
    )
    assert collect_sorted_rows(
        allocations_df.select("request_id", "accepted", "stock_after")
    ) == list(admit_requests_sequentially(requests, products))
    assert [collect_sorted_rows(df.select("request_id")) for df in scanned_dfs] == [
        [(2,), (4,)]
    ]


def test_post_sales_with_hot_key_and_default_settings_rescans_only_unresolved_blocks(
    spark, tmp_path, monkeypatch
):
    original_summarise = admission._summarise
    blocks_per_pass = []
    monkeypatch.setattr(
        admission,
        "_summarise",
        lambda *args: blocks_per_pass.append(args[1]) or original_summarise(*args),
    )
    rng = random.Random(8)
    stocks = {"best seller": Decimal("800000.5"), "other": Decimal(50)}
    names = rng.choices([*stocks, "unlisted"], [98, 1, 1], k=2 * BLOCK_ROWS + 50_000)
    requests = [
        (3 * i, name, Decimal(rng.choice(TYPICAL_UNITS)) / 1000)
        for i, name in enumerate(names)
    ]
    products = [
        (name, product_id, stock)
        for product_id, (name, stock) in enumerate(stocks.items())
    ]
    tables = {
        "sale_requests": [
            (request_id, datetime(2026, 1, 1), name, str(quantity))
            for request_id, name, quantity in requests[::-1]
        ],
        "products": [
            (product_id, name, Decimal(1), "all", stock)
            for name, product_id, stock in products
        ],
    }
    ledger = (
        post_sales(spark, write_tables(tmp_path, tables))
        .toArrow()
        .sort_by("request_id")
        .to_pydict()
    )

    _, accepted, stock_after = zip(*admit_requests_sequentially(requests, products))
    receipt_ids = iter(range(1, len(requests)))
    assert ledger["receipt_id"] == [
        next(receipt_ids) if is_accepted else None for is_accepted in accepted
    ]
    assert ledger["stock_after"] == [
        None if stock is None else float(stock) for stock in stock_after
    ]
    assert (
        len(blocks_per_pass[0]) == 3
        and len(blocks_per_pass) > 1
        and all(len(blocks) < 3 for blocks in blocks_per_pass[1:])
    )
