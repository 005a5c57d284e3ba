"""Executor-side stock allocation steps on Arrow batches. Quantities are integers in thousandths of a unit.

An *outcome* of a block of requests is a row ``(low, high, taken)``: for any opening stock with
``low <= opening < high``, the block's accepted requests total exactly ``taken``.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UNBOUNDED = 1 << 62
# These limits trade off summary size against the number of passes. They never affect the result.
_MAX_OPENING_CANDIDATES = 2048
_MAX_OUTCOMES = 128


def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``on_hand``, the stock available before each request, to rows sorted by product and request.

    Rows with a null ``units`` or ``opening`` are skipped and get a null ``on_hand``.
    """
    current_product, stock = None, 0
    for batch in batches:
        is_complete = pc.and_(batch["units"].is_valid(), batch["opening"].is_valid())
        columns = (
            batch[name].filter(is_complete).to_numpy().tolist()
            for name in ("product_id", "opening", "units")
        )
        stock_levels = []
        for product, opening, units in zip(*columns):
            if product != current_product:
                current_product, stock = product, opening
            stock_levels.append(stock)
            if units <= stock:
                stock -= units
        on_hand = pc.replace_with_mask(
            pa.nulls(len(batch), pa.int64()),
            is_complete,
            pa.array(stock_levels, pa.int64()),
        )
        yield batch.append_column("on_hand", on_hand)


def _outcomes_by_size(units: np.ndarray) -> np.ndarray:
    """Return the outcomes that accept either no requests or exactly those below some power of two."""
    exponents = np.frexp(np.maximum(units, 0))[1]
    outcomes = [(-_UNBOUNDED, units.min(), 0)]
    for exponent in np.unique(exponents):
        accepted = exponents <= exponent
        allocated = np.cumsum(units * accepted)
        outcomes.append(
            (
                allocated[accepted].max(),
                (allocated + units)[~accepted].min(initial=_UNBOUNDED),
                allocated[-1],
            )
        )
    return np.array([outcome for outcome in outcomes if outcome[0] < outcome[1]])


def _outcomes_near(units: np.ndarray, estimated_opening: int) -> np.ndarray:
    """Return the outcomes for opening stocks around ``estimated_opening``, using a vectorized simulation."""
    # All quantities are multiples of their GCD, so openings within the same step accept the same requests.
    step = max(int(np.gcd.reduce(np.abs(units))), 1)
    centre_index = estimated_opening // step
    start_index = max(centre_index - _MAX_OPENING_CANDIDATES // 2, min(centre_index, 0))
    openings = np.arange(start_index, start_index + _MAX_OPENING_CANDIDATES) * step

    stocks, common_allocated = openings.copy(), 0
    min_stock = int(stocks[0])
    max_stock = int(stocks[-1])
    for requested in memoryview(units):
        if requested + common_allocated <= min_stock:
            common_allocated += requested
        elif requested + common_allocated <= max_stock:
            stocks -= requested * (stocks >= requested + common_allocated)
            min_stock = int(stocks.min())
            max_stock = int(stocks.max())

    allocated = openings - stocks + common_allocated
    starts = np.flatnonzero(np.diff(allocated, prepend=allocated[0] - 1))
    outcomes = np.column_stack(
        [
            openings[starts],
            np.append(openings[starts[1:]], openings[-1] + step),
            allocated[starts],
        ]
    )
    return outcomes[np.argsort(_distance(outcomes, estimated_opening))[:_MAX_OUTCOMES]]


def _distance(outcomes: np.ndarray, opening: int) -> np.ndarray:
    return np.abs(np.clip(opening, outcomes[:, 0], outcomes[:, 1] - 1) - opening)


def _split_runs(
    rows: pa.Table | pa.RecordBatch, column: str
) -> Iterator[pa.Table | pa.RecordBatch]:
    _, starts, lengths = np.unique(
        rows[column].to_numpy(), return_index=True, return_counts=True
    )
    return (rows.slice(start, length) for start, length in zip(starts, lengths))


def _first_values(rows: pa.Table | pa.RecordBatch, *columns: str) -> dict[str, int]:
    return {name: rows[name][0].as_py() for name in columns}


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce one block, sorted by product and request, to fewer than 200 outcomes per product.

    Only one product's quantities are held in memory at a time.
    """
    runs = (run for batch in batches for run in _split_runs(batch, "product_id"))
    for group_key, chunks in groupby(
        runs, lambda run: _first_values(run, "product_id", "block", "opening", "guess")
    ):
        units = np.concatenate([chunk["units"].to_numpy().copy() for chunk in chunks])
        outcomes = np.vstack(
            [_outcomes_by_size(units), _outcomes_near(units, group_key["guess"])]
        )
        key_columns = {
            name: pa.repeat(group_key[name], len(outcomes))
            for name in ("product_id", "block", "opening")
        }
        yield pa.record_batch(
            key_columns | dict(zip(("low", "high", "taken"), outcomes.T))
        )


def chain(summaries: pa.Table) -> pa.Table:
    """Propagate one product's stock through its block outcomes, returning each block's opening stock as ``guess``.

    If no outcome covers a block's opening stock, ``settled`` is false and the nearest outcome is used
    so that later blocks still get a good estimate. Returns an empty table for a single-block product.
    """
    stock = summaries["opening"][0].as_py()
    records = []
    for block in _split_runs(summaries.sort_by("block"), "block"):
        outcomes = np.column_stack(
            [block[name].to_numpy() for name in ("low", "high", "taken")]
        )
        low, high, allocated = outcomes[_distance(outcomes, stock).argmin()].tolist()
        records.append(
            _first_values(block, "product_id", "block")
            | {"guess": stock, "settled": low <= stock < high}
        )
        stock = min(max(stock, low), high - 1) - allocated
    # Nothing depends on the last block's closing stock.
    records[-1]["settled"] = True
    openings = pa.Table.from_pylist(records)
    return openings if len(openings) > 1 else openings.schema.empty_table()
