"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each task scores a query block against a candidate
block. Scores are never stored or sorted. Instead, each pass merges the tasks' histograms per query, finds the
bin containing the kth highest score, and narrows the range to that bin until a single value remains. A final
pass returns the scores above that threshold, plus the lowest ids among those tied with it.

A task emits at most k rows per query in any pass, regardless of how many vectors are identical. Nothing is
broadcast, and only size statistics are collected to the driver.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tallyworks.operators.ordering import top_k_rows
from tallyworks.sources.scratch import materialize, ship_library
from tallyworks.sources.tables import empty_table

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

_SCORE_BATCH_SIZE = 1 << 20
# Below 2**53, every sum is exact in a double; below 2**62, every score difference fits in a 64-bit integer.
_EXACT_DOUBLES, _MAX_SCORE = 1 << 53, 1 << 62


class _BlockedVectors(NamedTuple):
    rows: DataFrame
    n_blocks: int
    dimensions: int
    longest: float


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    The vector is null if the embedding is null or contains a null, infinite or NaN component.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < math.inf)
    return embeddings.select(
        "vec_id", when(is_finite, transform(scaled, lambda x: floor(x))).alias("vector")
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_bins: int = 256,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by lowest id, and candidates with the
    query's own id are excluded. A candidate block holds about ``block_values`` components and a query block a
    quarter as many; neither this nor ``n_bins`` affects the result.

    Rows with a null id, vector or component are dropped. Shorter and empty vectors are zero-padded. Duplicate
    rows are treated as separate candidates or queries. Other columns are ignored, and the result is empty if
    either input is empty. Raises ValueError if the vector norms are so large that a score could overflow 63 bits.
    """
    if k < 1 or n_bins < 2:
        raise ValueError("Ask for at least one candidate, with at least two bins.")
    query_blocks = _partition_vectors(queries, block_values // 4)
    candidate_blocks = _partition_vectors(candidates, block_values)
    if not (query_blocks.n_blocks and candidate_blocks.n_blocks):
        return empty_table(queries.sparkSession, RESULT_SCHEMA)
    bound = math.ceil(query_blocks.longest * candidate_blocks.longest * (1 + 1e-9))
    if bound >= _MAX_SCORE:
        raise ValueError(
            "The vectors are too long for 64-bit scores; quantize them with a smaller scale."
        )
    grid = _BlockGrid(
        query_blocks,
        candidate_blocks,
        np.float64 if bound < _EXACT_DOUBLES else np.int64,
    )

    # Invariant: a query's kth highest score has rank `wanted` among its scores in (high - span, high].
    state = query_blocks.rows.withColumns(
        {"high": lit(bound).cast("long"), "wanted": lit(k)}
    )
    span = 2 * bound + 1
    while span > 1:
        bin_width = 1
        while bin_width * n_bins < span:
            bin_width *= n_bins
        state = query_blocks.rows.join(
            materialize(_narrow_score_range(grid, state, span, bin_width)), "row_no"
        )
        span = bin_width

    final_candidates = grid.scan(
        state,
        _select_final_candidates,
        "row_no bigint, query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_k_rows(
        final_candidates, [desc("score"), "vec_id"], k, within=["row_no"]
    )
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _partition_vectors(vectors: DataFrame, block_values: int) -> _BlockedVectors:
    """Number the valid rows and hash-partition them into balanced blocks, regardless of their ids and values."""
    valid_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    valid_df = valid_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    rows = materialize(valid_df.withColumn("row_no", monotonically_increasing_id()))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    n_rows, dimensions, max_norm = rows.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    n_blocks = math.ceil(n_rows / max(block_values // (dimensions or 1), 1))
    block = pmod(xxhash64("row_no"), lit(max(n_blocks, 1))).cast("int")
    return _BlockedVectors(
        rows.withColumn("block", block), n_blocks, dimensions, max_norm
    )


Reducer = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


class _BlockGrid(NamedTuple):
    """The Cartesian product of query blocks (``asked``) and candidate blocks (``offered``)."""

    asked: _BlockedVectors
    offered: _BlockedVectors
    number_type: type

    def scan(self, queries: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        """Score every block pair, calling ``reducer(batch, ascending candidate ids, scores, eligible)`` per query batch."""
        dimensions = max(self.asked.dimensions, self.offered.dimensions)
        dtype = self.number_type

        def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by("candidate_id")
            ids = right["candidate_id"].to_numpy()
            matrix = _to_matrix(right["candidate"], dimensions, dtype)
            batch_size = max(_SCORE_BATCH_SIZE // max(len(ids), 1024), 1)
            results = []
            for start in range(0, max(left.num_rows, 1), batch_size):
                batch = left.slice(start, batch_size)
                scores = (
                    _to_matrix(batch["vector"], dimensions, dtype) @ matrix.T
                ).astype(np.int64)
                results.append(
                    pa.table(
                        reducer(
                            batch,
                            ids,
                            scores,
                            _to_column_vector(batch, "vec_id") != ids,
                        )
                    )
                )
            return pa.concat_tables(results)

        def explode_block_ids(n_blocks: int, name: str):
            return explode(sequence(lit(0), lit(n_blocks - 1))).alias(name)

        tile_keys = ["query_block", "candidate_block"]
        left = queries.withColumnRenamed("block", tile_keys[0]).select(
            "*", explode_block_ids(self.offered.n_blocks, tile_keys[1])
        )
        renames = {
            "vec_id": "candidate_id",
            "vector": "candidate",
            "block": tile_keys[1],
        }
        right = self.offered.rows.select(
            *renames, explode_block_ids(self.asked.n_blocks, tile_keys[0])
        ).withColumnsRenamed(renames)
        ship_library(queries.sparkSession)
        return (
            left.groupBy(*tile_keys)
            .cogroup(right.groupBy(*tile_keys))
            .applyInArrow(score_tile, schema)
        )


def _narrow_score_range(
    grid: _BlockGrid, state: DataFrame, span: int, bin_width: int
) -> DataFrame:
    """Run one histogram pass, returning ``high`` and ``wanted`` for the bin containing each query's kth score."""
    n_bins = -(-span // bin_width)

    def build_histogram(
        batch: pa.Table, _: np.ndarray, scores: np.ndarray, eligible: np.ndarray
    ) -> dict[str, np.ndarray]:
        offset = _to_column_vector(batch, "high") - scores
        flat_bins = (np.arange(batch.num_rows)[:, None] * n_bins + offset // bin_width)[
            eligible & (offset >= 0) & (offset < span)
        ]
        counts = np.bincount(flat_bins, minlength=batch.num_rows * n_bins).reshape(
            -1, n_bins
        )
        # Prune bins with at least `wanted` higher scores in this task alone: they cannot contain the global kth score.
        rows, bins = np.nonzero(
            (counts > 0)
            & (counts.cumsum(axis=1) - counts < _to_column_vector(batch, "wanted"))
        )
        row_no, target_rank, high = (
            batch[name].to_numpy().astype(np.int64)[rows]
            for name in ("row_no", "wanted", "high")
        )
        return {
            "row_no": row_no,
            "wanted": target_rank,
            "high": high - bins * bin_width,
            "n": counts[rows, bins],
        }

    n_higher = F.sum("n").over(
        Window.partitionBy("row_no").orderBy(desc("high"))
    ) - col("n")
    return (
        grid.scan(
            state,
            build_histogram,
            "row_no bigint, wanted bigint, high bigint, n bigint",
        )
        .groupBy("row_no", "wanted", "high")
        .agg(F.sum("n").alias("n"))
        .withColumn("wanted", col("wanted") - n_higher)
        .filter(col("wanted") > 0)
        .groupBy("row_no")
        .agg(F.min("high").alias("high"), F.min("wanted").alias("wanted"))
    )


def _select_final_candidates(
    batch: pa.Table, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray
) -> dict[str, np.ndarray]:
    kth_score = _to_column_vector(batch, "high")
    tied = eligible & (scores == kth_score)
    rows, columns = np.nonzero(
        eligible & (scores > kth_score)
        | tied & (tied.cumsum(axis=1) <= _to_column_vector(batch, "wanted"))
    )
    row_no, query_id = (batch[name].to_numpy()[rows] for name in ("row_no", "vec_id"))
    return {
        "row_no": row_no,
        "query_id": query_id,
        "vec_id": ids[columns],
        "score": scores[rows, columns],
    }


def _to_column_vector(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()[:, None]


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int, dtype: type) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), dimensions), dtype)
    matrix[np.arange(dimensions) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix
