"""Group records that are directly or transitively linked by shared values.

Connected components are computed by alternating large-star and small-star steps (Kiveris et al., 2014),
so the number of iterations is logarithmic in the path length. Each step is implemented as an
aggregation and a join, and never collects a node's neighbours in one place.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyworks.operators.joins import join_aggregate
from tallyworks.sources.scratch import materialize, ship_library

EDGE_SCHEMA = "id bigint, group_id bigint"
# Maximum number of Arrow batches of edges that a task holds in memory at once.
_BATCHES_PER_CHUNK = 100


def link_by_shared_values(df: DataFrame) -> DataFrame:
    """Build edges from each ``id`` to the minimum ID that matches it on all other columns.

    The number of edges is linear, not quadratic, in the number of records that share a value.
    """
    match_cols = [name for name in df.columns if name != "id"]
    id_bounds = df.groupBy(*match_cols).agg(
        F.min("id").alias("group_id"), F.max("id").alias("_highest")
    )
    edges = join_aggregate(df, id_bounds.filter("group_id < _highest"), match_cols)
    return edges.filter("id <> group_id").select("id", "group_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``id`` to ``group_id``, the minimum ID in its connected component.

    ``edges`` has the same two columns. Component roots (the minimum IDs) and isolated nodes have no output row.
    """
    while True:
        edges = materialize(_contract_locally(edges.distinct()))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to its component's minimum ID."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    non_root_mask = ids != ids[parent]
    return ids[non_root_mask], ids[parent][non_root_mask]


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract paths within each bounded chunk of edges, like a map-side combine before a shuffle."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            yield pa.record_batch(
                list(star_edges(*endpoints)), names=["id", "group_id"]
            )

    ship_library(edges.sparkSession)
    return edges.mapInArrow(contract_batches, EDGE_SCHEMA)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(
        edges.select(col("group_id").alias("id"), col("id").alias("group_id"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("id")
        .agg(count("*").alias("n"), F.min("group_id").alias("lowest"))
    )
    return nodes.filter("lowest < id AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID in its neighbourhood."""
    min_neighbours = edges.groupBy(col("id").alias("centre")).agg(
        F.min("group_id").alias("lowest")
    )
    joined = join_aggregate(
        edges.withColumnRenamed("group_id", "centre"),
        min_neighbours,
        ["centre"],
        "left",
    )
    return joined.select("id", coalesce("lowest", "centre").alias("group_id"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(
        edges, edges.groupBy("id").agg(F.min("group_id").alias("lowest")), ["id"]
    )
    src_id = when(col("group_id") == col("lowest"), col("id")).otherwise(
        col("group_id")
    )
    return joined.select(src_id.alias("id"), col("lowest").alias("group_id"))
