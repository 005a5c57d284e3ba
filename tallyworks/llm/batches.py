"""Running Python over Arrow batches whose size in bytes is bounded."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.scratch import ship_library

Batches = Iterator[pa.RecordBatch]

# Work on a text takes many times its size in memory, so Spark's batches are cut down to this.
BATCH_BYTES = 2 << 20
_ROWS_PER_OUTPUT_BATCH = 256


def map_batches(
    rows: DataFrame, convert: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` over batches that have rows, and are either one row or at most ``BATCH_BYTES`` long."""

    def in_bounded_batches(batches: Batches) -> Batches:
        return convert(piece for batch in batches for piece in _split_batch(batch))

    in_bounded_batches.__name__ = convert.__name__
    ship_library(rows.sparkSession)
    return rows.mapInArrow(in_bounded_batches, schema)


def map_records(
    rows: DataFrame, convert: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``convert`` as dictionaries, for work that cannot be vectorised."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def as_records(batches: Batches) -> Batches:
        results = iter(
            convert(record for batch in batches for record in batch.to_pylist())
        )
        while records := list(islice(results, _ROWS_PER_OUTPUT_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    as_records.__name__ = convert.__name__
    return map_batches(rows, as_records, schema)


def compute_histograms(
    lengths: np.ndarray, values: np.ndarray, n_bins: int
) -> np.ndarray:
    """A row of ``n_bins`` counts for each of the consecutive lists that ``lengths`` cuts ``values`` into."""
    cells = np.repeat(np.arange(len(lengths)) * n_bins, lengths)
    cells += values
    return np.bincount(cells, minlength=len(lengths) * n_bins).reshape(-1, n_bins)


def _split_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        half = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, half))
        yield from _split_batch(batch.slice(half))
    elif batch.num_rows:
        yield batch
        # Workers outlive their tasks, and would otherwise hold on to their largest use of memory.
        pa.default_memory_pool().release_unused()
