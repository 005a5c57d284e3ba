"""Streaming score statistics, updated as students are enrolled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.students.summaries import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from tallyworks.sources.specs import Field, TableSpec
from tallyworks.sources.store import Batch, Store
from tallyworks.streaming.plumbing import start_store_sink

PROGRAM_SCORE_STATS_SPEC = TableSpec(
    "program_tallies",
    (
        *(
            Field(name, "bigint")
            for name in ("program_id", "n", "n_scored", "max_score", "min_score")
        ),
        Field("score_sum", "double"),
    ),
    key=("program_id",),
)


def start_program_scores_stream(
    students_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stateful aggregation of scores per program id, upserting updated aggregates into the store."""
    store.create_tables(PROGRAM_SCORE_STATS_SPEC)

    def stage_batch(batch: Batch, updates_df: DataFrame) -> None:
        batch.upsert(PROGRAM_SCORE_STATS_SPEC.name, updates_df)

    return start_store_sink(
        compute_partial_aggregates(students_df, "program_id"),
        store,
        PROGRAM_SCORE_STATS_SPEC.name,
        stage_batch,
        trigger_interval,
    )


def get_current_program_scores(store: Store, programs_df: DataFrame) -> DataFrame:
    """Return student counts and score statistics per title. Titles are joined on read, so renames need no replay."""
    joined_df = store.read(PROGRAM_SCORE_STATS_SPEC.name).join(
        programs_df, "program_id"
    )
    return joined_df.groupBy(col("title").alias("program")).agg(
        *merge_partial_aggregates()
    )
