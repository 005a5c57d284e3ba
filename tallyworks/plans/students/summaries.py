"""Student counts and score statistics by group.

Students are pre-aggregated by lookup ID before the lookup joins. Reports grouped by title then merge
IDs that share a title. Students with null scores are counted but excluded from score statistics.
Reports that accept ``tallies`` can share one partial aggregate over all three IDs instead of each
scanning the students table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from tallyworks.functions.labels import band
from tallyworks.functions.numbers import mean, rounded_mean
from tallyworks.operators.grouping import count_by, rollup_subtotals
from tallyworks.operators.ordering import add_row_number
from tallyworks.plans.students.register import TITLE_JOIN_KEYS, Register

# Minimum score for each grade band, ordered from highest to lowest.
GRADE_BANDS = {"Отличник": 90, "Хорошист": 75, "Удовл.": 60}
FAILING_BAND = "Неудовл."


def grade_band(bands: Mapping[str, int] = GRADE_BANDS) -> Column:
    """Build the ``band`` column expression. Null scores map to the failing band."""
    return band(col("score"), bands, FAILING_BAND).alias("band")


def compute_partial_aggregates(students: DataFrame, *group_keys: str) -> DataFrame:
    """Pre-aggregate counts and scores by ``group_keys`` for use with ``merge_partial_aggregates``."""
    return students.groupBy(*group_keys).agg(
        count("*").alias("n"),
        count("score").alias("n_scored"),
        F.sum(col("score").cast("double")).alias("score_sum"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


def merge_partial_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates. The mean is weighted by the number of scores."""
    return [
        zeroifnull(F.sum("n")).alias("n"),
        F.max("max_score").alias("max_score"),
        F.min("min_score").alias("min_score"),
        mean(F.sum("score_sum"), F.sum("n_scored")).alias("avg_score"),
    ]


def _get_aggregates_with_titles(
    register: Register, *title_columns: str, tallies: DataFrame | None = None
) -> DataFrame:
    if tallies is None:
        tallies = compute_partial_aggregates(
            register.students, *(TITLE_JOIN_KEYS[column] for column in title_columns)
        )
    return register.with_titles(tallies, *title_columns)


def compute_statistics_by(
    register: Register, *title_columns: str, tallies: DataFrame | None = None
) -> DataFrame:
    """Compute the student count and max, min and mean score by ``title_columns``, omitting empty groups."""
    return (
        _get_aggregates_with_titles(register, *title_columns, tallies=tallies)
        .groupBy(*title_columns)
        .agg(*merge_partial_aggregates())
    )


def count_students_by(
    register: Register, title_column: str, tallies: DataFrame | None = None
) -> DataFrame:
    """Count students by ``level``, ``program`` or ``study_mode``, omitting empty groups."""
    return compute_statistics_by(register, title_column, tallies=tallies).select(
        title_column, "n"
    )


def compute_program_score_stats(
    register: Register, tallies: DataFrame | None = None
) -> DataFrame:
    """Compute the max, min and mean score per program title."""
    return compute_statistics_by(register, "program", tallies=tallies).drop("n")


def compute_score_breakdown(
    register: Register, tallies: DataFrame | None = None
) -> DataFrame:
    """Compute the mean score per program, level and study mode."""
    title_columns = ("program", "level", "study_mode")
    return compute_statistics_by(register, *title_columns, tallies=tallies).select(
        *title_columns, "avg_score"
    )


def compute_score_subtotals(register: Register) -> DataFrame:
    """Roll up the student count, mean and max score by program, level and study mode, including all totals."""
    title_columns = ("program", "level", "study_mode")
    totals = rollup_subtotals(
        _get_aggregates_with_titles(register, *title_columns),
        title_columns,
        *merge_partial_aggregates()
    )
    return totals.select(
        "depth", *title_columns, "n", "avg_score", col("max_score").alias("best_score")
    )


def summarize_levels(register: Register) -> DataFrame:
    """Compute the student count, rounded mean and max score per level ID, ranked by the rounded mean.

    Levels that share a title are not merged.
    """
    exact_sum = F.sum(col("score").cast("decimal(19,0)"))
    level_stats = register.students.groupBy("level_id").agg(
        count("*").alias("n"),
        rounded_mean(exact_sum, count("score")).alias("avg_score"),
        F.max("score").alias("best_score"),
    )
    levels = register.with_titles(level_stats, "level").select(
        "level_id", "level", "n", "avg_score", "best_score"
    )
    ranked = add_row_number(levels, [desc("avg_score"), "level_id"], "place")
    return ranked.withColumn("place", col("place").cast("int"))


def compute_band_shares(
    register: Register, bands: Mapping[str, int] = GRADE_BANDS
) -> DataFrame:
    """Compute the count and share of each program's students per grade band, including empty bands."""
    labels = [*bands, FAILING_BAND]
    counts = count_by(
        register.students.select("program_id", grade_band(bands)), "program_id", "band"
    )
    band_counts = [
        zeroifnull(F.sum(when(col("band") == label, col("n")))) for label in labels
    ]
    return (
        register.with_titles(counts, "program")
        .groupBy("program")
        .agg(
            F.sum("n").alias("students"),
            map_from_arrays(lit(labels), array(*band_counts)).alias("bands"),
        )
        .select("program", "students", explode("bands").alias("band", "n"))
        .select("program", "band", "n", (col("n") / col("students")).alias("share"))
    )
