"""Student rankings, grade bands and scholarship shortlists."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc_nulls_last

from tallyworks.functions.numbers import mean
from tallyworks.operators.grouping import count_by
from tallyworks.operators.joins import join_aggregate
from tallyworks.operators.ordering import add_row_number, rank_values, top_k_rows
from tallyworks.plans.students.register import Register
from tallyworks.plans.students.summaries import GRADE_BANDS, grade_band
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize

# Default program, study mode and length for the scholarship shortlist.
SCHOLARSHIP_PROGRAM = "Прикладная Информатика"
FULL_TIME = "Очная"
SHORTLIST_LENGTH = 5
# Title substring that identifies information programs.
INFORMATION_PROGRAMS = "Информационные"

_SHORTLIST_COLUMNS = ("place", "student_id", "surname", "given_name", "score")


def ranking_order() -> list[Column]:
    """Return the sort order: score descending with nulls last, breaking ties by lowest student ID."""
    return [desc_nulls_last("score"), asc("student_id")]


def top_students(
    register: Register,
    program: str = SCHOLARSHIP_PROGRAM,
    study_mode: str = FULL_TIME,
    k: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` students for a program and study mode. Ties do not add extra rows."""
    enrolled = register.with_titles(register.students, "program", "study_mode")
    candidates = enrolled.filter(
        (col("program") == program) & (col("study_mode") == study_mode)
    )
    return top_k_rows(candidates, ranking_order(), k).select(*_SHORTLIST_COLUMNS)


def build_scholarship_lists(register: Register, k: int = SHORTLIST_LENGTH) -> DataFrame:
    """Return the top ``k`` students for each program and study mode.

    The top ``k`` per ID pair are selected first to keep the lookup joins small. A second pass merges
    IDs that share a title.
    """
    title_columns = ("program", "study_mode")
    top_by_id = top_k_rows(
        register.students, ranking_order(), k, within=["program_id", "mode_id"]
    )
    top_by_title = top_k_rows(
        register.with_titles(top_by_id, *title_columns),
        ranking_order(),
        k,
        within=title_columns,
    )
    return top_by_title.select(*title_columns, *_SHORTLIST_COLUMNS)


def assign_grade_bands(
    students: DataFrame, bands: Mapping[str, int] = GRADE_BANDS
) -> DataFrame:
    """Return each student's ID, surname, score and grade band."""
    return students.select("student_id", "surname", "score", grade_band(bands))


def rank_with_grade_bands(
    students: DataFrame, bands: Mapping[str, int] = GRADE_BANDS
) -> DataFrame:
    """Assign each student a grade band and a row number (``place``) by descending score."""
    return add_row_number(assign_grade_bands(students, bands), ranking_order(), "place")


def above_average(
    register: Register, program_text: str = INFORMATION_PROGRAMS
) -> DataFrame:
    """Return students scoring above the overall mean in programs whose title contains ``program_text``."""
    overall_mean = register.students.agg(avg("score")).scalar()
    above_mean = register.students_of(program_text).filter(col("score") > overall_mean)
    return above_mean.select("student_id", "surname", "score")


def compute_student_ranks(students: DataFrame) -> DataFrame:
    """Compute the overall rank, program rank and program mean for each student with a non-null score.

    Students with the same program and score have the same ranks, so only distinct combinations are
    ranked. This avoids sorting the full students table.
    """
    scored = students.filter(col("score").isNotNull()).select(
        "student_id", "program_id", "score"
    )
    counts = materialize(count_by(scored, "program_id", "score"))
    program_counts = counts.filter(col("program_id").isNotNull())
    overall_ranks, program_ranks = run_concurrently(
        students.sparkSession,
        [
            partial(
                rank_values,
                counts.groupBy("score").agg(F.sum("n").alias("n")),
                "score",
                "overall_place",
            ),
            partial(
                rank_values,
                program_counts,
                "score",
                "program_place",
                within=["program_id"],
            ),
        ],
    )
    program_means = program_counts.groupBy("program_id").agg(
        mean(F.sum(col("score").cast("double") * col("n")), F.sum("n")).alias(
            "program_avg"
        )
    )
    program_stats = join_aggregate(
        program_ranks.drop("n"), program_means, ["program_id"]
    )
    score_ranks = join_aggregate(counts.drop("n"), overall_ranks.drop("n"), ["score"])
    rank_lookup = materialize(
        score_ranks.join(program_stats, ["program_id", "score"], "left")
    )
    ranked = join_aggregate(scored, rank_lookup, ["program_id", "score"])
    return ranked.withColumn("above_program_avg", col("score") > col("program_avg"))
