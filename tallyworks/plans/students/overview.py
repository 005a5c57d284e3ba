"""Exploratory queries over a student register data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyworks.operators.constraints import find_check_violations
from tallyworks.operators.grouping import count_by
from tallyworks.plans.students import rankings, summaries
from tallyworks.plans.students.register import read_register
from tallyworks.plans.students.tables import ENROLMENT, SCORE_IN_RANGE, STUDENTS
from tallyworks.sources.tables import inline_table, read_table


def register_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the non-null count of each column in the students table."""
    return read_table(spark, data_dir, STUDENTS).agg(
        *(count(name).alias(name) for name in STUDENTS.columns)
    )


def mistyped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range scores. Reports include these scores unchanged."""
    violations = find_check_violations(
        read_table(spark, data_dir, STUDENTS),
        replace(STUDENTS, checks=(SCORE_IN_RANGE,)),
    )
    return violations.select("student_id", "rule", "bad_value")


def students_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per level title."""
    return summaries.count_students_by(read_register(spark, data_dir), "level")


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per combination of level, program and mode id, including null and unknown ids."""
    return count_by(read_table(spark, data_dir, STUDENTS), *ENROLMENT)


def mean_score_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per study mode."""
    return summaries.compute_statistics_by(
        read_register(spark, data_dir), "study_mode"
    ).select("study_mode", "avg_score")


def level_and_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount and the maximum, minimum and mean score per level and study mode."""
    return summaries.compute_statistics_by(
        read_register(spark, data_dir), "level", "study_mode"
    )


def grading_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grade band with its minimum score and its student count, which may be 0."""
    bands = [*summaries.GRADE_BANDS.items(), (summaries.FAILING_BAND, None)]
    counts = count_by(
        rankings.assign_grade_bands(read_table(spark, data_dir, STUDENTS)), "band"
    )
    return (
        inline_table(spark, bands, "band string, lowest_score int")
        .join(counts, "band", "left")
        .fillna({"n": 0})
    )


def students_best_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all students with their grade band, sorted by descending score with nulls last."""
    return rankings.assign_grade_bands(read_table(spark, data_dir, STUDENTS)).orderBy(
        *rankings.ranking_order()
    )


def students_of_field(
    spark: SparkSession,
    data_dir: str,
    program_text: str = rankings.INFORMATION_PROGRAMS,
) -> DataFrame:
    """Return the students in programs whose title contains ``program_text``."""
    return (
        read_register(spark, data_dir)
        .students_of(program_text)
        .select(*STUDENTS.columns)
    )
