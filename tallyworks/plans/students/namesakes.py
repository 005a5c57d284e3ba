"""Find students with identical names. Comparisons are null-safe, and null differs from the empty string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hll_sketch_estimate, lit

from tallyworks.functions.sketches import distinct_sketch
from tallyworks.operators.grouping import find_duplicate_keys
from tallyworks.operators.joins import join_aggregate
from tallyworks.plans.students.tables import ENROLMENT, FULL_NAME


def find_shared_surnames(students: DataFrame) -> DataFrame:
    """Return the surnames shared by more than one student."""
    return find_duplicate_keys(students, "surname")


def find_shared_full_names(students: DataFrame) -> DataFrame:
    """Return the full names shared by more than one student."""
    return find_duplicate_keys(students, *FULL_NAME)


def build_roster(students: DataFrame) -> DataFrame:
    """List the students who share a full name; ``is_copy`` flags an exact duplicate of an earlier record."""

    def find_duplicate_groups(*columns: str) -> DataFrame:
        groups = students.groupBy(*columns).agg(
            count("*").alias("n"), F.min("student_id").alias("first_student_id")
        )
        return groups.filter(col("n") > 1)

    dedup_key = (*FULL_NAME, *ENROLMENT, "score")
    originals = find_duplicate_groups(*dedup_key).select(
        *dedup_key, col("first_student_id").alias("original_id")
    )
    name_matches = join_aggregate(
        join_aggregate(students, find_duplicate_groups(*FULL_NAME), FULL_NAME),
        originals,
        dedup_key,
        "left",
    )
    is_duplicate = coalesce(col("original_id") < col("student_id"), lit(False))
    return name_matches.select(
        "student_id", *FULL_NAME, "n", "first_student_id", is_duplicate.alias("is_copy")
    )


def estimate_distinct_names(students: DataFrame) -> DataFrame:
    """Return the exact headcount and approximate distinct surname and full name counts per program id."""
    return students.groupBy("program_id").agg(
        count("*").alias("n"),
        hll_sketch_estimate(distinct_sketch("surname")).alias("surnames"),
        hll_sketch_estimate(distinct_sketch(*FULL_NAME)).alias("full_names"),
    )
