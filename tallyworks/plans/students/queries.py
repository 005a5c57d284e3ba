"""Query entry points for the student jobs and reports, reading the register from a data directory.

Exports are written to a scratch folder; call the jobs directly to write to a persistent location.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.operators.grouping import count_by, union_by_name
from tallyworks.plans.results import cast_decimals_to_double
from tallyworks.plans.students import (
    jobs,
    matching,
    models,
    namesakes,
    rankings,
    summaries,
)
from tallyworks.plans.students.register import read_register
from tallyworks.plans.students.tables import STUDENTS
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.scratch import create_scratch_folder
from tallyworks.sources.tables import read_table

# Per-report column renames, used to union a job's reports into a common schema.
_REPORT_LAYOUT = {
    "total": {},
    "programs": {"program": "label1"},
    "modes": {"study_mode": "label1"},
    "stats": {"program": "label1", "avg_score": "score"},
    "breakdown": {
        "program": "label1",
        "level": "label2",
        "study_mode": "label3",
        "avg_score": "score",
    },
    "top5": {"surname": "label1", "given_name": "label2", "place": "n"},
    "surnames": {"surname": "label1"},
    "full_names": {"surname": "label1", "given_name": "label2", "patronymic": "label3"},
}
_ANALYSIS_LAYOUT = {
    "bands": {"student_id": "row_id", "surname": "label"},
    "above_average": {"student_id": "row_id", "surname": "label"},
    "levels": {"level_id": "row_id", "level": "label", "best_score": "score"},
}


def _read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STUDENTS)


def _union_reports(
    reports: Mapping[str, DataFrame], layout: Mapping[str, dict[str, str]]
) -> DataFrame:
    return union_by_name(
        reports[name].withColumnsRenamed(renames).withColumn("report", lit(name))
        for name, renames in layout.items()
    )


def student_reports_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return the union of its eight reports, read back from CSV."""
    exports = jobs.run_report_job(
        read_register(spark, data_dir), create_scratch_folder(spark, "exports")
    )
    combined = _union_reports(exports, _REPORT_LAYOUT)
    return combined.select(
        "report", "label1", "label2", "label3", "n", "max_score", "min_score", "score"
    )


def student_analysis_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and return the union of its three results."""
    combined = _union_reports(
        jobs.run_analysis_job(read_register(spark, data_dir))._asdict(),
        _ANALYSIS_LAYOUT,
    )
    return cast_decimals_to_double(
        combined.select("report", "row_id", "label", "score", "band", "n", "avg_score")
    )


def students_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the students table to CSV and read it back."""
    exports = export_tables(
        spark,
        {STUDENTS.name: _read_students(spark, data_dir)},
        create_scratch_folder(spark, "exports"),
    )
    return exports[STUDENTS.name]


def student_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all students."""
    return count_by(_read_students(spark, data_dir))


def students_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by program title."""
    return summaries.count_students_by(read_register(spark, data_dir), "program")


def students_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by study mode."""
    return summaries.count_students_by(read_register(spark, data_dir), "study_mode")


def program_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean score per program title."""
    return summaries.compute_program_score_stats(read_register(spark, data_dir))


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per program, level and study mode."""
    return summaries.compute_score_breakdown(read_register(spark, data_dir))


def score_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student counts and score statistics by program, level and study mode, with subtotals."""
    return summaries.compute_score_subtotals(read_register(spark, data_dir))


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count, rounded mean and max score per level, ranked by the rounded mean."""
    return cast_decimals_to_double(
        summaries.summarize_levels(read_register(spark, data_dir))
    )


def band_shares_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade band distribution for each program."""
    return summaries.compute_band_shares(read_register(spark, data_dir))


def top_students(
    spark: SparkSession,
    data_dir: str,
    program: str = rankings.SCHOLARSHIP_PROGRAM,
    study_mode: str = rankings.FULL_TIME,
    k: int = rankings.SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the scholarship shortlist for the given program and study mode."""
    return rankings.top_students(read_register(spark, data_dir), program, study_mode, k)


def scholarship_lists(
    spark: SparkSession, data_dir: str, k: int = rankings.SHORTLIST_LENGTH
) -> DataFrame:
    """Return the scholarship shortlist for each program and study mode."""
    return rankings.build_scholarship_lists(read_register(spark, data_dir), k)


def grade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's grade band and overall rank."""
    return rankings.rank_with_grade_bands(_read_students(spark, data_dir))


def above_average_students(
    spark: SparkSession,
    data_dir: str,
    program_text: str = rankings.INFORMATION_PROGRAMS,
) -> DataFrame:
    """Return students scoring above the overall mean in programs whose title contains ``program_text``."""
    return rankings.above_average(read_register(spark, data_dir), program_text)


def student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students with a non-null score, both overall and within their program."""
    return rankings.compute_student_ranks(_read_students(spark, data_dir))


def shared_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surnames shared by multiple students."""
    return namesakes.find_shared_surnames(_read_students(spark, data_dir))


def shared_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full names shared by multiple students."""
    return namesakes.find_shared_full_names(_read_students(spark, data_dir))


def namesake_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who share a full name, flagging duplicate records."""
    return namesakes.build_roster(_read_students(spark, data_dir))


def approx_distinct_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct name counts per program, as a cheap indicator of shared names."""
    return namesakes.estimate_distinct_names(_read_students(spark, data_dir))


def match_student_records(
    spark: SparkSession,
    data_dir: str,
    max_chance_matches: float = matching.MAX_CHANCE_MATCHES,
) -> DataFrame:
    """Link each student record to the person it most likely represents (entity resolution)."""
    return matching.match_records(_read_students(spark, data_dir), max_chance_matches)


def predict_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's actual score and the score predicted from their level, program and study mode."""
    return models.predict_scores(_read_students(spark, data_dir))
