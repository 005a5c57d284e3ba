"""Student jobs: standard report export and score analysis."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyworks.plans.students import namesakes, rankings, summaries
from tallyworks.plans.students.register import SPECS, Register, load_register
from tallyworks.plans.students.tables import ENROLMENT
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_files import export_tables
from tallyworks.sources.scratch import materialize


class AnalysisResults(NamedTuple):
    """Outputs of the analysis job. ``bands`` and ``levels`` are sorted by rank, best first."""

    bands: DataFrame
    above_average: DataFrame
    levels: DataFrame


def build_standard_reports(register: Register) -> dict[str, DataFrame]:
    """Build the standard reports, keyed by name. The five summaries share one scan of the students table."""
    partial_aggs = materialize(
        summaries.compute_partial_aggregates(register.students, *ENROLMENT)
    )
    return {
        "total": partial_aggs.agg(*summaries.merge_partial_aggregates()).select("n"),
        "programs": summaries.count_students_by(register, "program", partial_aggs),
        "modes": summaries.count_students_by(register, "study_mode", partial_aggs),
        "stats": summaries.compute_program_score_stats(register, partial_aggs),
        "breakdown": summaries.compute_score_breakdown(register, partial_aggs),
        "top5": rankings.top_students(register),
        "surnames": namesakes.find_shared_surnames(register.students),
        "full_names": namesakes.find_shared_full_names(register.students),
    }


def run_report_job(raw_register: Register, report_dir: str) -> dict[str, DataFrame]:
    """Load the register, and write its tables (as ``table_<name>``) and reports to ``report_dir`` as CSV.

    Returns DataFrames that read back the exported files, keyed by name.
    """
    register = load_register(raw_register)
    spark = raw_register.students.sparkSession
    table_dumps = {f"table_{spec.name}": df for spec, df in zip(SPECS, register)}
    export = partial(export_tables, spark, folder=report_dir)
    tables, reports = run_concurrently(
        spark,
        [
            partial(export, table_dumps),
            lambda: export(build_standard_reports(register)),
        ],
    )
    return tables | reports


def run_analysis_job(raw_register: Register) -> AnalysisResults:
    """Load the register, assign grade bands, find above-average information program students and rank levels.

    Patronymics are dropped before loading because no analysis uses them.
    """
    register = load_register(
        raw_register._replace(students=raw_register.students.drop("patronymic"))
    )
    return AnalysisResults(
        bands=rankings.assign_grade_bands(register.students).orderBy(
            *rankings.ranking_order()
        ),
        above_average=rankings.above_average(register),
        levels=summaries.summarize_levels(register).orderBy("place"),
    )
