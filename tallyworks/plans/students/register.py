"""The student register: the students table and its three lookup tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.text import contains_text
from tallyworks.plans.loads import require_sound
from tallyworks.plans.students.tables import LEVELS, MODES, PROGRAMS, STUDENTS
from tallyworks.session import run_concurrently
from tallyworks.sources.tables import conform_to_schema, read_table

SPECS = (STUDENTS, LEVELS, PROGRAMS, MODES)
# Maps each title column, as named in reports, to the join key of its lookup table.
TITLE_JOIN_KEYS = {
    "level": "level_id",
    "program": "program_id",
    "study_mode": "mode_id",
}


class Register(NamedTuple):
    """The four register tables, in the same order as ``SPECS``."""

    students: DataFrame
    levels: DataFrame
    programs: DataFrame
    modes: DataFrame

    def with_titles(self, df: DataFrame, *title_columns: str) -> DataFrame:
        """Add ``title_columns`` from the lookup tables, dropping rows with a null or unmatched join key."""
        lookups = {
            "level": self.levels,
            "program": self.programs,
            "study_mode": self.modes,
        }
        for column in title_columns:
            df = df.join(
                lookups[column].withColumnRenamed("title", column),
                TITLE_JOIN_KEYS[column],
            )
        return df

    def students_of(self, program_text: str) -> DataFrame:
        """Return students in programs whose title contains ``program_text``."""
        programs = self.programs.filter(contains_text(col("title"), program_text))
        return self.students.join(programs, "program_id", "left_semi")


def read_register(spark: SparkSession, data_dir: str) -> Register:
    """Read the register tables from ``data_dir``."""
    return Register(*(read_table(spark, data_dir, spec) for spec in SPECS))


def load_register(source: Register) -> Register:
    """Conform each table to its declared schema. Raises ConstraintError on a null or duplicate primary key."""
    register = Register(
        *(conform_to_schema(df, spec) for df, spec in zip(source, SPECS))
    )
    checks = [partial(require_sound, df, spec) for df, spec in zip(register, SPECS)]
    run_concurrently(register.students.sparkSession, checks)
    return register
