"""Table specs for the student register. Primary keys are enforced; foreign keys are only audited."""

from tallyworks.sources.specs import Check, Field, ForeignKey, TableSpec


def _build_lookup_spec(name: str, key: str) -> TableSpec:
    return TableSpec(
        name,
        (Field(key, "bigint", required=True), Field("title", "string")),
        key=(key,),
    )


LEVELS = _build_lookup_spec("study_levels", "level_id")
PROGRAMS = _build_lookup_spec("study_programs", "program_id")
MODES = _build_lookup_spec("study_modes", "mode_id")

ENROLMENT = ("level_id", "program_id", "mode_id")
FULL_NAME = ("surname", "given_name", "patronymic")

# This check is not enforced on load, and reports include out-of-range scores.
SCORE_IN_RANGE = Check("score_0_to_100", "score", "score BETWEEN 0 AND 100")

STUDENTS = TableSpec(
    "students",
    (
        Field("student_id", "bigint", required=True),
        *(Field(name, "bigint") for name in ENROLMENT),
        *(Field(name, "string") for name in FULL_NAME),
        Field("score", "bigint"),
    ),
    key=("student_id",),
    foreign_keys=(
        ForeignKey("level_id", LEVELS.name),
        ForeignKey("program_id", PROGRAMS.name),
        ForeignKey("mode_id", MODES.name),
    ),
)
