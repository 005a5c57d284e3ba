"""All names and data entry errors in these tests are synthetic."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tallyworks.plans.loads import ConstraintError
from tallyworks.plans.students import queries, rankings
from tallyworks.plans.students.jobs import (
    run_analysis_job,
    run_report_job,
    build_standard_reports,
)
from tallyworks.plans.students.matching import match_records
from tallyworks.plans.students.register import Register, load_register, read_register
from tallyworks.plans.students.tables import LEVELS, MODES, PROGRAMS, STUDENTS
from tallyworks.sources.tables import read_table
from tests.compare import collect_sorted_rows


@pytest.fixture
def register(table):
    scores_by_level = {1: [90, 90, 89, 75, 74, 60, 59, 56], 2: [None], 3: [100]}
    level_score_pairs = [
        (level, score)
        for level, level_scores in scores_by_level.items()
        for score in level_scores
    ]
    students = [
        (n, level, 1 + n % 2, 1, f"Ученик {n}", "Имя", "-", score)
        for n, (level, score) in enumerate(level_score_pairs)
    ]
    return Register(
        table(students, STUDENTS.schema),
        table(
            [(1, "Первая"), (2, "Вводная"), (3, "Первая"), (4, "Пустая")], LEVELS.schema
        ),
        table([(1, "Информационные сети"), (2, "Ботаника")], PROGRAMS.schema),
        table([(1, "Очная")], MODES.schema),
    )


def test_analysis_job_sorts_by_score_descending_with_nulls_last(register):
    bands, above_average, levels = run_analysis_job(register)
    assert [(row.score, row.band) for row in bands.collect()] == [
        *((score, "Отличник") for score in (100, 90, 90)),
        *((score, "Хорошист") for score in (89, 75)),
        *((score, "Удовл.") for score in (74, 60)),
        *((score, "Неудовл.") for score in (59, 56, None)),
    ]
    assert collect_sorted_rows(above_average.select("student_id", "score")) == [
        (0, 90),
        (2, 89),
    ]
    assert [(row.level_id, row.avg_score) for row in levels.collect()] == [
        (3, 100),
        (1, Decimal("74.13")),
        (2, None),
    ]


def test_report_job_returns_expected_results_for_sample_register(table, tmp_path):
    computing = "Прикладная Информатика"
    economics = "Экономика"
    bachelor = "Бакалавриат"
    # Sample data with known report results. Columns: id, level, program, mode, surname, given name, patronymic, score.
    students = [
        (1, 1, 1, 1, "Иванов", "Иван", "Иванович", 95),
        (2, 1, 1, 1, "Иванов", "Петр", "Сидорович", 88),
        (3, 1, 1, 1, "Петров", "Иван", "Иванович", 92),
        (4, 1, 2, 2, "Сидоров", "Алексей", "Петрович", 75),
        (5, 1, 1, 1, "Смирнов", "Игорь", "Олегович", 98),
        (6, 1, 1, 1, "Кузнецов", "Антон", "Сергеевич", 91),
        (7, 1, 1, 1, "Иванов", "Иван", "Иванович", 85),
        (8, 1, 1, 1, "Иванов", "Сергей", "Павлович", 90),
    ]
    register = Register(
        table(students, STUDENTS.schema),
        table([(1, bachelor), (2, "Магистратура")], LEVELS.schema),
        table([(1, computing), (2, economics)], PROGRAMS.schema),
        table([(1, "Очная"), (2, "Вечерняя"), (3, "Заочная")], MODES.schema),
    )
    reports = run_report_job(register, str(tmp_path))
    expected = {
        "total": [(8,)],
        "programs": [(computing, 7), (economics, 1)],
        "modes": [("Вечерняя", 1), ("Очная", 7)],
        "stats": [(computing, 98, 85, 91.28571428571429), (economics, 75, 75, 75.0)],
        "breakdown": [
            (computing, bachelor, "Очная", 91.28571428571429),
            (economics, bachelor, "Вечерняя", 75.0),
        ],
        "surnames": [("Иванов", 4)],
        "full_names": [("Иванов", "Иван", "Иванович", 2)],
    }
    assert {name: collect_sorted_rows(reports[name]) for name in expected} == expected
    assert collect_sorted_rows(
        reports["top5"].select("place", "surname", "given_name", "score")
    ) == [
        (1, "Смирнов", "Игорь", 98),
        (2, "Иванов", "Иван", 95),
        (3, "Петров", "Иван", 92),
        (4, "Кузнецов", "Антон", 91),
        (5, "Иванов", "Сергей", 90),
    ]


def test_summary_reports_share_aggregate_without_scanning_students(spark, sample_dir):
    reports = build_standard_reports(read_register(spark, sample_dir))
    input_files = [
        set(reports[name].inputFiles())
        for name in ("total", "programs", "modes", "stats", "breakdown")
    ]
    assert set.intersection(*input_files)
    assert not any(
        file.endswith("students.parquet") for file in set.union(*input_files)
    )


def test_top_students_filters_by_program_and_limits_to_k(register):
    top_students_df = rankings.top_students(register, program="Ботаника", k=2)
    assert [(row.place, row.student_id) for row in top_students_df.collect()] == [
        (1, 9),
        (2, 1),
    ]


def test_load_register_enforces_primary_keys_but_not_foreign_keys(register):
    assert (
        load_register(
            register._replace(programs=register.programs.limit(0))
        ).students.count()
        == 10
    )
    with pytest.raises(ConstraintError, match="study_modes"):
        load_register(register._replace(modes=register.modes.union(register.modes)))


def get_duplicate_clusters(matched_df):
    clusters = defaultdict(set)
    rows = matched_df.collect()
    for row in rows:
        clusters[row.person_id].add(row.student_id)
    assert all(person_id == min(ids) for person_id, ids in clusters.items())
    assert all(row.n_records == len(clusters[row.person_id]) for row in rows)
    return {frozenset(ids) for ids in clusters.values() if len(ids) > 1}


def generate_distinct_people(rng, n):
    """Generate records for n distinct people with a skewed (Zipf) name distribution."""

    def generate_names(pool_size, suffix):
        stems = [
            "".join(rng.choices("бвгдзклмнпрстаеиоу", k=6)).title()
            for _ in range(pool_size)
        ]
        return rng.choices(
            [stem + suffix for stem in stems],
            [1 / rank for rank in range(1, pool_size + 1)],
            k=n,
        )

    full_names = zip(
        generate_names(3000, "ов"), generate_names(200, "ий"), generate_names(200, "ич")
    )
    return [
        [*map(rng.randrange, (3, 40, 3)), *name, rng.randint(40, 100)]
        for name in full_names
    ]


def with_placeholder_name(records):
    """Return the records with their name fields replaced by a placeholder that no other records use."""
    return [
        [*record[:3], "Не указана", "Не указано", "Не указано", record[6]]
        for record in records
    ]


@pytest.mark.parametrize("n_unnamed", [0, 12, 2620])
def test_matching_finds_injected_duplicates_without_merging_distinct_people_with_same_name(
    table, n_unnamed
):
    def swap_letters(name):
        return name[:2] + name[3] + name[2] + name[4:]

    rng = random.Random(5)
    corruptions = [
        (3, str.upper),
        (3, " {}\N{NO-BREAK SPACE}".format),
        (3, swap_letters),
        (4, "{}, мл.".format),
        (4, lambda name: name[:-1]),
        (5, lambda _: "-"),
        (1, lambda _: 999),
        (6, lambda _: None),
    ]
    records, expected_clusters = generate_distinct_people(rng, 5000), set()
    for original_id in range(240):
        column_index, corrupt = corruptions[original_id % len(corruptions)]
        expected_clusters.add(frozenset({original_id, len(records)}))
        records.append(
            [
                corrupt(value) if index == column_index else value
                for index, value in enumerate(records[original_id])
            ]
        )
    n_named = len(records)
    records += with_placeholder_name(generate_distinct_people(rng, n_unnamed))

    clusters = get_duplicate_clusters(
        match_records(
            table([(n, *record) for n, record in enumerate(records)], STUDENTS.schema)
        )
    )
    assert len(clusters & expected_clusters) >= 0.97 * len(expected_clusters)
    assert len(clusters & expected_clusters) >= 0.97 * len(clusters)
    assert [cluster for cluster in clusters if max(cluster) >= n_named] == []


def test_matching_distinguishes_duplicates_from_siblings_and_missing_names(table):
    cases = [
        [0, 1, 0, "Жалвинов", "Евлампий", "Ипатьевич", 70],
        [1, 9, 2, "ЖАЛВИНОВ", "Евлампий", "Ипатьевич", 95],
        [1, 9, 2, "Жалвинов", "Евлампий", None, 95],
        [0, 2, 0, "Хмыжев", "Тихомир", "Ярополкович", 80],
        [0, 2, 0, "Хмыжев", "Святогор", "Ярополкович", 80],
        [0, 2, 0, "Хмыжев", "", "Ярополкович", 80],
        [0, 3, 0, None, "-", "NULL", 60],
        [0, 3, 0, "", None, None, 60],
    ]
    records = cases + generate_distinct_people(random.Random(5), 200)
    clusters = get_duplicate_clusters(
        match_records(
            table([(n, *record) for n, record in enumerate(records)], STUDENTS.schema)
        )
    )
    assert clusters == {frozenset({0, 1, 2})}


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_matching_returns_every_student_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    matched_df = queries.match_student_records(spark, data_dir)
    assert collect_sorted_rows(matched_df.select("student_id")) == collect_sorted_rows(
        read_table(spark, data_dir, STUDENTS).select("student_id")
    )
