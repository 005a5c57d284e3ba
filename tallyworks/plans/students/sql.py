"""Reference DuckDB SQL for the expected results of the student queries. Each constant is named after its query."""

_JOIN_PROGRAMS = (
    "JOIN (SELECT program_id, title AS program FROM study_programs) USING (program_id)"
)
_JOIN_LEVELS = (
    "JOIN (SELECT level_id, title AS level FROM study_levels) USING (level_id)"
)
_JOIN_MODES = (
    "JOIN (SELECT mode_id, title AS study_mode FROM study_modes) USING (mode_id)"
)
_BAND = """CASE WHEN score >= 90 THEN 'Отличник' WHEN score >= 75 THEN 'Хорошист'
                WHEN score >= 60 THEN 'Удовл.' ELSE 'Неудовл.' END"""
_RANKING_ORDER = "ORDER BY score DESC NULLS LAST, student_id"

STUDENT_COUNT = "SELECT count(*) AS n FROM students"

STUDENTS_BY_PROGRAM = (
    f"SELECT program, count(*) AS n FROM students {_JOIN_PROGRAMS} GROUP BY ALL"
)

STUDENTS_BY_MODE = (
    f"SELECT study_mode, count(*) AS n FROM students {_JOIN_MODES} GROUP BY ALL"
)

PROGRAM_SCORE_STATS = f"""
SELECT program, max(score) AS max_score, min(score) AS min_score, avg(score) AS avg_score
FROM students {_JOIN_PROGRAMS} GROUP BY ALL
"""

SCORE_BREAKDOWN = f"""
SELECT program, level, study_mode, avg(score) AS avg_score FROM students {_JOIN_PROGRAMS} {_JOIN_LEVELS} {_JOIN_MODES} GROUP BY ALL
"""

SCORE_SUBTOTALS = f"""
SELECT (3 - grouping(program) - grouping(level) - grouping(study_mode))::INT AS depth, program, level, study_mode,
       count(*) AS n, avg(score) AS avg_score, max(score) AS best_score
FROM students {_JOIN_PROGRAMS} {_JOIN_LEVELS} {_JOIN_MODES}
GROUP BY ROLLUP (program, level, study_mode)
"""

LEVEL_SUMMARY = f"""
SELECT *, row_number() OVER (ORDER BY avg_score DESC NULLS LAST, level_id)::INT AS place
FROM (
    SELECT level_id, level, count(*) AS n,
           sign(sum(score)) * ((200 * abs(sum(score)) + count(score)) // (2 * count(score))) / 100 AS avg_score,
           max(score) AS best_score
    FROM students {_JOIN_LEVELS} GROUP BY ALL)
"""

BAND_SHARES_BY_PROGRAM = f"""
SELECT program, band, count(*) FILTER (band = earned) AS n, count(*) FILTER (band = earned) / count(*) AS share
FROM (
    SELECT program, {_BAND} AS earned, unnest(['Отличник', 'Хорошист', 'Удовл.', 'Неудовл.']) AS band
    FROM students {_JOIN_PROGRAMS})
GROUP BY ALL
"""

SCHOLARSHIP_LISTS = f"""
SELECT program, study_mode, row_number() OVER (PARTITION BY program, study_mode {_RANKING_ORDER})::INT AS place,
       student_id, surname, given_name, score
FROM students {_JOIN_PROGRAMS} {_JOIN_MODES}
QUALIFY place <= 5
"""

TOP_STUDENTS = f"""
SELECT * EXCLUDE (program, study_mode) FROM ({SCHOLARSHIP_LISTS})
WHERE program = 'Прикладная Информатика' AND study_mode = 'Очная'
"""

GRADE_BANDS = f"""
SELECT student_id, surname, score, {_BAND} AS band, row_number() OVER ({_RANKING_ORDER}) AS place FROM students
"""

ABOVE_AVERAGE_STUDENTS = f"""
SELECT student_id, surname, score
FROM (SELECT *, sum(score) OVER () AS total, count(score) OVER () AS n FROM students) {_JOIN_PROGRAMS}
WHERE contains(program, 'Информационные') AND score::HUGEINT * n > total
"""

STUDENT_STANDING = """
SELECT student_id, program_id, score, rank() OVER (ORDER BY score DESC) AS overall_place,
       if(program_id IS NULL, NULL, rank() OVER (PARTITION BY program_id ORDER BY score DESC)) AS program_place,
       if(program_id IS NULL, NULL, avg(score) OVER (PARTITION BY program_id)) AS program_avg,
       score > program_avg AS above_program_avg
FROM students WHERE score IS NOT NULL
"""

SHARED_SURNAMES = (
    "SELECT surname, count(*) AS n FROM students GROUP BY ALL HAVING n > 1"
)

SHARED_FULL_NAMES = "SELECT surname, given_name, patronymic, count(*) AS n FROM students GROUP BY ALL HAVING n > 1"

NAMESAKE_ROSTER = """
SELECT student_id, surname, given_name, patronymic, count(*) OVER namesakes AS n,
       min(student_id) OVER namesakes AS first_student_id, student_id > min(student_id) OVER copies AS is_copy
FROM students
WINDOW namesakes AS (PARTITION BY surname, given_name, patronymic),
       copies AS (PARTITION BY surname, given_name, patronymic, level_id, program_id, mode_id, score)
QUALIFY n > 1
"""

STUDENTS_CSV_DUMP = """
SELECT * REPLACE (nullif(surname, '') AS surname, nullif(given_name, '') AS given_name,
                  nullif(patronymic, '') AS patronymic)
FROM students
"""

STUDENT_REPORTS_FULL_RUN = f"""
SELECT report, nullif(label1, '') AS label1, nullif(label2, '') AS label2, nullif(label3, '') AS label3,
       n, max_score, min_score, score
FROM (
    SELECT 'total' AS report, n FROM ({STUDENT_COUNT})
    UNION ALL BY NAME SELECT 'programs' AS report, program AS label1, n FROM ({STUDENTS_BY_PROGRAM})
    UNION ALL BY NAME SELECT 'modes' AS report, study_mode AS label1, n FROM ({STUDENTS_BY_MODE})
    UNION ALL BY NAME SELECT 'stats' AS report, program AS label1, max_score, min_score, avg_score AS score
        FROM ({PROGRAM_SCORE_STATS})
    UNION ALL BY NAME SELECT 'breakdown' AS report, program AS label1, level AS label2, study_mode AS label3,
        avg_score AS score FROM ({SCORE_BREAKDOWN})
    UNION ALL BY NAME SELECT 'top5' AS report, surname AS label1, given_name AS label2, score, place AS n
        FROM ({TOP_STUDENTS})
    UNION ALL BY NAME SELECT 'surnames' AS report, surname AS label1, n FROM ({SHARED_SURNAMES})
    UNION ALL BY NAME SELECT 'full_names' AS report, surname AS label1, given_name AS label2, patronymic AS label3, n
        FROM ({SHARED_FULL_NAMES}))
"""

STUDENT_ANALYSIS_FULL_RUN = f"""
SELECT 'bands' AS report, student_id AS row_id, surname AS label, score, band FROM ({GRADE_BANDS})
UNION ALL BY NAME
SELECT 'above_average' AS report, student_id AS row_id, surname AS label, score FROM ({ABOVE_AVERAGE_STUDENTS})
UNION ALL BY NAME
SELECT 'levels' AS report, level_id AS row_id, level AS label, best_score AS score, n, avg_score FROM ({LEVEL_SUMMARY})
"""

REGISTER_COMPLETENESS = "SELECT count(COLUMNS(*)) FROM students"

MISTYPED_SCORES = """
SELECT student_id, 'score_0_to_100' AS rule, score AS bad_value FROM students WHERE score < 0 OR score > 100
"""

STUDENTS_BY_LEVEL = (
    f"SELECT level, count(*) AS n FROM students {_JOIN_LEVELS} GROUP BY ALL"
)

CLASS_SIZES = (
    "SELECT level_id, program_id, mode_id, count(*) AS n FROM students GROUP BY ALL"
)

MEAN_SCORE_BY_MODE = f"SELECT study_mode, avg(score) AS avg_score FROM students {_JOIN_MODES} GROUP BY ALL"

LEVEL_AND_MODE_STATS = f"""
SELECT level, study_mode, count(*) AS n, max(score) AS max_score, min(score) AS min_score, avg(score) AS avg_score
FROM students {_JOIN_LEVELS} {_JOIN_MODES} GROUP BY ALL
"""

GRADING_SCALE = f"""
SELECT band, lowest_score, count(student_id) AS n
FROM (VALUES ('Отличник', 90), ('Хорошист', 75), ('Удовл.', 60), ('Неудовл.', NULL)) AS bands(band, lowest_score)
LEFT JOIN ({GRADE_BANDS}) USING (band)
GROUP BY ALL
"""

STUDENTS_BEST_FIRST = (
    f"SELECT student_id, surname, score, {_BAND} AS band FROM students {_RANKING_ORDER}"
)

STUDENTS_OF_FIELD = f"SELECT students.* FROM students {_JOIN_PROGRAMS} WHERE contains(program, 'Информационные')"
