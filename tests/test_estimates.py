"""Test sketch estimates against exact counts, and models against NumPy reference fits."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyworks.plans.orders import models as order_models
from tallyworks.plans.orders import queries as orders
from tallyworks.plans.orders.sql import WITH_LOADED
from tallyworks.plans.shop import queries as shop
from tallyworks.plans.shop.requests import find_heavy_hitters
from tallyworks.plans.shop.sales import History, estimate_distinct_products
from tallyworks.plans.students import queries as students
from tallyworks.plans.students.models import predict_scores
from tallyworks.plans.students.namesakes import estimate_distinct_names
from tests.compare import collect_sorted_rows, run_sql

ORDERS_SCHEMA = "order_id int, amount decimal(18,2), completion_date date, is_completed int, status_sent boolean, received_on date"
STUDENTS_SCHEMA = "student_id bigint, level_id bigint, program_id bigint, mode_id bigint, score bigint"


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def group_sql_results(sql, data_dir):
    groups = defaultdict(list)
    for key, *values in select(sql, data_dir):
        groups[key].append(tuple(values))
    return dict(groups)


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_amount_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_month = group_sql_results(
        f"{WITH_LOADED} SELECT date_trunc('month', completion_date)::DATE, amount FROM loaded",
        data_dir,
    )
    actual = collect_sorted_rows(orders.approx_order_amount_quantiles(spark, data_dir))
    assert len(actual) == len(amounts_by_month)
    for month, n, *estimates in actual:
        amounts = sorted(float(amount) for (amount,) in amounts_by_month[month])
        assert n == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.001) * n + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.001) * n - 1


def test_distinct_name_counts_are_within_five_percent(spark, data_dir):
    names_by_program = group_sql_results(
        "SELECT program_id, surname, given_name, patronymic FROM students", data_dir
    )
    actual = {
        program_id: tuple(counts)
        for program_id, *counts in collect_sorted_rows(
            students.approx_distinct_student_names(spark, data_dir)
        )
    }
    assert actual == {
        program_id: (
            len(names),
            approx_distinct_count(name[0] for name in names),
            approx_distinct_count(names),
        )
        for program_id, names in names_by_program.items()
    }


def test_distinct_product_counts_are_within_five_percent(spark, data_dir):
    products_by_day = group_sql_results(
        "SELECT sale_date, product_id FROM sale_items JOIN receipts USING (receipt_id)",
        data_dir,
    )
    products_by_day.pop(None, None)
    trailing_week_products = {
        day: [
            product
            for lag in range(7)
            for product in products_by_day.get(day - timedelta(lag), [])
        ]
        for day in products_by_day
    }
    actual = {
        day: tuple(counts)
        for day, *counts in collect_sorted_rows(
            shop.approx_products_sold_per_day(spark, data_dir)
        )
    }
    assert actual == {
        day: (
            len(products),
            approx_distinct_count(products),
            approx_distinct_count(trailing_week_products[day]),
        )
        for day, products in products_by_day.items()
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_distinct_name_counts_are_within_three_percent_at_high_cardinality(spark):
    name_columns = {
        "surname": col("id") % 240_000,
        "given_name": col("id") % 720_000,
        "patronymic": lit(None),
    }
    students_df = spark.range(1_000_000).withColumns(
        {name: column.cast("string") for name, column in name_columns.items()}
    )
    actual = collect_sorted_rows(
        estimate_distinct_names(students_df.withColumn("program_id", col("id") % 2))
    )
    n_surnames, n_full_names = (pytest.approx(n, rel=0.03) for n in (120_000, 360_000))
    assert actual == [
        (program_id, 500_000, n_surnames, n_full_names) for program_id in (0, 1)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_distinct_product_counts_are_within_three_percent_at_high_cardinality(
    spark, table
):
    receipts_df = table(
        [(day, date(2025, 1, 1 + day)) for day in range(9)],
        "receipt_id bigint, sale_date date",
    )
    sale_items_df = spark.range(9 * 150_000).selectExpr(
        "id % 9 AS receipt_id", "id div 9 + id % 9 * 50000 AS product_id"
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            estimate_distinct_products(
                History(sale_items_df, receipts_df, products=None)
            )
        )
    ]
    assert actual == [
        pytest.approx((150_000, 150_000 + 50_000 * min(day, 6)), rel=0.03)
        for day in range(9)
    ]


def assert_heavy_hitter_names(actual, names):
    counts, total = Counter(names), len(names)
    estimates = {name: estimate for name, estimate, _ in actual}
    assert {n_total for *_, n_total in actual} <= {total}
    assert {name for name, n in counts.items() if n >= 0.005 * total} <= set(estimates)
    for name, estimate in estimates.items():
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_finds_heavy_hitter_product_names(spark, data_dir):
    names = [
        name
        for (name,) in select("SELECT product_name FROM sale_requests", data_dir)
        if name
    ]
    assert_heavy_hitter_names(
        collect_sorted_rows(shop.approx_most_requested(spark, data_dir)), names
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    product_name = (
        when(bucket < 5, "at the bound")
        .when(bucket < 8, "below it")
        .when(bucket < 340, "a third")
    )
    requests_df = spark.range(400_000).select(
        product_name.otherwise(col("id").cast("string")).alias("product_name")
    )
    assert_heavy_hitter_names(
        collect_sorted_rows(find_heavy_hitters(requests_df)),
        requests_df.toArrow()[0].to_pylist(),
    )


def test_predicted_scores_achieve_least_squares_mse(spark, data_dir):
    predictions = {
        student_id: prediction
        for student_id, _, prediction in collect_sorted_rows(
            students.predict_student_scores(spark, data_dir)
        )
    }
    student_rows = select(
        "SELECT student_id, score, level_id, program_id, mode_id FROM students",
        data_dir,
    )
    assert len(predictions) == len(student_rows)
    assert np.isfinite(list(predictions.values())).all()
    assert len(
        {
            (*features, predictions[student_id])
            for student_id, _, *features in student_rows
        }
    ) == len({tuple(features) for _, _, *features in student_rows})

    training_rows = [
        row for row in student_rows if row[1] is not None and 0 <= row[1] <= 100
    ]
    if training_rows:
        categories = {
            (column, row[column]) for row in training_rows for column in (2, 3, 4)
        }
        design_matrix = np.array(
            [
                [row[column] == value for column, value in categories]
                for row in training_rows
            ],
            dtype=float,
        )
        scores = np.array([row[1] for row in training_rows])
        optimal_mse = np.mean(
            (design_matrix @ np.linalg.lstsq(design_matrix, scores)[0] - scores) ** 2
        )
        assert (
            np.mean(([predictions[row[0]] for row in training_rows] - scores) ** 2)
            <= optimal_mse + 0.001
        )


def test_predict_scores_imputes_missing_and_ignores_out_of_range_scores(table):
    def true_score(level, program):
        return 50 + {1: 0, 2: 10, None: 25}[level] + 5 * program

    feature_grid = [(level, program) for level in (1, 2, None) for program in (0, 1, 2)]
    scores = [None, *(true_score(*features) for features in feature_grid[1:-1]), 740]
    rows = [
        (student_id, *features, 1, score)
        for student_id, (features, score) in enumerate(zip(feature_grid, scores))
    ]
    students_df = table(rows, STUDENTS_SCHEMA)
    assert [
        row[2] for row in collect_sorted_rows(predict_scores(students_df))
    ] == pytest.approx([true_score(*features) for features in feature_grid], abs=0.01)


def test_fits_thousands_of_programs_and_outlier_in_rare_program_has_large_residual(
    table,
):
    rng = np.random.default_rng(0)
    programs = np.append(np.repeat(np.arange(1, 6500), 4), [0, 0, 0])
    levels = np.arange(len(programs)) % 3
    modes = rng.integers(0, 3, len(programs))
    scores = (
        30 + programs % 20 + 6 * levels + 3 * modes + rng.integers(-2, 3, len(programs))
    )
    scores[-1] = 100
    rows = np.column_stack(
        [np.arange(len(scores)), levels, programs, modes, scores]
    ).tolist()
    residuals = scores - [
        row[2]
        for row in collect_sorted_rows(predict_scores(table(rows, STUDENTS_SCHEMA)))
    ]

    def demean_by_program(values):
        return (
            values - (np.bincount(programs, values) / np.bincount(programs))[programs]
        )

    design_matrix = np.column_stack(
        [demean_by_program(ids == value) for ids in (levels, modes) for value in (1, 2)]
    )
    assert np.mean(residuals**2) == pytest.approx(
        np.linalg.lstsq(design_matrix, demean_by_program(scores))[1][0] / len(scores)
    )
    assert residuals[-1] > 30 and np.abs(residuals[:-3]).max() < 5


def test_completion_probabilities_generalise_to_later_orders(table):
    rng = random.Random(0)
    rows = []
    true_probabilities = []
    for order_id in range(4000):
        amount = rng.choice([-5, 0, 100, 10**6])
        day_offset = rng.choice([None, *range(0, 400, 50)])
        true_probabilities.append(
            1
            / (
                1
                + np.exp(
                    0.2 * np.log1p(abs(amount))
                    + (1 if day_offset is None else (day_offset - 300) / 100)
                )
            )
        )
        label = rng.choice([int(rng.random() < true_probabilities[-1])] * 9 + [None, 2])
        completion_date = (
            None if day_offset is None else date(2025, 1, 1) + timedelta(day_offset)
        )
        rows.append(
            (
                order_id,
                Decimal(amount),
                completion_date,
                label,
                True,
                date(2025, 9, 30) + timedelta(order_id % 2),
            )
        )
    actual = collect_sorted_rows(
        order_models.predict_completion_probabilities(table(rows, ORDERS_SCHEMA))
    )
    assert [row[2] for row in actual] == [
        row[3] in (0, 1) and row[0] % 2 == 0 for row in rows
    ]
    assert (
        max(
            abs(row[3] - probability)
            for row, probability in zip(actual, true_probabilities)
        )
        < 0.06
    )


def test_predicts_valid_probability_for_every_order(spark, data_dir):
    actual = collect_sorted_rows(orders.predict_order_completion(spark, data_dir))
    labels_sql = "SELECT order_id, if(status_sent AND is_completed IN (0, 1), is_completed, NULL) FROM loaded"
    assert [row[:2] for row in actual] == sorted(
        select(WITH_LOADED + labels_sql, data_dir)
    )
    assert all(0 <= row[3] <= 1 for row in actual)


def test_single_class_training_data_returns_null_probabilities(table):
    received_on = date(2025, 1, 1)
    orders_df = table(
        [
            (1, Decimal(5), None, 1, True, received_on),
            (2, Decimal(9), None, 0, False, received_on),
        ],
        ORDERS_SCHEMA,
    )
    assert collect_sorted_rows(
        order_models.predict_completion_probabilities(orders_df)
    ) == [(1, 1, True, None), (2, None, False, None)]


def test_clients_are_assigned_to_nearest_segment_centroid(spark, data_dir):
    actual = collect_sorted_rows(orders.client_segments(spark, data_dir))
    expected = select(
        f"{WITH_LOADED} SELECT client_id, count(*), avg(amount) FROM loaded GROUP BY 1",
        data_dir,
    )
    assert [row[:3] for row in actual] == [
        (client_id, n, pytest.approx(mean)) for client_id, n, mean in sorted(expected)
    ]
    if actual:
        points = np.log1p(np.abs([row[1:3] for row in actual]))
        segments = np.array([row[3] for row in actual])
        assert set(segments) == {1, 2, 3, 4}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
        )
        nearest_segments = (
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
        )
        assert np.mean(nearest_segments == segments) >= 0.99


@pytest.mark.parametrize(
    ("amounts", "n_segments"),
    [
        (["5", "-5"], 1),
        (["5", "5", "80", "900"], 3),
        (["0", "1e12", "1000000.00", "1000000.01"], 4),
    ],
)
def test_small_input_has_one_segment_per_distinct_feature_vector(
    table, amounts, n_segments
):
    orders_df = table(
        list(enumerate(map(Decimal, amounts))), "client_id bigint, amount decimal(18,2)"
    )
    assert {
        row[3] for row in collect_sorted_rows(order_models.client_segments(orders_df))
    } == set(range(1, n_segments + 1))
