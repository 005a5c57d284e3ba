"""Predict student scores with a least-squares model that has one effect for each level, program and mode.

The model is fitted on one weighted row per combination of ids, which gives the same solution as fitting
on individual students. The effects stay in a DataFrame throughout, so there is no limit on their number.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallyworks.operators.joins import join_aggregate
from tallyworks.plans.students.tables import ENROLMENT, SCORE_IN_RANGE
from tallyworks.sources.scratch import materialize

# The fit has converged when no effect could reduce the mean squared error by this much.
_TOLERANCE = 1e-8


def predict_scores(students: DataFrame) -> DataFrame:
    """Return each student's ``predicted_score``: the mean score plus the level, program and mode effects.

    Null and unknown ids are treated as categories. Out-of-range scores are excluded from training, and a
    category with no valid scores has zero effect. If there are no valid scores, all predictions are null.
    """
    valid_score = when(expr(SCORE_IN_RANGE.condition), col("score"))
    aggregates = (count(valid_score).alias("n"), F.sum(valid_score).alias("total"))
    group_stats = materialize(students.groupBy(*ENROLMENT).agg(*aggregates))
    n_scores, total = group_stats.agg(F.sum("n"), F.sum("total")).first()
    if not n_scores:
        return students.select(
            "student_id", "score", lit(None).cast("double").alias("predicted_score")
        )

    mean = total / n_scores
    exploded_category = explode(
        array(*(concat_ws(" ", lit(name), name) for name in ENROLMENT))
    )
    categories = group_stats.withColumn("category", exploded_category)
    training = categories.filter(col("n") > 0)
    gram_matrix = (
        training.withColumn("other", exploded_category)
        .groupBy("category", "other")
        .agg(F.sum("n").alias("shared"))
    )
    residual = F.sum(col("total") - mean * col("n")).alias("residual")
    residuals = training.groupBy("category").agg(F.sum("n").alias("n"), residual)
    effects = _solve_normal_equations(
        materialize(gram_matrix), residuals, _TOLERANCE * n_scores
    )

    predicted_score = (mean + zeroifnull(F.sum("effect"))).alias("predicted_score")
    predictions = (
        categories.join(effects, "category", "left")
        .groupBy(*ENROLMENT)
        .agg(predicted_score)
    )
    return join_aggregate(students, predictions, ENROLMENT).select(
        "student_id", "score", "predicted_score"
    )


def _solve_normal_equations(
    gram_matrix: DataFrame, residuals: DataFrame, tolerance: float
) -> DataFrame:
    """Solve the sparse normal equations for each category's ``effect`` using conjugate gradients.

    ``gram_matrix`` holds the number of students ``shared`` by each pair of categories. Uses the Chronopoulos and
    Gear (1989) variant, preconditioned by category size, in which an iteration takes one join and two sums.
    """
    state = residuals.withColumns(
        dict.fromkeys(("effect", "direction", "image"), lit(0.0))
    )
    scaled_residual = col("residual") / col("n")
    previous_norm_sq, alpha = math.inf, 1.0
    while True:
        scaled_residuals = state.select(
            col("category").alias("other"), scaled_residual.alias("step")
        )
        matvec = F.sum(col("shared") * col("step")).alias("pull")
        state = materialize(
            state.join(
                gram_matrix.join(scaled_residuals, "other")
                .groupBy("category")
                .agg(matvec),
                "category",
            )
        )
        norm_sq, curvature = state.agg(
            F.sum(scaled_residual * col("residual")),
            F.sum(scaled_residual * col("pull")),
        ).first()
        if norm_sq <= tolerance:
            return state.select("category", "effect")

        beta = norm_sq / previous_norm_sq
        previous_norm_sq = norm_sq
        alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        direction = scaled_residual + beta * col("direction")
        direction_matvec = col("pull") + beta * col("image")
        state = state.select(
            "category",
            "n",
            (col("residual") - alpha * direction_matvec).alias("residual"),
            (col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            direction_matvec.alias("image"),
        )
