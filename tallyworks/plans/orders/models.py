"""Spark MLlib models for order completion prediction and client segmentation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import mean
from tallyworks.operators.grouping import count_by
from tallyworks.sources.scratch import materialize

TRAINING_ENDS = "2025-10-01"
N_SEGMENTS = 4
_CLUSTERING_ATTEMPTS = 20


def predict_completion_probabilities(
    orders: DataFrame, training_cutoff: str = TRAINING_ENDS
) -> DataFrame:
    """Predict each order's completion probability using logistic regression.

    The model is trained on orders received before ``training_cutoff`` with an explicitly provided status
    of 0 or 1. Features are derived only from the amount and the completion date. All probabilities are
    null unless the training set contains both classes.
    """
    label = when(
        col("status_sent") & col("is_completed").isin(0, 1), col("is_completed")
    )
    examples = materialize(
        orders.select(
            "order_id",
            label.alias("label"),
            (label.isNotNull() & (col("received_on") < training_cutoff)).alias(
                "is_training"
            ),
            log1p(F.abs("amount")).alias("size"),
            unix_date("completion_date").alias("day"),
        )
    )
    training_set = examples.filter("is_training")
    min_label, max_label, mean_day = training_set.agg(
        F.min("label"), F.max("label"), avg("day")
    ).first()
    if min_label == max_label:
        return examples.select(
            "order_id",
            "label",
            "is_training",
            lit(None).cast("double").alias("probability"),
        )

    # Mean-centre the day to avoid collinearity with the missing-date indicator, so the fit converges.
    day = col("day")
    features = array_to_vector(
        array("size", zeroifnull(day - lit(mean_day)), day.isNull().cast("double"))
    )
    model = LogisticRegression().fit(training_set.withColumn("features", features))
    predictions = model.transform(examples.withColumn("features", features))
    return predictions.select(
        "order_id",
        "label",
        "is_training",
        vector_to_array("probability")[1].alias("probability"),
    )


def client_segments(orders: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Cluster clients with k-means on their log-transformed order count and mean order size.

    Segments are numbered from 1 by ascending order frequency. There are fewer than
    ``n_segments`` only if there are fewer distinct feature vectors.
    """
    client_metrics = orders.groupBy("client_id").agg(
        count("*").alias("n_orders"),
        mean(F.sum("amount"), count("*")).alias("avg_amount"),
    )
    clients = materialize(client_metrics).withColumn(
        "point", array(log1p("n_orders"), log1p(F.abs("avg_amount")))
    )
    points = materialize(count_by(clients, "point"))
    k = min(n_segments, points.count())
    if k < 2:
        return clients.select(*client_metrics.columns, lit(1).alias("segment"))

    features = array_to_vector("point")
    model = _fit_kmeans_with_retries(points.withColumn("features", features), k)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    predictions = model.transform(clients.withColumn("features", features))
    return predictions.select(
        *client_metrics.columns, segment_ids[col("prediction")].alias("segment")
    )


def _fit_kmeans_with_retries(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with random initialization in the rare case that a cluster is empty."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        init_mode = "random" if attempt else "k-means||"
        model = KMeans(
            k=k, weightCol="n", initMode=init_mode, seed=attempt, maxIter=300
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"The clients could not be divided into {k} segments")
