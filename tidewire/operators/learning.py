"""ML models that classify automated publishers and cluster channels by hourly traffic profile."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import payload_bytes
from tidewire.operators.delivery import drop_null_channels
from tidewire.plans.joins import lookup_join
from tidewire.session import checkpoint_dataframe

_PAYLOAD_TYPES = ("chat", "reading", "position", "alert", "command", "ack")

# A single initialization can waste clusters on outliers, so run several and keep the lowest-cost model.
_KMEANS_STARTS = 3


def _utc_hour() -> Column:
    return F.pmod(time.event_period(time.HOUR), F.lit(24))


def publisher_features(messages: DataFrame) -> DataFrame:
    """Compute each publisher's ``n_messages`` and its content, timing and periodicity ``features``.

    All features derive from sums, so partial aggregation reduces skewed publishers before the shuffle.
    """
    payload_type = F.regexp_extract("payload", r'"type"\s*:\s*"(\w+)"', 1)
    n = F.count("*")
    type_counts = [F.count_if(F.col("kind") == name) for name in _PAYLOAD_TYPES]
    behavior_flags = (
        F.col("payload").contains('"reply_to"'),
        F.weekday(time.event_date()) >= 5,
        _utc_hour() < 6,
    )
    log_size = F.log1p(payload_bytes())

    def score_periodicity(period_us: int) -> Column:
        """Return the log-scaled Rayleigh statistic, which is large when messages cluster at one phase."""
        phase = F.pmod(time.event_micros(), F.lit(period_us)) * (
            2 * math.pi / period_us
        )
        return F.log1p(F.hypot(F.sum(F.cos(phase)), F.sum(F.sin(phase))) ** 2 / n)

    features = [
        *(
            count / (n + 1)
            for count in (*type_counts, *map(F.count_if, behavior_flags))
        ),
        *(F.signum(count) for count in type_counts),
        *map(score_periodicity, (time.MINUTE, time.DAY)),
        F.log(n),
        F.avg(log_size),
        F.stddev_pop(log_size),
    ]
    return (
        messages.dropna(subset="publisher")
        .withColumn("kind", payload_type)
        .groupBy("publisher")
        .agg(n.alias("n_messages"), F.array(*features).alias("features"))
    )


def classify_automated_publishers(
    messages: DataFrame, labels: DataFrame, test_fold: int = 0
) -> DataFrame:
    """Score each publisher from 0 (human) to 1 (automated) using logistic regression.

    Labels in ``test_fold`` are held out, and ``role`` marks each publisher as ``train``, ``test`` or
    ``unlabelled``. If the training set does not contain both classes, every score is 0.5.
    """
    role = (
        F.when(F.col("fold") == test_fold, "test")
        .when(F.col("fold").isNotNull(), "train")
        .otherwise("unlabelled")
    )
    label = (F.col("automated") == 1).cast("double")
    labelled = lookup_join(publisher_features(messages), labels, ["publisher"], "left")
    publishers = checkpoint_dataframe(
        labelled.withColumns({"role": role, "label": label})
    )
    publishers = publishers.withColumn("features", array_to_vector("features"))
    training = publishers.where(F.col("role") == "train").select("features", "label")
    if training.select("label").distinct().count() < 2:
        return publishers.select(
            "publisher", "n_messages", "role", F.lit(0.5).alias("score")
        )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
    score = vector_to_array("probability")[1]
    return model.transform(publishers).select(
        "publisher", "n_messages", "role", score.alias("score")
    )


def hourly_profiles(messages: DataFrame, min_messages: int = 20) -> DataFrame:
    """Compute traffic share per UTC hour and ``peak_hour`` for each channel with at least ``min_messages``."""
    counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24)))
    n = F.col("n_messages")
    return (
        drop_null_channels(messages)
        .withColumn("hour", _utc_hour())
        .groupBy("channel")
        .agg(F.count("*").alias("n_messages"), counts.alias("counts"))
        .where(n >= min_messages)
        .select(
            "channel",
            n,
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / n).alias("profile"),
        )
    )


def cluster_channel_profiles(
    messages: DataFrame, n_clusters: int = 6, min_messages: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster channels by ``hourly_profiles`` with k-means; ``distance`` is the Euclidean distance to the centroid."""
    profiles = checkpoint_dataframe(hourly_profiles(messages, min_messages))
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.drop("profile").withColumns(
            {"cluster": F.lit(0), "distance": F.lit(0.0)}
        )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    models = (
        KMeans(
            k=n_clusters,
            seed=seed + restart,
            maxIter=15,
            tol=1e-3,
            predictionCol="cluster",
        ).fit(vectors)
        for restart in range(_KMEANS_STARTS)
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )

    # Recompute the centroids, since the model's lag its assignments by one iteration unless it converged.
    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in range(24))).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "channel", "n_messages", "peak_hour", "cluster", distance.alias("distance")
    )
