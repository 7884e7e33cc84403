"""Infer shift patterns, which no source records, by clustering employees on their punch hours."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit, sqrt

from shiftledger.operators.punches import terminal_punches
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.staging import stage

_HOURS = range(24)


def shift_patterns(
    device_logs: DataFrame,
    patterns: int = 5,
    min_punch_times: int = 20,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster employees with k-means on the share of their punches in each hour of the day.

    `distance` is the Euclidean distance from an employee's profile to their cluster's centroid.
    """
    profiles = stage(_build_hourly_profiles(device_logs, min_punch_times, rules))
    if profiles.count and patterns > 1:
        features = profiles.rows.withColumn("features", array_to_vector("profile"))
        # Unlike the default solver, the row solver handles having fewer distinct profiles than clusters.
        model = KMeans(
            k=patterns, predictionCol="pattern_id", solver="row", seed=0
        ).fit(features)
        assignments = model.transform(features)
    else:
        assignments = profiles.rows.withColumn("pattern_id", lit(0))

    # Recompute the centroids, because the model's cluster centres predate its final assignment.
    centroid = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    centroids = assignments.groupBy("pattern_id").agg(centroid.alias("mean"))
    distance = sqrt(
        sum((col("profile")[hour] - col("mean")[hour]) ** 2 for hour in _HOURS)
    )
    return assignments.join(broadcast(centroids), "pattern_id").select(
        "empid", "punch_times", "pattern_id", distance.alias("distance")
    )


def _build_hourly_profiles(
    device_logs: DataFrame, min_punch_times: int, rules: Rules
) -> DataFrame:
    punch_times = (
        terminal_punches(device_logs, rules).select("empid", "log_date").distinct()
    )
    hourly_shares = array(
        *(count_if(col("hour") == hour) / count("*") for hour in _HOURS)
    )
    return (
        punch_times.select("empid", F.hour("log_date").alias("hour"))
        .groupBy("empid")
        .agg(count("*").alias("punch_times"), hourly_shares.alias("profile"))
        .where(col("punch_times") >= min_punch_times)
    )
