"""Terminal health reports: clock errors, upload lag, outages and heavy-hitter badges."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, percentile_approx

from shiftledger.functions.clock import HOUR, time_bucket, floor_seconds
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.punches import SHARD_KEY
from shiftledger.sources.staging import stage

# No terminal stays offline longer than this, so a larger upload lag means the punch is misdated.
MAX_PLAUSIBLE_LAG = timedelta(days=30)


def _get_uploads_with_lag(device_logs: DataFrame) -> DataFrame:
    uploads = device_logs.where("device_id IS NOT NULL AND created_date IS NOT NULL")
    return uploads.withColumn("lag", col("created_date") - col("log_date"))


def upload_health(
    device_logs: DataFrame,
    prompt: timedelta = timedelta(minutes=5),
    plausible: timedelta = MAX_PLAUSIBLE_LAG,
) -> DataFrame:
    """Count punches by upload lag category for each terminal and upload day."""
    lag, zero_lag = col("lag"), timedelta(0)
    return (
        _get_uploads_with_lag(device_logs)
        .groupBy("device_id", col("created_date").cast("date").alias("upload_day"))
        .agg(
            count("*").alias("punches"),
            count_if(lag.isNull()).alias("undated"),
            count_if(lag < zero_lag).alias("clock_ahead"),
            count_if((lag >= zero_lag) & (lag <= prompt)).alias("prompt"),
            count_if((lag > prompt) & (lag <= plausible)).alias("late"),
            count_if(lag > plausible).alias("clock_behind"),
        )
    )


def clock_repairs(
    device_logs: DataFrame, plausible: timedelta = MAX_PLAUSIBLE_LAG
) -> DataFrame:
    """Estimate the true time of each punch whose upload lag is negative or exceeds `plausible`.

    A faulty clock has a constant offset all day, so the day's minimum lag is used to estimate it.
    Intervals between punches are preserved, and no punch is moved past its upload time.
    """
    offset_key = ["device_id", "upload_day", "clock_year", "is_ahead"]
    lag, punch_time = col("lag"), col("log_date")
    misdated = (
        _get_uploads_with_lag(device_logs)
        .where((lag < timedelta(0)) | (lag > plausible))
        .selectExpr(
            *SHARD_KEY,
            "device_id",
            "log_date",
            "lag",
            "date(created_date) AS upload_day",
            "year(log_date) AS clock_year",
            "log_date > created_date AS is_ahead",
        )
    )
    offsets = misdated.groupBy(*offset_key).agg(
        F.min(lag).alias("offset"), count("*").alias("supporting_punches")
    )
    return lookup_join(misdated, stage(offsets).rows, offset_key).select(
        *SHARD_KEY,
        "device_id",
        punch_time,
        (punch_time + col("offset")).alias("likely_time"),
        "supporting_punches",
    )


def outages(device_logs: DataFrame, held_for: timedelta = HOUR) -> DataFrame:
    """Find gaps between consecutive uploads in which a terminal buffered a punch for longer than `held_for`.

    Such a gap cannot fit in one time bucket of that length, so only each bucket's first and last upload are needed.
    """
    uploads = _get_uploads_with_lag(device_logs)
    buckets = uploads.groupBy(
        "device_id", time_bucket(col("created_date"), held_for)
    ).agg(
        F.min("created_date").alias("silent_until"),
        F.max("created_date").alias("last_upload"),
        F.max("lag").alias("longest_lag"),
    )
    previous_upload = F.lag("last_upload").over(
        Window.partitionBy("device_id").orderBy("silent_until")
    )
    gaps = (
        buckets.withColumn("silent_from", previous_upload)
        .where(
            (col("silent_until") - col("silent_from") > held_for)
            & (col("longest_lag") > held_for)
        )
        .select("device_id", "silent_from", "silent_until")
    )
    late = uploads.where(col("lag") > held_for).selectExpr(
        "device_id", "created_date AS silent_until", "log_date"
    )
    return (
        lookup_join(late, stage(gaps).rows, ["device_id", "silent_until"])
        .where("log_date > silent_from")
        .groupBy("device_id", "silent_from", "silent_until")
        .agg(count("*").alias("held_punches"), F.min("log_date").alias("oldest_held"))
    )


def upload_lag_quantiles(
    device_logs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p95 and p99 upload lag, using one mergeable quantile sketch per terminal."""
    percentiles = (50, 95, 99)
    sketch = percentile_approx(
        "lag", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    lags = (
        _get_uploads_with_lag(device_logs)
        .where("log_date IS NOT NULL")
        .withColumn("lag", floor_seconds(col("lag")))
    )
    quantile_cols = (
        col("quantiles")[index].alias(f"p{pct}_seconds")
        for index, pct in enumerate(percentiles)
    )
    return (
        lags.groupBy("device_id")
        .agg(count("*").alias("punches"), sketch.alias("quantiles"))
        .select("device_id", "punches", *quantile_cols)
    )


def heavy_badges(
    device_logs: DataFrame, share: float = 0.02, error: float = 0.005
) -> DataFrame:
    """Return every badge with more than `share` of a terminal's punches, and none with less than `share - error`.

    Uses one fixed-size frequent-items sketch per terminal instead of an exact count per badge.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    # A sketch tracking m items has a count error below 3.5 / m of the rows; size it to stay within error / 2.
    top_k = math.ceil(1 / (share - error))
    max_items_tracked = max(math.ceil(7 / error), top_k)
    return (
        device_logs.where("device_id IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            count("*").alias("terminal_punches"),
            expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select(
            "device_id",
            "terminal_punches",
            inline("top").alias("user_id", "estimated_punches"),
        )
        .where(
            col("estimated_punches") >= col("terminal_punches") * (share - error / 2)
        )
        .select("device_id", "user_id", "terminal_punches", "estimated_punches")
    )
