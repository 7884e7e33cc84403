"""Forecast each terminal's hourly punch count for the next week, for gate and polling capacity planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from shiftledger.functions.clock import (
    HOUR,
    timestamp_in_date_range,
    time_bucket,
    time_bucket_start,
)
from shiftledger.sources.staging import stage

_HOURS_PER_WEEK = 168
# Prior strength: the expected punch count at which a terminal's weekday pattern has the same weight as the fleet's.
_PRIOR_PUNCHES = 20


def forecast_load(device_logs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Train on the dates `first_day` to `last_day` and forecast the following 168 hours.

    A terminal's punches for each hour of the day are allocated to weekdays using the fleet-wide distribution,
    then blended with its own weekday counts, weighted by sample size. The forecast is the median of a Poisson
    distribution with that rate. `actual_punches` is the count recorded for the hour so far.
    """
    # Hour buckets start at midnight on a Monday, so a modulo gives the hour of the day or of the week.
    first_hour = (first_day.toordinal() - 1) * 24
    end_hour = last_day.toordinal() * 24
    hour = time_bucket(col("log_date"), HOUR)
    punches = col("punches")
    recent_logs = device_logs.where(
        timestamp_in_date_range(
            col("log_date"), first_day, last_day + timedelta(weeks=1)
        )
    )
    hourly_counts = stage(
        recent_logs.where("device_id IS NOT NULL")
        .groupBy(
            "device_id",
            (pmod(hour - end_hour, lit(_HOURS_PER_WEEK)) + end_hour).alias("hour"),
        )
        .agg(
            count_if(hour < end_hour).alias("punches"),
            count_if(hour >= end_hour).alias("actual_punches"),
        )
    ).rows
    forecast_hours = explode(
        sequence(lit(end_hour), lit(end_hour + _HOURS_PER_WEEK - 1))
    )
    terminals = (
        hourly_counts.groupBy("device_id")
        .agg(F.sum(punches).alias("punches"))
        .where(punches > 0)
    )
    grid = terminals.select("device_id", forecast_hours.alias("hour")).join(
        hourly_counts, ["device_id", "hour"], "left"
    )
    fleet_counts = hourly_counts.groupBy("hour").agg(F.sum(punches).alias("fleet"))

    hour_of_day_window = Window.partitionBy("device_id", col("hour") % 24)
    weekday_share = zeroifnull(
        try_divide("fleet", F.sum("fleet").over(hour_of_day_window))
    )
    expected = F.sum(punches).over(hour_of_day_window) * weekday_share
    observed_weeks = floor((col("hour") - first_hour) / _HOURS_PER_WEEK)
    rate = coalesce(
        try_divide(
            expected * (punches + _PRIOR_PUNCHES) / (expected + _PRIOR_PUNCHES),
            observed_weeks,
        ),
        F.sum(punches).over(hour_of_day_window) / ((end_hour - first_hour) / 24),
    )
    return (
        grid.join(broadcast(fleet_counts), "hour", "left")
        .fillna(0)
        .select(
            "device_id",
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            "actual_punches",
            floor(rate + 1 / 3).cast("double").alias("forecast_punches"),
        )
    )
