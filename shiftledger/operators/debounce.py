"""Debounce badge taps to remove double taps.

Whether a tap is accepted depends on the last accepted one, so the problem is sequential for each badge and terminal.
This implementation keeps taps as rows throughout, so the work stays distributed even for a continuously active badge:

1. A tap at least `wait` after all earlier ones starts a burst and is accepted. Most bursts contain a single tap.
2. Within a burst, link each tap to the next eligible tap, using an as-of join partitioned by short time blocks.
3. Follow those links from the first tap of each burst by pointer jumping, doubling the distance in each iteration.
4. Attribute every tap to the latest accepted tap, again using an as-of join partitioned by time block.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    last,
    lit,
    min_by,
    sequence,
    struct,
)

from shiftledger.functions.clock import MINUTE, time_bucket
from shiftledger.operators.ordering import TIME_BLOCK, with_lag_lead
from shiftledger.operators.punches import SHARD_KEY
from shiftledger.sources.staging import stage

_DEBOUNCE_KEY = ["user_id", "device_id"]
_IS_TAP = "user_id IS NOT NULL AND device_id IS NOT NULL AND log_date IS NOT NULL"


def debounce(device_logs: DataFrame, wait: timedelta = MINUTE) -> DataFrame:
    """Drop taps that occur less than `wait` after the last accepted tap for the same badge and terminal.

    Dropped taps do not extend the wait. `dropped_taps` counts the taps dropped after each accepted punch.
    Timestamp ties are broken by earliest shard, then lowest id.
    """
    if wait <= timedelta(0):
        raise ValueError("wait must be positive")
    taps = stage(_deduplicate_taps(device_logs, wait)).rows
    bursts = taps.where("NOT is_lone")
    tap_counts = _count_taps_per_accepted(
        bursts, _find_accepted_times(bursts, wait), wait
    )
    accepted = taps.where("is_lone").select(*tap_counts.columns).unionByName(tap_counts)
    return accepted.select(
        "source.*",
        *_DEBOUNCE_KEY,
        "log_date",
        (col("copies") - 1).alias("dropped_taps"),
    )


def drop_double_taps(device_logs: DataFrame, wait: timedelta = MINUTE) -> DataFrame:
    """Return the rows accepted by `debounce` plus those with a null badge, terminal or time, with all columns."""
    accepted = device_logs.join(debounce(device_logs, wait), SHARD_KEY, "left_semi")
    return device_logs.where(f"NOT ({_IS_TAP})").unionByName(accepted)


def _deduplicate_taps(device_logs: DataFrame, wait: timedelta) -> DataFrame:
    """Deduplicate by badge, terminal and time, with the row count as `copies` and the first row's key as `source`."""
    tap_time = col("log_date")
    taps = device_logs.where(_IS_TAP).groupBy(*_DEBOUNCE_KEY, tap_time)
    taps = taps.agg(
        F.min(struct(*SHARD_KEY)).alias("source"), count("*").alias("copies")
    )
    opens_burst = ~(tap_time - col("previous.log_date") < wait).eqNullSafe(True)
    ends_burst = ~(col("next.log_date") - tap_time < wait).eqNullSafe(True)
    return with_lag_lead(
        taps, _DEBOUNCE_KEY, "log_date", ties=[], carry=["log_date"]
    ).select(
        *taps.columns,
        opens_burst.alias("opens_burst"),
        (opens_burst & ends_burst).alias("is_lone"),
    )


def _explode_time_blocks(start: Column, end: Column) -> Column:
    return explode(
        sequence(time_bucket(start, TIME_BLOCK), time_bucket(end, TIME_BLOCK))
    ).alias("block")


def _asof_join(left: DataFrame, right: DataFrame, order: Column) -> DataFrame:
    """Join each left row to the last right `offer` at or before it in `order`, per badge, terminal and time block."""
    asof_window = (
        Window.partitionBy(*_DEBOUNCE_KEY, "block")
        .orderBy(order, "asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left.withColumn("block", time_bucket(col("at"), TIME_BLOCK))
        .unionByName(right, allowMissingColumns=True)
        .withColumn("asks", col("offer").isNull())
        .withColumn("offer", last("offer", ignorenulls=True).over(asof_window))
        .where("asks")
    )


def _with_next_eligible_tap(bursts: DataFrame, wait: timedelta) -> DataFrame:
    """Link each tap to the time (`reached`) of the first tap in its burst that is at least `wait` later, if any."""
    tap_time = col("log_date")
    probes = bursts.select(
        *_DEBOUNCE_KEY, tap_time, "opens_burst", (tap_time + wait).alias("at")
    )
    candidate = struct(tap_time, "opens_burst").alias("offer")
    candidates = bursts.select(
        *_DEBOUNCE_KEY,
        tap_time.alias("at"),
        candidate,
        _explode_time_blocks(tap_time - wait, tap_time),
    )
    return (
        _asof_join(probes, candidates, desc("at"))
        .where("NOT offer.opens_burst")
        .selectExpr(
            *_DEBOUNCE_KEY,
            "log_date",
            "offer.log_date AS reached",
            "opens_burst AS is_accepted",
        )
    )


def _find_accepted_times(bursts: DataFrame, wait: timedelta) -> DataFrame:
    accepted = bursts.where("opens_burst").select(*_DEBOUNCE_KEY, "log_date")
    pointers = _with_next_eligible_tap(bursts, wait)
    while (staged := stage(pointers, from_accepted=count_if("is_accepted"))).measures[
        "from_accepted"
    ]:
        newly_accepted = staged.rows.where("is_accepted").selectExpr(
            *_DEBOUNCE_KEY, "reached AS log_date"
        )
        accepted = accepted.unionByName(newly_accepted)
        next_pointers = staged.rows.selectExpr(
            *_DEBOUNCE_KEY, "log_date AS reached", "reached AS further"
        )
        pointers = (
            staged.rows.join(next_pointers, [*_DEBOUNCE_KEY, "reached"])
            .join(
                newly_accepted.withColumn("arrived", lit(True)),
                [*_DEBOUNCE_KEY, "log_date"],
                "left",
            )
            .selectExpr(
                *_DEBOUNCE_KEY,
                "log_date",
                "further AS reached",
                "coalesce(arrived, is_accepted) AS is_accepted",
            )
        )
    return accepted


def _count_taps_per_accepted(
    bursts: DataFrame, accepted: DataFrame, wait: timedelta
) -> DataFrame:
    tap_time = col("log_date")
    probes = bursts.select(*_DEBOUNCE_KEY, tap_time.alias("at"), "source", "copies")
    candidates = accepted.select(
        *_DEBOUNCE_KEY,
        tap_time.alias("at"),
        tap_time.alias("offer"),
        _explode_time_blocks(tap_time, tap_time + wait),
    )
    return (
        _asof_join(probes, candidates, asc("at"))
        .groupBy(*_DEBOUNCE_KEY, col("offer").alias("log_date"))
        .agg(min_by("source", "at").alias("source"), F.sum("copies").alias("copies"))
    )
