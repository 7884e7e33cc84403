"""Estimate service shift lengths so that HR has a suggested end time for shifts that were never closed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    weekday,
    when,
    year,
    zeroifnull,
)

from shiftledger.functions.clock import (
    MINUTES_PER_DAY,
    fractional_seconds,
    minute_of_day,
    circular_minute_diff,
    timestamp_ntz_lit,
)
from shiftledger.operators.crm import validate_records
from shiftledger.operators.joins import lookup_join
from shiftledger.sources.staging import stage

# Fallback estimate when there is no training data.
_STANDARD_SHIFT_MINUTES = 480.0
# A shift that starts further than this from the engineer's usual time is a call-out, not their regular shift.
_CALL_OUT_MINUTES = 180
_DELAY_STEP_MINUTES = 30
_MIN_EXAMPLES = 5


def impute_shift_lengths(crm_records: DataFrame, learn_before: datetime) -> DataFrame:
    """Predict the length in minutes of every shift that is open or starts at or after `learn_before`.

    The baseline is the engineer's median, or the global median for engineers with no history. It is corrected by
    the median residual of shifts in the same segment (`situation`): same weekday and similar offset from the usual
    start time. Medians make the estimate robust to forgotten clock-outs, and the result is deterministic.
    """
    is_training = (col("in_time") < timestamp_ntz_lit(learn_before)) & col(
        "actual_minutes"
    ).isNotNull()
    shifts = stage(
        _extract_shifts(crm_records).withColumn("start", minute_of_day(col("in_time")))
    ).rows
    shift_features = _with_features(shifts, shifts.where(is_training))
    segment_corrections = (
        shift_features.where(is_training)
        .groupBy("situation")
        .agg(
            _median("actual_minutes - base").alias("correction"),
            count("*").alias("examples"),
        )
        .where(col("examples") >= _MIN_EXAMPLES)
    )
    estimate = coalesce(col("base") + col("correction"), "usual_minutes")
    return (
        shift_features.where(~is_training)
        .join(broadcast(segment_corrections), "situation", "left")
        .withColumn(
            "predicted_minutes", greatest(least(estimate, lit(MINUTES_PER_DAY)), lit(1))
        )
        .select("eng_id", "in_time", "actual_minutes", "predicted_minutes")
    )


def _extract_shifts(crm_records: DataFrame) -> DataFrame:
    """Return one row per engineer and valid start time, with the longest plausible recorded length, if any."""
    minutes = fractional_seconds(col("ended") - col("started")).cast("double") / 60
    return (
        validate_records(crm_records.where("eng_id IS NOT NULL"))
        .where(year("started") > 1)
        .groupBy("eng_id", col("started").alias("in_time"))
        .agg(
            F.max(when((minutes > 0) & (minutes <= MINUTES_PER_DAY), minutes)).alias(
                "actual_minutes"
            )
        )
    )


def _with_features(shifts: DataFrame, training_shifts: DataFrame) -> DataFrame:
    """Add the engineer's `usual_minutes`, the shift's segment (`situation`) and its baseline estimate (`base`)."""
    engineer_medians = training_shifts.groupBy("eng_id").agg(
        _median("actual_minutes").alias("own"), _median("start").alias("usual_start")
    )
    global_median = (
        training_shifts.agg(_median("actual_minutes")).first()[0]
        or _STANDARD_SHIFT_MINUTES
    )
    delay = zeroifnull(circular_minute_diff(col("usual_start"), col("start")))
    is_regular = F.abs(delay) <= _CALL_OUT_MINUTES
    regular_segment = format_string(
        "weekday %d, step %d", weekday("in_time"), floor(delay / _DELAY_STEP_MINUTES)
    )
    call_out_segment = when(delay > 0, "late call-out").otherwise("early call-out")
    return (
        lookup_join(shifts, engineer_medians, ["eng_id"], "left")
        .withColumn("usual_minutes", coalesce("own", lit(global_median)))
        .withColumn(
            "situation", when(is_regular, regular_segment).otherwise(call_out_segment)
        )
        .withColumn("base", when(is_regular, col("usual_minutes")).otherwise(0))
    )


def _median(minutes_expr: str) -> Column:
    """Return the exact median of rounded minutes. Spark keeps one count per distinct value, so state stays small."""
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY rint({minutes_expr}))")
