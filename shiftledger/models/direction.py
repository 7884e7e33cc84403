"""Classify punches as clock-in or clock-out for terminals that do not record a direction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    floor,
    lag,
    lead,
    least,
    lit,
    log,
    sqrt,
)

from shiftledger.functions.clock import DAY, HOUR, time_bucket
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.punches import SHARD_KEY, terminal_punches
from shiftledger.operators.sessions import SESSION_GAP
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.staging import stage

# An employee's punches in one time bucket form one passage. This collapses double taps and caps rows per shared badge.
_BUCKET_WIDTH = timedelta(minutes=15)
_PASSAGE_KEY = ["empid", "slot"]


def infer_directions(
    device_logs: DataFrame, score_from: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the clock-out probability `p_out` of each terminal punch in shards from month `score_from` onwards.

    A naive Bayes model is trained on the recorded directions of earlier shards, using two features: the employee's
    hour of day, and the pattern of gaps around the punch. The second is pooled across employees, so it also works
    for those with no labelled punches. Both are estimated from counts, so training is not iterative.
    """
    punches = terminal_punches(device_logs, rules).withColumn(
        "slot", time_bucket(col("log_date"), _BUCKET_WIDTH)
    )
    is_scored = col("shard_month") >= score_from
    label_counts = (
        count_if(~is_scored & (col("direction") == label)).alias(f"{label}s")
        for label in ("in", "out")
    )
    log_odds = _log_odds(F.sum("outs"), F.sum("ins"))
    passages = stage(
        _with_features(punches.groupBy(*_PASSAGE_KEY).agg(*label_counts)),
        prior=log_odds,
    )

    gap_pattern_odds = passages.rows.groupBy("rhythm").agg(
        log_odds.alias("rhythm_odds")
    )
    posterior_log_odds = (
        col("habit_odds") + col("rhythm_odds") - (passages.measures["prior"] or 0)
    )
    punches_to_score = punches.where(is_scored).select(
        *SHARD_KEY, *_PASSAGE_KEY, col("direction").alias("recorded")
    )
    return (
        lookup_join(punches_to_score, passages.rows.drop("ins", "outs"), _PASSAGE_KEY)
        .join(broadcast(gap_pattern_odds), "rhythm")
        .withColumn("p_out", 1 / (1 + exp(-posterior_log_odds)))
        .selectExpr(
            *SHARD_KEY,
            "recorded",
            "p_out",
            "if(p_out >= 0.5, 'out', 'in') AS predicted",
        )
    )


def _log_odds(out_count: Column, in_count: Column) -> Column:
    return log((out_count + 1) / (in_count + 1))


def _with_features(passages: DataFrame) -> DataFrame:
    """Add `habit_odds` (log-odds per employee and hour) and `rhythm` (gap pattern, a few hundred distinct values)."""
    slot = col("slot")
    slots_per_day = DAY // _BUCKET_WIDTH
    slots_per_shift = SESSION_GAP // _BUCKET_WIDTH
    employee_window = Window.partitionBy("empid").orderBy("slot")
    gaps = (
        slot - lag(slot).over(employee_window),
        lead(slot).over(employee_window) - slot,
    )
    gap_bins = (floor(sqrt(2 * least(gap, lit(slots_per_day)))) for gap in gaps)
    # Ins and outs alternate, so the parity of the passage counts earlier and later in the shift is predictive.
    parities = (
        count("*").over(employee_window.rangeBetween(*bounds)) % 2
        for bounds in ((-slots_per_shift, -1), (1, slots_per_shift))
    )

    hour_window = Window.partitionBy(
        "empid", floor(slot % slots_per_day / (HOUR // _BUCKET_WIDTH))
    )
    hourly_log_odds = _log_odds(
        F.sum("outs").over(hour_window), F.sum("ins").over(hour_window)
    )
    gap_pattern = concat_ws(" ", *gap_bins, *parities)
    return passages.withColumn("rhythm", gap_pattern).withColumn(
        "habit_odds", hourly_log_odds
    )
