"""Detect anomalous working days, relative to each employee's own baseline, for HR review."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    count,
    count_if,
    degrees,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    percentile_approx,
    radians,
    sin,
    when,
)

from shiftledger.functions.badges import badge_owner
from shiftledger.functions.clock import (
    HOUR,
    MINUTES_PER_DAY,
    minute_of_day,
    circular_minute_diff,
    time_bucket,
    floor_seconds,
)
from shiftledger.operators.crm import build_employee_shifts
from shiftledger.operators.identity import resolve_employees, build_sales_lookup
from shiftledger.operators.punches import terminal_punches
from shiftledger.operators.sales import aggregate_employee_day_pairs, fill_missing_times
from shiftledger.operators.sessions import SESSION_GAP
from shiftledger.reports.timesheets import MAX_SHIFT_HOURS
from shiftledger.reports.field import route_distance
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.staging import stage

_EMPLOYEE_DAY_KEY = ["empid", "work_day"]
# An employee's punches in one time bucket form one passage. This collapses double taps and caps rows per shared badge.
_BUCKET_WIDTH = timedelta(minutes=15)
_MAX_BREAK = 4 * HOUR
# Minimum spread per feature, in minutes or km, so that low-variance employees are not flagged for small deviations.
_MIN_SPREAD = {"start": 30.0, "length": 60.0, "travel": 5.0}
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_MEDIAN_ACCURACY = 1000


def unusual_days(
    device_logs: DataFrame,
    tasks: DataFrame,
    crm_records: DataFrame,
    sales_mapping: DataFrame,
    crm_mapping: DataFrame,
    threshold: float = 4.0,
    min_days: int = 8,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute an anomaly `score` for each employee-day and flag those at or above `threshold`.

    Start, length and travel are scored as robust z-scores around the employee's median. The day's rarest terminal
    is scored by its surprisal in bits: 4 for a terminal used on one day in 16. `score` is the maximum of the four
    and `main_reason` is its name; both are null for employees with fewer than `min_days` days.

    Two common cases do not raise the score: a start time close to that of the previous or next working day, as on
    rotating shifts, and a missing punch, which leaves the start or the length null.
    """
    punches = terminal_punches(device_logs, rules).withColumn(
        "slot", time_bucket(col("log_date"), _BUCKET_WIDTH)
    )
    passages = stage(_sessionize_passages(punches)).rows
    sales_days = fill_missing_times(
        aggregate_employee_day_pairs(tasks, sales_mapping, rules)
    )
    crm_shifts = build_employee_shifts(
        crm_records, crm_mapping.distinct(), replace(rules, shift_crm_times=False)
    )
    sales_lookup = build_sales_lookup(sales_mapping, rules)
    routes = resolve_employees(
        route_distance(tasks), "user_erp_id", sales_lookup, rules, skewed=False
    )
    travel = (
        _with_employee_day_key(routes, rules)
        .groupBy(*_EMPLOYEE_DAY_KEY)
        .agg(F.sum("distance_km").alias("distance_km"))
    )
    employee_days = (
        _compute_working_times(
            passages,
            _with_employee_day_key(
                sales_days.unionByName(crm_shifts, allowMissingColumns=True), rules
            ),
        )
        .join(_rarest_terminal_usage(punches, passages), _EMPLOYEE_DAY_KEY, "left")
        .join(travel, _EMPLOYEE_DAY_KEY, "left")
    )

    reasons = [*_MIN_SPREAD, "terminal"]
    top_reason = greatest(
        *(
            expr(f"struct({name}_score AS score, '{name}' AS main_reason)")
            for name in reasons
        )
    )
    is_scored = (count("*").over(Window.partitionBy("empid")) >= min_days) & top_reason[
        "score"
    ].isNotNull()
    return (
        _with_anomaly_scores(employee_days)
        .withColumn("worst", when(is_scored, top_reason))
        .select(
            *_EMPLOYEE_DAY_KEY,
            "first_in",
            "worked_minutes",
            "distance_km",
            *(f"{name}_score" for name in reasons),
            "worst.*",
            coalesce(col("worst.score") >= threshold, lit(False)).alias("is_unusual"),
        )
    )


def _with_employee_day_key(df: DataFrame, rules: Rules) -> DataFrame:
    valid_df = df.where("employee_id != '' AND punch_date IS NOT NULL")
    return valid_df.withColumns(
        {"empid": badge_owner(col("employee_id"), rules), "work_day": col("punch_date")}
    )


def _sessionize_passages(punches: DataFrame) -> DataFrame:
    """Aggregate punches into passages, with `is_in` (null if unknown) and the `work_day` on which the shift began.

    The gap that ends a shift depends on direction: ten hours is time off before a clock-in, but work after one.
    """
    in_count, out_count = (
        count_if(col("direction") == direction) for direction in ("in", "out")
    )
    passages = punches.groupBy("empid", "slot").agg(
        F.min("log_date").alias("first"),
        F.max("log_date").alias("last"),
        when(in_count != out_count, in_count > out_count).alias("is_in"),
    )
    employee_window = Window.partitionBy("empid").orderBy("slot")
    prev_is_in = lag("is_in").over(employee_window)
    max_gap = (
        when(coalesce("is_in", ~prev_is_in), _MAX_BREAK)
        .when(prev_is_in, MAX_SHIFT_HOURS * HOUR)
        .otherwise(SESSION_GAP)
    )
    is_same_shift = (
        col("first") - lag("last").over(employee_window) <= max_gap
    ).eqNullSafe(True)
    with_shift_starts = passages.withColumn(
        "work_day", when(~is_same_shift, col("first").cast("date"))
    )
    return with_shift_starts.withColumn(
        "work_day", F.max("work_day").over(employee_window)
    )


def _compute_working_times(passages: DataFrame, app_days: DataFrame) -> DataFrame:
    """Compute each day's start and length across all sources, or null where the required punch is missing."""
    app_times = app_days.selectExpr(
        *_EMPLOYEE_DAY_KEY,
        "least(in_time, out_time) AS first",
        "greatest(in_time, out_time) AS last",
    )
    first = F.min("first")
    last = F.max("last")
    is_in = col("is_in")
    exceeds_bucket = last - first > _BUCKET_WIDTH
    starts_with_in = F.min(when(is_in, col("first"))).eqNullSafe(first)
    starts_with_out = F.min(when(~is_in, col("first"))).eqNullSafe(first)
    ends_with_in = F.max(when(is_in, col("last"))).eqNullSafe(last)
    return (
        passages.unionByName(app_times, allowMissingColumns=True)
        .groupBy(*_EMPLOYEE_DAY_KEY)
        .agg(
            when(starts_with_in | (exceeds_bucket & ~starts_with_out), first).alias(
                "first_in"
            ),
            when(exceeds_bucket & ~starts_with_out & ~ends_with_in, last - first).alias(
                "length"
            ),
        )
        .select(
            *_EMPLOYEE_DAY_KEY,
            "first_in",
            (floor_seconds(col("length")) / 60).alias("worked_minutes"),
        )
    )


def _rarest_terminal_usage(punches: DataFrame, passages: DataFrame) -> DataFrame:
    """For each employee-day, count the total days on which the employee used that day's least-used terminal."""
    slot_terminals = punches.select("empid", "slot", "device_id").distinct()
    daily_terminals = (
        slot_terminals.join(passages, ["empid", "slot"])
        .select(*_EMPLOYEE_DAY_KEY, "device_id")
        .distinct()
    )
    usage_counts = daily_terminals.withColumn(
        "days", count("*").over(Window.partitionBy("empid", "device_id"))
    )
    return usage_counts.groupBy(*_EMPLOYEE_DAY_KEY).agg(
        F.min("days").alias("terminal_days")
    )


def _with_anomaly_scores(employee_days: DataFrame) -> DataFrame:
    employee_window = Window.partitionBy("empid")

    def median(name: str) -> Column:
        return percentile_approx(name, 0.5, _MEDIAN_ACCURACY).over(employee_window)

    def robust_z_score(name: str) -> Column:
        return col(name) / greatest(
            median(name) * _MAD_SCALE_FACTOR, lit(_MIN_SPREAD[name])
        )

    # Measure start times from their circular mean, so that 23:50 and 00:10 are treated as close.
    start = minute_of_day(col("first_in"))
    angle = radians(start * 360 / MINUTES_PER_DAY)
    mean_angle = atan2(
        F.sum(sin(angle)).over(employee_window), F.sum(cos(angle)).over(employee_window)
    )
    features = {
        "start": circular_minute_diff(
            degrees(mean_angle) * MINUTES_PER_DAY / 360, start
        ),
        "length": col("worked_minutes"),
        "travel": col("distance_km"),
    }
    start_window = employee_window.orderBy(start.isNull(), "work_day")
    adjacent_diffs = [
        F.abs(circular_minute_diff(offset_fn(start).over(start_window), start))
        for offset_fn in (lag, lead)
    ]
    return (
        employee_days.withColumns(features)
        .withColumns({name: F.abs(col(name) - median(name)) for name in features})
        .withColumn("start", least("start", *adjacent_diffs))
        .withColumns({f"{name}_score": robust_z_score(name) for name in features})
        .withColumn(
            "terminal_score",
            log2(count("terminal_days").over(employee_window) / col("terminal_days")),
        )
    )
