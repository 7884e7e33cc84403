"""Payroll reports: payable hours, and app-recorded days that need correcting before payment."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    trunc,
    when,
    zeroifnull,
)

from shiftledger.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    time_bucket,
    floor_seconds,
)
from shiftledger.operators.crm import build_employee_shifts
from shiftledger.operators.debounce import drop_double_taps
from shiftledger.operators.sales import aggregate_employee_day_pairs
from shiftledger.reports.timesheets import MAX_SHIFT_HOURS, paired_punches
from shiftledger.rules import DEFAULT_RULES, Rules


def monthly_hours(
    device_logs: DataFrame,
    regular_day: timedelta = 9 * HOUR,
    night_start: timedelta = 22 * HOUR,
    night_length: timedelta = 8 * HOUR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate worked time, overtime and night work per employee and month from paired punches.

    A shift is attributed to its start date, and overtime is the daily time in excess of `regular_day`. Double taps
    are removed first. Time around `unpaired_punches` is unknown and is excluded.
    """

    def cumulative_night_time(timestamp: Column) -> Column:
        shifted = timestamp + (DAY - night_start)
        return lit(night_length) * time_bucket(shifted, DAY) + least(
            shifted - floor_time(shifted, DAY), lit(night_length)
        )

    night_seconds = floor_seconds(
        cumulative_night_time(col("out_time"))
        - cumulative_night_time(col("punch_time"))
    )
    daily_totals = (
        paired_punches(drop_double_taps(device_logs), rules=rules)
        .groupBy("empid", col("punch_time").cast("date").alias("work_day"))
        .agg(
            F.sum("worked_seconds").alias("worked"),
            F.sum(night_seconds).alias("at_night"),
            count_if(col("pairing") != "paired").alias("unpaired"),
        )
    )
    return daily_totals.groupBy(
        "empid", trunc("work_day", "month").alias("month_start")
    ).agg(
        count("worked").alias("worked_days"),
        zeroifnull(F.sum("worked")).alias("worked_seconds"),
        F.sum(greatest(col("worked") - regular_day // SECOND, lit(0))).alias(
            "overtime_seconds"
        ),
        zeroifnull(F.sum("at_night")).alias("night_seconds"),
        F.sum("unpaired").alias("unpaired_punches"),
    )


def implausible_days(
    tasks: DataFrame,
    sales_mapping: DataFrame,
    crm_records: DataFrame,
    crm_mapping: DataFrame,
    longest_shift_hours: int = MAX_SHIFT_HOURS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct field days and service shifts that are published despite implausible unshifted times.

    Publishing validates neither time order nor duration. `problem` is the first match among `no_time`, `single_time`,
    `inverted`, `too_long` and `other_day` (the start time is not on the punch date).
    """
    columns = ["employee_id", "punch_date", "in_time", "out_time"]
    sales_days = aggregate_employee_day_pairs(tasks, sales_mapping, rules)
    dated_records = crm_records.where("punch_date IS NOT NULL")
    crm_shifts = build_employee_shifts(
        dated_records, crm_mapping.distinct(), replace(rules, shift_crm_times=False)
    )
    start, end = col("in_time"), col("out_time")
    problem = (
        when(coalesce(start, end).isNull(), "no_time")
        .when(least(start, end) == greatest(start, end), "single_time")
        .when(end < start, "inverted")
        .when(end - start > longest_shift_hours * HOUR, "too_long")
        .when(start.cast("date") != col("punch_date"), "other_day")
    )
    return (
        sales_days.selectExpr("'sales' AS app", "user_erp_id AS login", *columns)
        .unionByName(crm_shifts.selectExpr("'crm' AS app", "eng_id AS login", *columns))
        .withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .distinct()
    )
