"""Who worked when, read from the punches.

A shared pass can hold a large part of all punches. So each report first reduces punches to one row per
employee and day or hour, or sorts them in blocks of time, before it looks along an employee's history.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    transform,
    trunc,
    when,
)

from shiftledger.functions.badges import badge_owner
from shiftledger.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    minute_of_day,
    timestamp_in_date_range,
    time_bucket,
    time_bucket_start,
    floor_seconds,
)
from shiftledger.operators.crm import build_employee_shifts
from shiftledger.operators.ordering import with_lag_lead
from shiftledger.operators.punches import build_employee_punches, terminal_punches
from shiftledger.operators.sales import aggregate_employee_day_pairs
from shiftledger.rules import DEFAULT_RULES, Rules

MAX_SHIFT_HOURS = 16
# Monday to Saturday.
_WORKING_DAYS_PER_WEEK = 6


def first_in_last_out(
    device_logs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each employee's first and last punch of every calendar day, and the terminals where they were made."""
    times = (
        build_employee_punches(device_logs, rules)
        .groupBy("empid", "work_day", "log_date")
        .agg(F.min("device_id").alias("device_id"))
    )
    return times.groupBy("empid", "work_day").agg(
        F.min("log_date").alias("first_in"),
        F.max("log_date").alias("last_out"),
        min_by("device_id", "log_date").alias("first_device_id"),
        max_by("device_id", "log_date").alias("last_device_id"),
        count("*").alias("punch_times"),
        floor_seconds(F.max("log_date") - F.min("log_date")).alias("span_seconds"),
    )


def paired_punches(
    device_logs: DataFrame,
    longest_shift_hours: int = MAX_SHIFT_HOURS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Each clock-in `paired` with the clock-out that directly follows it, and the punches left over."""
    time = col("log_date")
    is_in = col("is_in")
    longest = longest_shift_hours * HOUR
    punches = (
        build_employee_punches(device_logs, rules)
        .selectExpr("empid", "log_date", "direction = 'in' AS is_in")
        .where(is_in.isNotNull())
        .distinct()
    )
    in_sequence = with_lag_lead(
        punches, ["empid"], "log_date", ties=["is_in"], carry=["log_date", "is_in"]
    )
    opens_pair = is_in & ~col("next.is_in") & (col("next.log_date") - time <= longest)
    closes_pair = (
        ~is_in & col("previous.is_in") & (time - col("previous.log_date") <= longest)
    )
    return (
        in_sequence.where(~closes_pair.eqNullSafe(True))
        .select(
            "empid",
            time.alias("punch_time"),
            when(opens_pair, "paired")
            .when(is_in, "missing_out")
            .otherwise("missing_in")
            .alias("pairing"),
            when(opens_pair, col("next.log_date")).alias("out_time"),
        )
        .withColumn(
            "worked_seconds", floor_seconds(col("out_time") - col("punch_time"))
        )
    )


def unified_timesheet(
    device_logs: DataFrame,
    tasks: DataFrame,
    sales_mapping: DataFrame,
    crm_records: DataFrame,
    crm_mapping: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per employee and day over terminals, field sales and service shifts, all at their true times."""
    pair = ["employee_id", "punch_date", "in_time", "out_time"]
    terminal = device_logs.where("device_id IS NOT NULL").selectExpr(
        "user_id AS employee_id",
        "date(log_date) AS punch_date",
        "log_date AS in_time",
        "log_date AS out_time",
    )
    sales = aggregate_employee_day_pairs(tasks, sales_mapping, rules)
    crm = build_employee_shifts(
        crm_records, crm_mapping.distinct(), replace(rules, shift_crm_times=False)
    )
    pairs = (
        terminal.selectExpr(*pair, "'terminal' AS source")
        .unionByName(sales.selectExpr(*pair, "'sales' AS source"))
        .unionByName(crm.selectExpr(*pair, "'crm' AS source"))
        .where(
            "employee_id != '' AND punch_date IS NOT NULL AND coalesce(in_time, out_time) IS NOT NULL"
        )
    )
    employee_day = [
        badge_owner(col("employee_id"), rules).alias("empid"),
        col("punch_date").alias("work_day"),
    ]
    return pairs.groupBy(*employee_day).agg(
        F.min(least("in_time", "out_time")).alias("first_in"),
        F.max(greatest("in_time", "out_time")).alias("last_out"),
        *(
            bool_or(col("source") == source).alias(f"has_{source}")
            for source in ("terminal", "sales", "crm")
        ),
    )


def monthly_muster(device_logs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per employee and month, a mark for each day: `P` for several punch times, `S` for one, `-` for none."""
    days = (
        build_employee_punches(device_logs, rules)
        .groupBy("empid", "work_day")
        .agg((F.min("log_date") < F.max("log_date")).alias("is_present"))
    )
    day_bit = expr("shiftleft(1L, day(work_day))")
    months = days.groupBy("empid", trunc("work_day", "month").alias("month_start")).agg(
        bit_or(when(col("is_present"), day_bit).otherwise(0)).alias("present"),
        bit_or(when(col("is_present"), 0).otherwise(day_bit)).alias("single"),
    )

    def mark(day: Column) -> Column:
        return (
            when(bit_get("present", day) == 1, "P")
            .when(bit_get("single", day) == 1, "S")
            .otherwise("-")
        )

    calendar = sequence(lit(1), F.day(F.last_day("month_start")))
    return months.select(
        "empid",
        "month_start",
        array_join(transform(calendar, mark), "").alias("marks"),
        bit_count("present").cast("long").alias("present_days"),
        bit_count("single").cast("long").alias("single_punch_days"),
    )


def absence_streaks(
    device_logs: DataFrame,
    first_day: date,
    last_day: date,
    min_days: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Runs of working days without a punch in a period, after the employee's first present day in it.

    Working days are numbered consecutively, so a streak is simply a gap between two present days.
    """
    per_week = _WORKING_DAYS_PER_WEEK

    def date_of(number: Column) -> Column:
        return time_bucket_start(
            floor(number / per_week) * 7 + number % per_week, DAY
        ).cast("date")

    full_weeks, further_days = divmod(last_day.toordinal(), 7)
    after_period = full_weeks * per_week + min(further_days, per_week)
    day = time_bucket(col("log_date"), DAY)
    present = (
        build_employee_punches(
            device_logs.where(
                timestamp_in_date_range(col("log_date"), first_day, last_day)
            ),
            rules,
        )
        .where(day % 7 < per_week)
        .select("empid", (floor(day / 7) * per_week + day % 7).alias("present"))
        .distinct()
    )
    returned = lead("present", default=after_period).over(
        Window.partitionBy("empid").orderBy("present")
    )
    return (
        present.withColumn("returned", returned)
        .select(
            "empid",
            date_of(col("present") + 1).alias("first_day"),
            date_of(col("returned") - 1).alias("last_day"),
            (col("returned") - col("present") - 1).alias("absent_days"),
            (col("returned") == after_period).alias("is_ongoing"),
        )
        .where(col("absent_days") >= min_days)
    )


def late_arrivals(
    device_logs: DataFrame,
    grace_minutes: int = 30,
    habit_days: int = 10,
    min_habit_days: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The days on which an employee clocked in well after the median of their latest earlier arrivals."""
    arrivals = (
        build_employee_punches(device_logs, rules)
        .where("direction = 'in'")
        .groupBy("empid", "work_day")
        .agg(minute_of_day(F.min("log_date")).alias("arrival_minute"))
    )
    earlier = (
        Window.partitionBy("empid").orderBy("work_day").rowsBetween(-habit_days, -1)
    )
    median = "(habit[(size(habit) - 1) DIV 2] + habit[size(habit) DIV 2]) / 2"
    return (
        arrivals.withColumn(
            "habit", sort_array(collect_list("arrival_minute").over(earlier))
        )
        .withColumn("usual_minute", when(size("habit") >= min_habit_days, expr(median)))
        .where(col("arrival_minute") > col("usual_minute") + grace_minutes)
        .drop("habit")
    )


def hourly_occupancy(
    device_logs: DataFrame,
    longest_shift_hours: int = MAX_SHIFT_HOURS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """At every full hour, how many employees' latest punch is a recent clock-in, by its terminal."""
    time = col("log_date")
    coming_hour = time_bucket(time, HOUR) + (time > floor_time(time, HOUR)).cast("long")
    # Of simultaneous punches a clock-in wins, and then the lowest terminal, whose complement is the greatest.
    punch = expr(
        "struct(log_date, direction = 'in' AS is_in, ~device_id AS inverse, device_id)"
    )
    latest = (
        terminal_punches(device_logs, rules)
        .where("direction IS NOT NULL")
        .groupBy("empid", coming_hour.alias("hour"))
        .agg(F.max(punch).alias("punch"))
    )
    replaced = lead("hour").over(Window.partitionBy("empid").orderBy("hour"))
    return (
        latest.withColumn("gone", least(replaced, col("hour") + longest_shift_hours))
        .where("punch.is_in")
        .selectExpr("punch.device_id", "explode(sequence(hour, gone - 1)) AS hour")
        .groupBy("hour", "device_id")
        .agg(count("*").alias("on_site"))
        .select(
            time_bucket_start(col("hour"), HOUR).alias("at_hour"),
            "device_id",
            "on_site",
        )
    )


def build_daily_sketches(
    device_logs: DataFrame, precision: int = 14, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per day, its punches and a HyperLogLog sketch of its employees: 8 KB and 0.8% error by default."""
    punches = build_employee_punches(device_logs, rules)
    return punches.groupBy("work_day").agg(
        count("*").alias("punches"), hll_sketch_agg("empid", precision).alias("sketch")
    )


def headcount(headcount_sketches: DataFrame) -> DataFrame:
    """Punches and estimated distinct employees per day, week and month, from the daily sketches alone."""
    periods = (
        "stack(3, 'day', work_day, 'week', trunc(work_day, 'week'), 'month', trunc(work_day, 'month'))"
        " AS (grain, period_start)"
    )
    return (
        headcount_sketches.selectExpr(periods, "punches", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("punches").alias("punches"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"),
        )
    )
