"""Reports on service engineers' shifts: publishing counts, weekly hours and overlaps with terminal punches."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from shiftledger.functions.badges import badge_owner, normalize_key
from shiftledger.functions.clock import (
    DAY,
    SECOND,
    WEEK,
    time_bucket,
    time_bucket_start,
    floor_seconds,
)
from shiftledger.operators.crm import validate_records, get_valid_shifts
from shiftledger.operators.identity import (
    build_crm_lookup,
    allows_unmapped_login,
    resolve_employees,
)
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.ranges import count_points_in_spans, merge_spans
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.staging import stage


def _get_distinct_shifts(crm_records: DataFrame) -> DataFrame:
    """Return distinct valid shifts with an engineer id and a positive duration, using unshifted times."""
    shifts = get_valid_shifts(validate_records(crm_records.where("eng_id IS NOT NULL")))
    return (
        shifts.where("out_time > in_time")
        .select("eng_id", "in_time", "out_time")
        .distinct()
    )


def publishing_counts(
    crm_records: DataFrame, crm_mapping: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the records that a publishing run would fetch, map, skip and write for each date.

    Records and mapping rows are pre-aggregated per login and their counts multiplied, which avoids a row-level join.
    """
    code_lookup = build_crm_lookup(crm_mapping, rules)
    record_counts = (
        validate_records(crm_records.where("punch_date IS NOT NULL"))
        .groupBy("punch_date", normalize_key(col("eng_id"), rules).alias("login"))
        .agg(count("*").alias("records"), count("reason").alias("invalid"))
    )
    uses_raw_login = col("entries").isNull() & allows_unmapped_login(
        col("login"), code_lookup, rules
    )
    weighted_counts = record_counts.join(
        code_lookup.groupBy("login").agg(count("*").alias("entries")), "login", "left"
    ).withColumns(
        {"mapped": zeroifnull("entries"), "unmapped": uses_raw_login.cast("long")}
    )
    fan_out = col("mapped") + col("unmapped")
    return weighted_counts.groupBy("punch_date").agg(
        F.sum("records").alias("source_rows"),
        F.sum(col("records") * col("mapped")).alias("mapped_rows"),
        F.sum(col("records") * col("unmapped")).alias("unmapped_rows"),
        F.sum(col("records") * fan_out).alias("total_rows"),
        F.sum(col("invalid") * fan_out).alias("skipped_rows"),
        F.sum((col("records") - col("invalid")) * fan_out).alias("written_rows"),
    )


def weekly_hours(
    crm_records: DataFrame,
    regular_week: timedelta = timedelta(hours=48),
    longest_shift: timedelta = DAY,
) -> DataFrame:
    """Aggregate worked time and overtime per engineer and week (starting Monday). Overlapping shifts are merged."""
    start = col("in_time")
    end = col("out_time")
    week = col("week")
    weekly_segments = (
        _get_distinct_shifts(crm_records)
        .where(end - start <= longest_shift)
        .withColumn(
            "week", explode(sequence(time_bucket(start, WEEK), time_bucket(end, WEEK)))
        )
        .withColumns(
            {
                "in_time": greatest(start, time_bucket_start(week, WEEK)),
                "out_time": least(end, time_bucket_start(week + 1, WEEK)),
            }
        )
        .where(end > start)
    )
    return (
        merge_spans(
            weekly_segments, ["eng_id", "week"], "in_time", "out_time", gap=timedelta(0)
        )
        .groupBy("eng_id", "week")
        .agg(floor_seconds(F.sum(end - start)).alias("worked_seconds"))
        .select(
            "eng_id",
            time_bucket_start(week, WEEK).cast("date").alias("week_start"),
            "worked_seconds",
            greatest(col("worked_seconds") - regular_week // SECOND, lit(0)).alias(
                "overtime_seconds"
            ),
        )
    )


def terminal_use_during_shifts(
    crm_records: DataFrame,
    crm_mapping: DataFrame,
    device_logs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the service shifts during which the engineer's badge was used at a terminal."""
    code_lookup = build_crm_lookup(crm_mapping, rules).distinct()
    keep_unmapped_rules = replace(rules, null_key_hides_unmapped=False)
    resolved = resolve_employees(
        _get_distinct_shifts(crm_records), "eng_id", code_lookup, keep_unmapped_rules
    )
    shifts = stage(resolved.where("employee_id IS NOT NULL").drop("is_mapped")).rows
    punches = device_logs.where(
        "device_id IS NOT NULL AND log_date IS NOT NULL"
    ).select(badge_owner(col("user_id"), rules).alias("employee_id"), "log_date")
    engineer_punches = lookup_join(
        punches, shifts.select("employee_id").distinct(), ["employee_id"], "left_semi"
    )
    overlaps = count_points_in_spans(
        shifts, "in_time", "out_time", engineer_punches, "log_date", key="employee_id"
    )
    return overlaps.selectExpr(
        "eng_id",
        "employee_id",
        "in_time",
        "out_time",
        "points AS terminal_punches",
        "first_point AS first_punch",
    )
