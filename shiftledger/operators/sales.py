"""Aggregate field activities into first-in and last-out times for each working day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shiftledger.functions.badges import normalize_key
from shiftledger.functions.clock import start_of_day, timestamp_ntz_lit
from shiftledger.operators.identity import resolve_employees, build_sales_lookup
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.schemas import ACTIVITY_VERSIONS

DAY_KEY = ["user_erp_id", "punch_date", "day_start_type"]
REPORT_ORDER = ["day_start_type", "user_erp_id", "punch_date"]
VERSION_KEY = list(ACTIVITY_VERSIONS.columns)


def derive_punch_candidates(
    tasks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace each activity's start and end with its candidates for the day's in and out times.

    A time is valid if it is after midnight at the start of `punch_date`; otherwise it falls back to the other
    time. As exceptions, the day-end activity always uses its end as the in time, and the day-start activity
    always uses its start as the out time, whether valid or not.
    """
    start, end = col("in_time"), col("out_time")
    valid_start, valid_end = (
        when(time > start_of_day(col("punch_date")), time) for time in (start, end)
    )
    activity_type = normalize_key(col("activity_type"), rules)
    is_day_start = activity_type == normalize_key(lit(rules.day_start_activity), rules)
    is_day_end = activity_type == normalize_key(lit(rules.day_end_activity), rules)
    return tasks.withColumns(
        {
            "in_time": when(is_day_end, end).otherwise(
                coalesce(valid_start, valid_end)
            ),
            "out_time": when(is_day_start, start).otherwise(
                coalesce(valid_end, valid_start)
            ),
        }
    )


def widest_pairs(candidates: DataFrame) -> DataFrame:
    """Return the earliest in and latest out time per `DAY_KEY`. Partial results can be re-aggregated to merge them."""
    return candidates.groupBy(*DAY_KEY).agg(
        F.min("in_time").alias("in_time"), F.max("out_time").alias("out_time")
    )


def aggregate_day_pairs(tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute first-in and last-out per login, date and day type. Either may be null, and they may be inverted."""
    return widest_pairs(derive_punch_candidates(tasks, rules))


def aggregate_employee_day_pairs(
    tasks: DataFrame, sales_mapping: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute day pairs with `employee_id` and `is_mapped`. Aggregating first avoids join skew from shared logins."""
    code_lookup = build_sales_lookup(sales_mapping, rules)
    return resolve_employees(
        aggregate_day_pairs(tasks, rules),
        "user_erp_id",
        code_lookup,
        rules,
        skewed=False,
    )


def fill_missing_times(pairs: DataFrame, fallback: datetime | None = None) -> DataFrame:
    """Fill a null in or out time from the other. If both are null, use `fallback` if given, or drop the pair."""
    fallback_time = lit(None) if fallback is None else timestamp_ntz_lit(fallback)
    return pairs.withColumns(
        {
            "in_time": coalesce("in_time", "out_time", fallback_time),
            "out_time": coalesce("out_time", "in_time", fallback_time),
        }
    ).where(col("in_time").isNotNull())


def compact_activities(tasks: DataFrame) -> DataFrame:
    """Deduplicate to one row per activity version and sum `copies`, counting a null as 1."""
    return tasks.groupBy(*VERSION_KEY).agg(
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        F.sum(coalesce("copies", lit(1))).alias("copies"),
    )
