"""Export punches from the punch log to the HR outbox and track progress with a cursor."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shiftledger.functions.badges import to_hr_id, is_hr_eligible
from shiftledger.functions.clock import timestamp_ntz_lit
from shiftledger.operators.replication import LOG_KEY, to_log_rows
from shiftledger.rules import DEFAULT_RULES, Rules

UNREAD, READ = "0", "1"
# Maximum expected latency from punch to outbox: a 5-minute poll plus a 12-minute export interval.
EXPORT_DEADLINE = timedelta(minutes=17)


def read_cursor(cursors: DataFrame, cursor_name: str) -> int:
    """Return the named cursor's position, using the maximum if it has duplicate rows and 0 if it has none."""
    return (
        cursors.where(col("config_name") == cursor_name)
        .agg(F.max("param1_int"))
        .first()[0]
        or 0
    )


def upsert_cursor(
    cursors: DataFrame, cursor_name: str, position: int, as_of: datetime
) -> DataFrame:
    """Upsert a single row for the named cursor, leaving all other settings unchanged."""
    cursor_df = cursors.sparkSession.range(0, 1, numPartitions=1).select(
        lit(cursor_name).alias("config_name"),
        lit(position).cast("long").alias("param1_int"),
        timestamp_ntz_lit(as_of).alias("updated_at"),
    )
    return cursors.where(~col("config_name").eqNullSafe(cursor_name)).unionByName(
        cursor_df
    )


def filter_eligible_punches(
    punch_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the logged punches that are eligible for export to HR."""
    return punch_log.where(is_hr_eligible(col("user_id"), rules))


def get_export_delta(
    punch_log: DataFrame, cursor: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the eligible punches after the cursor. Their maximum `log_id` is the next cursor position."""
    new_punches = punch_log.where(col("log_id") > cursor)
    return filter_eligible_punches(new_punches, rules).select(
        "log_id", "user_id", "log_date"
    )


def to_hr_schema(punches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map logged punches to the outbox columns, keeping any duplicates caused by badge truncation."""
    empid = to_hr_id(col("user_id"), rules).alias("empid")
    return punches.select(
        col("log_id").alias("id"), empid, col("log_date").alias("punch_date_time")
    )


def to_outbox_rows(
    punches: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert logged punches to unread outbox rows with `as_of` as the export time."""
    audit_timestamps = dict.fromkeys(
        ("rp_created_date", "record_last_updated"), timestamp_ntz_lit(as_of)
    )
    return to_hr_schema(punches, rules).withColumns(
        {**audit_timestamps, "is_read": lit(UNREAD)}
    )


def find_pending_corrections(
    hr_outbox: DataFrame,
    punch_log: DataFrame,
    device_logs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct exports that no longer match their source row, with the `action` that HR should take.

    The action is `review` if the punch is missing from the log, `cancel` if it is missing from the source or its
    badge is no longer eligible, and `correct`, with the new values, if the source has a different employee or time.
    """
    exported_values = struct("empid", "punch_date_time")
    source_values = struct(
        to_hr_id(col("user_id"), rules).alias("empid"),
        col("log_date").alias("punch_date_time"),
    )
    source_df = filter_eligible_punches(to_log_rows(device_logs), rules).select(
        *LOG_KEY, source_values.alias("source")
    )
    logged_df = punch_log.selectExpr("log_id AS id", *LOG_KEY).join(
        source_df, LOG_KEY, "left"
    )
    action = (
        when(col("frt_log_id").isNull(), "review")
        .when(col("source").isNull(), "cancel")
        .when(~col("source").eqNullSafe(exported_values), "correct")
    )
    exports_df = hr_outbox.select("id", "empid", "punch_date_time").distinct()
    new_values = (
        col("source")[name].alias(f"new_{name}")
        for name in ("empid", "punch_date_time")
    )
    actions_df = exports_df.join(logged_df, "id", "left").select(
        *exports_df.columns, action.alias("action"), *new_values
    )
    return actions_df.where("action IS NOT NULL")
