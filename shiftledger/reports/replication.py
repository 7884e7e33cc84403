"""Reconciliation reports that compare the punch log with the terminals' source shards."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    trunc,
    when,
)

from shiftledger.operators.joins import lookup_join
from shiftledger.operators.punches import MAX_TERMINAL_ID, PUNCH_KEY, SHARD_KEY
from shiftledger.operators.ranges import find_flagged_runs
from shiftledger.operators.replication import (
    LOG_KEY,
    to_log_rows,
    compare_with_source,
    get_shard_watermarks,
)
from shiftledger.sources.staging import stage


def high_water_marks(device_logs: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Return each shard's poll (`date_mark`) and drain (`shard_mark`) watermarks, and the row count above each.

    App punches in their own id range are excluded because they never block replication of terminal punches.
    """
    device_logs = device_logs.where(col("device_log_id") <= MAX_TERMINAL_ID)
    punch_log = punch_log.where(col("frt_log_id") <= MAX_TERMINAL_ID)
    # A punch at exactly midnight on the first of a month does not count towards that month's watermark.
    month = trunc((col("log_date") - timedelta(microseconds=1)).cast("date"), "month")
    max_id_by_month = (
        punch_log.where("log_date IS NOT NULL")
        .groupBy(month.alias("month"))
        .agg(F.max("frt_log_id").alias("id"))
    )
    shards = (
        device_logs.select("shard_month")
        .distinct()
        .withColumn("month", col("shard_month").cast("date"))
    )
    monthly_watermarks = (
        shards.unionByName(max_id_by_month, allowMissingColumns=True)
        .select(
            "shard_month",
            F.max("id").over(Window.orderBy(desc("month"))).alias("date_mark"),
        )
        .join(get_shard_watermarks(punch_log), "shard_month", "left")
        .fillna(0)
    )
    return (
        device_logs.join(broadcast(monthly_watermarks), "shard_month")
        .groupBy("shard_month", "date_mark", "shard_mark")
        .agg(
            count_if(col("device_log_id") > col("date_mark")).alias("above_date_mark"),
            count_if(col("device_log_id") > col("shard_mark")).alias(
                "above_shard_mark"
            ),
        )
    )


def log_discrepancies(device_logs: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Return keys where source and log disagree, labelled `skipped`, `pending`, `orphan` (log only) or `differs`."""
    watermark = when(col("frt_log_id") > MAX_TERMINAL_ID, col("app_mark")).otherwise(
        col("shard_mark")
    )
    problem = (
        when(~col("in_source"), "orphan")
        .when(col("in_log"), "differs")
        .when(col("frt_log_id") < watermark, "skipped")
        .otherwise("pending")
    )
    monthly_watermarks = get_shard_watermarks(punch_log)
    return (
        compare_with_source(device_logs, punch_log)
        .join(broadcast(monthly_watermarks), "shard_month", "left")
        .select(
            *LOG_KEY,
            problem.alias("problem"),
            col("differing").alias("differing_columns"),
        )
    )


def gap_ranges(device_logs: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Return the source rows missing from the log as id ranges to backfill. Unused ids do not split a range."""
    logged_keys = punch_log.select(*LOG_KEY, lit(False).alias("is_missing"))
    flagged_keys = (
        to_log_rows(device_logs)
        .select(*LOG_KEY)
        .join(logged_keys, LOG_KEY, "left")
        .fillna({"is_missing": True})
    )
    return find_flagged_runs(
        flagged_keys, "shard_month", "frt_log_id", "is_missing"
    ).withColumnsRenamed(
        {
            "first": "first_id",
            "last": "last_id",
            "length": "missing_rows",
            "at_end": "is_tail",
        }
    )


def duplicate_punches(device_logs: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row's badge and timestamp, with the key of the original row."""
    punches = device_logs.where("user_id IS NOT NULL AND log_date IS NOT NULL").select(
        *SHARD_KEY, *PUNCH_KEY
    )
    originals = (
        punches.groupBy(*PUNCH_KEY)
        .agg(F.min(struct(*SHARD_KEY)).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return (
        lookup_join(punches, stage(originals).rows, PUNCH_KEY)
        .where(struct(*SHARD_KEY) != col("original"))
        .select(
            *punches.columns,
            col("original.shard_month").alias("original_shard_month"),
            col("original.device_log_id").alias("original_id"),
            (col("original.shard_month") != col("shard_month")).alias("is_cross_shard"),
        )
    )
