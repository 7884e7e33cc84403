"""Watermarks and change detection for replicating terminal rows to the central punch log."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from shiftledger.functions.clock import format_shard_month, timestamp_ntz_lit
from shiftledger.operators.joins import prefilter_right_side
from shiftledger.operators.punches import MAX_TERMINAL_ID
from shiftledger.rules import DEFAULT_RULES, Rules

LOG_KEY = ["shard_month", "frt_log_id"]
LOG_VALUE_COLUMNS = ["device_id", "user_id", "log_date", "log_type", "frt_created_date"]
PAGE_SIZE = 20_000

_PAGE_BLOCK_BITS = 20


def to_log_rows(device_logs: DataFrame) -> DataFrame:
    """Map terminal rows to the punch log's columns, without assigning a `log_id`."""
    column_mapping = {
        "device_log_id": "frt_log_id",
        "c1": "log_type",
        "created_date": "frt_created_date",
    }
    return device_logs.withColumnsRenamed(column_mapping).select(
        *LOG_KEY, *LOG_VALUE_COLUMNS
    )


def get_month_watermark(
    punch_log: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    earlier: int | None = None,
) -> int:
    """Return the maximum terminal id among logged punches dated after the start of `as_of`'s month, or 0.

    Ids are compared numerically even if the log stores them as strings. Given an `earlier` watermark, lower ids are
    only read if the watermark has since decreased.
    """
    source_id = col("frt_log_id").try_cast("long")
    if rules.mark_by_shard:
        month_df = punch_log.where(col("shard_month") == format_shard_month(as_of))
    else:
        month_df = punch_log.where(
            col("log_date") > timestamp_ntz_lit(datetime(as_of.year, as_of.month, 1))
        )

    def get_max_terminal_id(df: DataFrame) -> int:
        return (
            df.where(source_id <= MAX_TERMINAL_ID).agg(F.max(source_id)).first()[0] or 0
        )

    incremental_max = (
        get_max_terminal_id(month_df.where(source_id >= earlier)) if earlier else 0
    )
    return incremental_max or get_max_terminal_id(month_df)


def get_first_page(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the `size` rows of one shard with the lowest `frt_log_id`, numbered by `page_position`.

    A plain top-k makes every task send `size` full rows to a single partition. Counting ids per block first gives
    an upper bound for the page, so the scan can skip the rest of the backlog.
    """
    block_counts = (
        df.groupBy(shiftright("frt_log_id", _PAGE_BLOCK_BITS))
        .agg(F.max("frt_log_id").alias("last_id"), count("*").alias("ids"))
        .orderBy("last_id")
        .limit(size)
        .withColumn(
            "ids_before", F.sum("ids").over(Window.orderBy("last_id")) - col("ids")
        )
    )
    last_id = (
        block_counts.where(col("ids_before") < size).agg(F.max("last_id")).scalar()
    )
    page_df = df.where(col("frt_log_id") <= last_id).orderBy("frt_log_id").limit(size)
    position = row_number().over(Window.orderBy("frt_log_id")).cast("long")
    return page_df.select(position.alias("page_position"), "*")


def get_shard_watermarks(punch_log: DataFrame) -> DataFrame:
    """Return the maximum logged terminal id (`shard_mark`) and app id (`app_mark`) for each shard month."""
    source_id = col("frt_log_id")
    return punch_log.groupBy("shard_month").agg(
        F.max(when(source_id <= MAX_TERMINAL_ID, source_id)).alias("shard_mark"),
        F.max(when(source_id > MAX_TERMINAL_ID, source_id)).alias("app_mark"),
    )


def is_above_watermarks(month: str, watermark: int, app_watermark: int) -> Column:
    """Build a predicate for a month's terminal punches above `watermark` and app punches above `app_watermark`."""
    source_id = col("frt_log_id")
    is_new = source_id.between(watermark + 1, MAX_TERMINAL_ID) | (
        source_id > max(app_watermark, MAX_TERMINAL_ID)
    )
    return (col("shard_month") == month) & is_new


def get_rows_above_watermarks(
    device_logs: DataFrame,
    watermarks: Mapping[str, int],
    app_watermarks: Mapping[str, int],
) -> DataFrame:
    """Return the rows above each shard's watermarks, mapped to the punch log's columns.

    Each month is scanned with its own literal predicate, so only file footers are read for fully replicated shards.
    """
    df = to_log_rows(device_logs)
    months = sorted({*watermarks, *app_watermarks})
    deltas = (
        df.where(
            is_above_watermarks(
                month, watermarks.get(month, 0), app_watermarks.get(month, 0)
            )
        )
        for month in months
    )
    return reduce(
        DataFrame.union,
        deltas,
        df.where(~col("shard_month").isin(months) & (col("frt_log_id") > 0)),
    )


def get_latest_per_key(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered log rows by key, keeping the version with the latest arrival time."""
    other_cols = [name for name in LOG_VALUE_COLUMNS if name != "frt_created_date"]
    latest = F.max(struct("frt_created_date", *other_cols)).alias("latest")
    return df.groupBy(*LOG_KEY).agg(latest).select(*LOG_KEY, "latest.*")


def _with_logged_values(punch_log: DataFrame) -> DataFrame:
    return punch_log.withColumn("logged", struct(*LOG_VALUE_COLUMNS)).drop(
        "log_id", *LOG_VALUE_COLUMNS
    )


def _differs_from_logged() -> Column:
    return ~struct(*LOG_VALUE_COLUMNS).eqNullSafe(col("logged"))


def find_new_or_changed(df: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Return rows that are missing from the log or differ from it, with any extra columns of the matching log row."""
    logged_df = _with_logged_values(prefilter_right_side(punch_log, df, LOG_KEY))
    return (
        df.join(logged_df, LOG_KEY, "left").where(_differs_from_logged()).drop("logged")
    )


def compare_with_source(device_logs: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Return one row per key that differs between the source and the log, with the source's values.

    `in_source` and `in_log` show which side has the key. If both do, `differing` lists the mismatched columns.
    """
    source_df = to_log_rows(device_logs).withColumn("in_source", lit(True))
    in_both = col("in_source") & col("in_log")
    mismatches = {
        name: ~col(name).eqNullSafe(col("logged")[name]) for name in LOG_VALUE_COLUMNS
    }
    return (
        source_df.join(_with_logged_values(punch_log), LOG_KEY, "full")
        .withColumns(
            {
                "in_source": col("in_source").isNotNull(),
                "in_log": col("logged").isNotNull(),
            }
        )
        .where(~col("in_source") | _differs_from_logged())
        .withColumn(
            "differing",
            concat_ws(
                ",",
                *(when(in_both & mismatches[name], name) for name in LOG_VALUE_COLUMNS),
            ),
        )
        .drop("logged")
    )


def convert_to_utc(punch_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert the log's local timestamps to UTC wall-clock times, for systems that store instants."""
    return punch_log.select(
        "log_id",
        "user_id",
        (col("log_date") - rules.zone_offset).alias("log_date_utc"),
        (col("frt_created_date") - rules.zone_offset).alias("created_utc"),
    ).withColumn("utc_day", col("log_date_utc").cast("date"))
