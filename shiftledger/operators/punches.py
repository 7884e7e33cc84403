"""Transformations for punches stored in the terminals' monthly shards."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    when,
)

from shiftledger.functions.badges import badge_owner, normalize_direction
from shiftledger.functions.clock import format_shard_month, timestamp_ntz_lit
from shiftledger.operators.joins import anti_join
from shiftledger.operators.ordering import with_surrogate_ids
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.extents import build_extent_aggregates
from shiftledger.sources.staging import stage

PUNCH_KEY = ["user_id", "log_date"]
SHARD_KEY = ["shard_month", "device_log_id"]
# Terminals assign ids independently of app punches, so ids above this value are reserved for app punches.
MAX_TERMINAL_ID = 2**52


def assert_no_app_ids(terminal_df: DataFrame) -> DataFrame:
    """Add a lazy check that raises on evaluation if a terminal id is in the range reserved for app punches."""
    source_id = col("device_log_id")
    range_error = raise_error(
        format_string("terminal id %d lies in the range of app punches", source_id)
    )
    return terminal_df.withColumn(
        "device_log_id",
        when(source_id > MAX_TERMINAL_ID, range_error).otherwise(source_id),
    )


def shard_range_filter(df: DataFrame, key_cols: list[str]) -> Column:
    """Build a predicate for the id ranges of `df` in each shard, with separate ranges for terminal and app punches."""
    month, source_id = map(col, key_cols)
    id_ranges = (
        df.groupBy(month, source_id > MAX_TERMINAL_ID)
        .agg(F.min(source_id), F.max(source_id))
        .collect()
    )
    return reduce(
        or_,
        (
            (month == shard) & source_id.between(low, high)
            for shard, _, low, high in id_ranges
        ),
        lit(False),
    )


def filter_current_shard(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows in the shard for `as_of`. Rows are sharded by arrival time, not punch time."""
    return df.where(col("shard_month") == format_shard_month(as_of))


def with_audit_timestamps(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(("created_at", "updated_at"), timestamp_ntz_lit(as_of))
    )


def pairs_to_punches(pairs: DataFrame) -> DataFrame:
    """Explode day pairs into punches without a direction. Drops null employees and times but keeps duplicates."""
    return pairs.selectExpr(
        "employee_id AS user_id", "explode(array(in_time, out_time)) AS log_date"
    ).dropna()


def find_new_punches(punches: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct punches whose user and time are not in `existing_df`, comparing only within their time range."""
    staged = stage(punches.distinct(), **build_extent_aggregates(punches, "log_date"))
    return anti_join(staged.rows, existing_df.where(staged.span("log_date")), PUNCH_KEY)


def to_shard_rows(punches: DataFrame, as_of: datetime, id_offset: int) -> DataFrame:
    """Convert distinct app punches to rows of the current shard, with ids above `id_offset` and a null `device_id`."""
    return with_surrogate_ids(
        punches.select(*PUNCH_KEY), "device_log_id", id_offset, PUNCH_KEY
    ).withColumns(
        {
            "device_id": lit(None),
            "c1": lit(None),
            "created_date": timestamp_ntz_lit(as_of),
            "shard_month": lit(format_shard_month(as_of)),
        }
    )


def merge_punch_sources(**sources: DataFrame) -> DataFrame:
    """Union and deduplicate punches, adding `in_<source>` flags. `origin` is the first source that has the punch."""
    tagged_dfs = (
        punches.select(*PUNCH_KEY, lit(source).alias("source")).dropna()
        for source, punches in sources.items()
    )
    flags = [
        bool_or(col("source") == source).alias(f"in_{source}") for source in sources
    ]
    origin = coalesce(*(when(col(f"in_{source}"), source) for source in sources))
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*PUNCH_KEY)
        .agg(*flags)
        .withColumn("origin", origin)
    )


def build_employee_punches(
    device_logs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep punches with a time and a badge, adding `empid` (the badge owner), `work_day` and normalized `direction`."""
    return device_logs.where(
        col("log_date").isNotNull() & (col("user_id") != "")
    ).withColumns(
        {
            "empid": badge_owner(col("user_id"), rules),
            "work_day": col("log_date").cast("date"),
            "direction": normalize_direction(col("c1")),
        }
    )


def terminal_punches(device_logs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply `build_employee_punches` to terminal punches only, excluding those published from an app."""
    return build_employee_punches(
        device_logs.where(col("device_id").isNotNull()), rules
    )
