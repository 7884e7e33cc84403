"""Streaming aggregates of terminal punches: terminal load, employee presence and work sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, when
from pyspark.sql.streaming import StreamingQuery

from shiftledger.functions.badges import normalize_direction
from shiftledger.functions.clock import DAY, floor_time, time_bucket, time_bucket_start
from shiftledger.operators.punches import SHARD_KEY, build_employee_punches
from shiftledger.operators.sessions import (
    SESSION_GAP,
    to_single_punch_sessions,
    merge_sessions,
)
from shiftledger.schemas import DEVICE_LOGS, PRESENCE, TERMINAL_LOAD, WORK_SESSIONS
from shiftledger.sources.extents import compute_extent_filter
from shiftledger.sources.staging import WriteResult
from shiftledger.sources.tables import WriterCheckpoint
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming.feed import Feed

_RECENCY_ORDER = ["last_punch", *SHARD_KEY, "direction", "device_id"]
_ROWS_UNTIL_EVICTION = "rows until the next clear-out"


def count_terminal_load(
    warehouse: Warehouse, feed: Feed, window: timedelta = timedelta(minutes=5)
) -> StreamingQuery:
    """Count punches per terminal and window in `terminal_load`. Late data updates its event-time window."""
    key_columns = ["device_id", "window_day", "window_start"]
    count_columns = ["punches", "ins", "outs"]
    device_logs_df = feed.read(warehouse.spark, DEVICE_LOGS).where(
        "device_id IS NOT NULL AND log_date IS NOT NULL"
    )
    window_start = floor_time(col("log_date"), window)
    punches_df = device_logs_df.select(
        "device_id",
        window_start.cast("date").alias("window_day"),
        window_start.alias("window_start"),
        lit(1).alias("punches"),
        *(
            normalize_direction(col("c1"))
            .eqNullSafe(direction)
            .cast("int")
            .alias(f"{direction}s")
            for direction in ("in", "out")
        ),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def process_batch(batch_df: DataFrame, checkpoint: WriterCheckpoint) -> None:
        warehouse.table(TERMINAL_LOAD).fold(
            batch_df, key_columns, sum_counts, checkpoint
        )

    return feed.start(punches_df, process_batch)


def presence_board(presence: DataFrame) -> DataFrame:
    """Return the latest clock-in or clock-out for each employee."""
    return (
        presence.groupBy("empid")
        .agg(F.max(struct(*_RECENCY_ORDER)).alias("latest"))
        .select("empid", "latest.*")
    )


def track_presence(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain the `presence` table, from which `presence_board` derives who is clocked in or out.

    Each micro-batch appends only its latest punch per employee. Superseded rows are evicted once the table has
    doubled since the last eviction, which bounds its size and keeps the amortized cost per punch constant.
    Punches timestamped after their arrival are ignored, since a fast terminal clock would mask later updates.
    """
    punches_df = (
        build_employee_punches(feed.read(warehouse.spark, DEVICE_LOGS), warehouse.rules)
        .where("direction IS NOT NULL AND created_date >= log_date")
        .withColumnRenamed("log_date", "last_punch")
        .select("empid", *_RECENCY_ORDER)
    )

    def process_batch(batch_df: DataFrame, _: WriterCheckpoint) -> None:
        table = warehouse.table(PRESENCE)
        rows_until_eviction = table.position(_ROWS_UNTIL_EVICTION) or 0
        if rows_until_eviction > 0:
            rows_until_eviction -= table.append(presence_board(batch_df)).count
        else:
            rows_until_eviction = table.overwrite(
                presence_board(table.read().unionByName(batch_df))
            ).count
        table.record(WriterCheckpoint(_ROWS_UNTIL_EVICTION, rows_until_eviction))

    return feed.start(punches_df, process_batch)


def track_work_sessions(
    warehouse: Warehouse, feed: Feed, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize punches into `work_sessions`. A late punch that bridges two sessions merges them.

    `work_day` is the session's start date, or null for sessions longer than a day, such as those from a shared
    badge. Each micro-batch reads only these long sessions and the ones that started near its own punches.
    """
    start = col("session_start")
    end = col("session_end")

    def aggregate_sessions(sessions_df: DataFrame) -> DataFrame:
        return merge_sessions(sessions_df, gap).withColumn(
            "work_day", when(end - start <= DAY, start.cast("date"))
        )

    def find_mergeable_sessions(
        existing_df: DataFrame, batch: WriteResult
    ) -> DataFrame:
        candidate_days = sequence(
            time_bucket(start - gap, DAY) - 1, time_bucket(end + gap, DAY)
        )
        days_df = batch.rows.select(explode(candidate_days).alias("day")).distinct()
        dates_df = days_df.select(
            time_bucket_start(col("day"), DAY).cast("date").alias("work_day")
        )
        is_candidate = col("work_day").isNull() | compute_extent_filter(
            dates_df, "work_day"
        )
        new_sessions_df = batch.rows.selectExpr(
            "empid AS new_empid", "session_start AS new_start", "session_end AS new_end"
        )
        is_within_gap = (col("new_start") - end <= gap) & (
            start - col("new_end") <= gap
        )
        return existing_df.where(is_candidate).join(
            new_sessions_df,
            (col("empid") == col("new_empid")) & is_within_gap,
            "left_semi",
        )

    def process_batch(batch_df: DataFrame, checkpoint: WriterCheckpoint) -> None:
        warehouse.table(WORK_SESSIONS).fold(
            batch_df,
            ["empid", "session_start"],
            aggregate_sessions,
            checkpoint,
            find_mergeable_sessions,
        )

    punches_df = build_employee_punches(
        feed.read(warehouse.spark, DEVICE_LOGS), warehouse.rules
    )
    return feed.start(to_single_punch_sessions(punches_df), process_batch)
