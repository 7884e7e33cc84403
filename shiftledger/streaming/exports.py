"""Streams that replicate terminal rows to the punch log, export them to HR and monitor the export deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from shiftledger.operators.outbox import (
    EXPORT_DEADLINE,
    filter_eligible_punches,
    read_cursor,
)
from shiftledger.operators.punches import shard_range_filter
from shiftledger.operators.replication import LOG_KEY, to_log_rows, get_latest_per_key
from shiftledger.plans.export import export_punches, export_to_hr
from shiftledger.plans.replicate import append_missing, log_id_floor, upsert_changed
from shiftledger.schemas import CURSORS, DEVICE_LOGS, EXPORT_WATCH, HR_OUTBOX, PUNCH_LOG
from shiftledger.sources.staging import stage
from shiftledger.sources.tables import WriterCheckpoint
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming.feed import Clock, Feed


def sync_devices(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Upsert incoming terminal rows into the punch log, regardless of age. Replaying a micro-batch is a no-op."""
    id_floor = log_id_floor(warehouse, warehouse.table(PUNCH_LOG))

    def process_batch(batch_df: DataFrame, _: WriterCheckpoint) -> None:
        punch_log = warehouse.table(PUNCH_LOG)
        latest_df = stage(get_latest_per_key(batch_df)).rows
        upsert_changed(
            punch_log,
            latest_df,
            shard_range_filter(latest_df, LOG_KEY),
            above=max(id_floor, punch_log.last_id()),
        )

    return feed.start(
        to_log_rows(feed.read(warehouse.spark, DEVICE_LOGS)), process_batch
    )


def export_logged_punches(
    warehouse: Warehouse, feed: Feed, clock: Clock | None = None
) -> StreamingQuery:
    """Export incoming punch log rows to the HR outbox exactly once.

    Rows may arrive out of id order, so they are compared with the cursor value from the stream's first
    start rather than the current cursor, which advances after every micro-batch.
    """
    clock = clock or warehouse.rules.now
    cursors = warehouse.table(CURSORS)
    initial_cursor_key = f"first start of {feed.checkpoint}"
    if cursors.position(initial_cursor_key) is None:
        cursors.record(
            WriterCheckpoint(
                initial_cursor_key,
                read_cursor(cursors.read(), warehouse.rules.export_cursor),
            )
        )

    def process_batch(batch_df: DataFrame, _: WriterCheckpoint) -> None:
        export_punches(
            warehouse,
            batch_df.distinct(),
            clock(),
            above=cursors.position(initial_cursor_key),
        )

    return feed.start(
        feed.read(warehouse.spark, PUNCH_LOG).select("log_id", "user_id", "log_date"),
        process_batch,
    )


def relay_terminals_to_hr(
    warehouse: Warehouse, feed: Feed, clock: Clock | None = None
) -> StreamingQuery:
    """Append terminal rows missing from the punch log, and run the HR export after every micro-batch."""
    clock = clock or warehouse.rules.now
    id_floor = log_id_floor(warehouse, warehouse.table(PUNCH_LOG))

    def process_batch(batch_df: DataFrame, _: WriterCheckpoint) -> None:
        punch_log = warehouse.table(PUNCH_LOG)
        append_missing(
            punch_log,
            batch_df,
            shard_range_filter(batch_df, LOG_KEY),
            above=max(id_floor, punch_log.last_id()),
        )
        export_to_hr(warehouse, clock())

    return feed.start(
        to_log_rows(feed.read(warehouse.spark, DEVICE_LOGS)), process_batch
    )


def watch_exports(
    warehouse: Warehouse, feed: Feed, deadline: timedelta = EXPORT_DEADLINE
) -> StreamingQuery:
    """Stream the punch log and the outbox to track each punch's deadline and first export time in `export_watch`.

    Either side may arrive first. Punches with no on-time export go to the `overdue` partition.
    """
    eligible_df = filter_eligible_punches(
        feed.read(warehouse.spark, PUNCH_LOG), warehouse.rules
    )
    deadlines_df = eligible_df.select(
        "log_id", "user_id", (col("frt_created_date") + deadline).alias("due_at")
    ).dropna()
    exports_df = feed.read(warehouse.spark, HR_OUTBOX).selectExpr(
        "id AS log_id", "rp_created_date AS exported_at"
    )
    is_clear = col("due_at").isNull() | (col("exported_at") <= col("due_at"))

    def aggregate_export_status(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy("log_id").agg(
            *(F.min(name).alias(name) for name in ("user_id", "due_at", "exported_at"))
        )
        return aggregated_df.withColumn(
            "status", when(is_clear, "clear").otherwise("overdue")
        )

    def process_batch(batch_df: DataFrame, _: WriterCheckpoint) -> None:
        warehouse.table(EXPORT_WATCH).fold(
            batch_df, ["log_id"], aggregate_export_status
        )

    return feed.start(
        deadlines_df.unionByName(exports_df, allowMissingColumns=True), process_batch
    )
