"""Streaming queries that replay their full input tables in micro-batches until all input is processed."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shiftledger import schemas
from shiftledger.operators.joins import anti_join
from shiftledger.operators.outbox import read_cursor
from shiftledger.queries import sample
from shiftledger.queries.jobs import with_source_keys
from shiftledger.sources.files import read_inputs
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming import apps, boards, exports
from shiftledger.streaming.feed import Feed


def _replay_stream(
    spark: SparkSession,
    folder: str,
    start_stream: Callable[..., StreamingQuery],
    *specs: schemas.TableSpec,
    **options
) -> Warehouse:
    warehouse = Warehouse.scratch_copy(spark, folder)
    start_stream(
        warehouse, Feed.replay(warehouse, *specs), **options
    ).awaitTermination()
    return warehouse


def stream_device_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the punch log after upserting all terminal rows into it."""
    return _replay_stream(
        spark, folder, exports.sync_devices, schemas.DEVICE_LOGS
    ).read(schemas.PUNCH_LOG)


def stream_hr_export(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the full outbox after processing all logged punches."""
    warehouse = _replay_stream(
        spark,
        folder,
        exports.export_logged_punches,
        schemas.PUNCH_LOG,
        clock=lambda: as_of,
    )
    return warehouse.read(schemas.HR_OUTBOX)


def stream_terminal_to_hr(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the outbox rows appended by the terminal-to-HR stream, each with its punch's source key."""
    warehouse = _replay_stream(
        spark,
        folder,
        exports.relay_terminals_to_hr,
        schemas.DEVICE_LOGS,
        clock=lambda: as_of,
    )
    initial_outbox, initial_cursors = read_inputs(
        spark, folder, schemas.HR_OUTBOX, schemas.CURSORS
    )
    cursor = read_cursor(initial_cursors, warehouse.rules.export_cursor)
    after_cursor = col("id") > cursor
    appended = anti_join(
        warehouse.read(schemas.HR_OUTBOX).where(after_cursor),
        initial_outbox.where(after_cursor),
        ["id"],
    )
    return with_source_keys(appended, warehouse, cursor).drop(
        "rp_created_date", "record_last_updated"
    )


def stream_overdue_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible punches that missed the export deadline."""
    warehouse = _replay_stream(
        spark, folder, exports.watch_exports, schemas.PUNCH_LOG, schemas.HR_OUTBOX
    )
    return (
        warehouse.read(schemas.EXPORT_WATCH)
        .where(col("status") == "overdue")
        .drop("status")
    )


def stream_timeline_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct activity versions in the rostered users' timelines."""
    warehouse = _replay_stream(
        spark, folder, apps.collect_activity_versions, schemas.TIMELINE_PAYLOADS
    )
    return warehouse.read(schemas.ACTIVITY_VERSIONS)


def stream_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final in and out times for each field day."""
    warehouse = _replay_stream(spark, folder, apps.track_sales_days, schemas.TASKS)
    return warehouse.read(schemas.LIVE_SALES_DAYS).drop(
        "first_in", "last_out", "revision"
    )


def stream_crm_punches(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the CRM punches that are not already in a device log shard."""
    warehouse = _replay_stream(
        spark,
        folder,
        apps.collect_crm_punches,
        schemas.CRM_RECORDS,
        clock=lambda: as_of,
    )
    return warehouse.read(schemas.CRM_PUNCHES).drop("punch_day")


def stream_terminal_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final punch counts per terminal and five-minute window."""
    warehouse = _replay_stream(
        spark, folder, boards.count_terminal_load, schemas.DEVICE_LOGS
    )
    return warehouse.read(schemas.TERMINAL_LOAD).drop("window_day")


def stream_work_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work sessions after processing all punches."""
    warehouse = _replay_stream(
        spark, folder, boards.track_work_sessions, schemas.DEVICE_LOGS
    )
    return warehouse.read(schemas.WORK_SESSIONS).drop("work_day")


def stream_presence_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's final in/out state."""
    warehouse = _replay_stream(
        spark, folder, boards.track_presence, schemas.DEVICE_LOGS
    )
    presence = boards.presence_board(warehouse.read(schemas.PRESENCE))
    return presence.select("empid", "direction", "last_punch", "device_id")
