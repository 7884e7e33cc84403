"""Queries that run each batch job once on a scratch copy of the input tables."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shiftledger import schemas
from shiftledger.operators.outbox import read_cursor
from shiftledger.operators.replication import LOG_KEY, to_log_rows
from shiftledger.operators.sales import DAY_KEY
from shiftledger.plans import crm, cycles, export, publish, replicate, sales, transfer
from shiftledger.plans.report import JobReport, log_run
from shiftledger.queries import sample
from shiftledger.sources.warehouse import Warehouse

_UTC_OFFSET = timedelta(0)


def _get_inserted_punches(report: JobReport) -> DataFrame:
    return report.rows(schemas.DEVICE_LOGS).drop("device_id", "c1")


def with_source_keys(
    outbox_rows: DataFrame, warehouse: Warehouse, after_id: int
) -> DataFrame:
    """Return outbox rows with ids greater than `after_id`, joined to their punch's shard and source id."""
    keys = (
        warehouse.read(schemas.PUNCH_LOG)
        .where(col("log_id") > after_id)
        .selectExpr("log_id AS id", *LOG_KEY)
    )
    return keys.join(outbox_rows, "id")


def sync_device_logs(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the full punch log after one incremental sync; `is_written` flags the rows that the sync wrote."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    report = replicate.sync_device_logs(warehouse, as_of)
    is_written = col("log_id") > report.notes["fresh_ids_above"]
    return warehouse.read(schemas.PUNCH_LOG).withColumn("is_written", is_written)


def upsert_punch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full punch log after a full resync, with each row's upsert `outcome`."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    changes = (
        replicate.resync_punch_log(warehouse)
        .rows(schemas.PUNCH_LOG_CHANGES)
        .select(*LOG_KEY, "outcome")
    )
    log = warehouse.read(schemas.PUNCH_LOG)
    return (
        log.join(changes, LOG_KEY, "left")
        .fillna({"outcome": "unchanged"})
        .select(*log.columns, "outcome")
    )


def local_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the punch log with UTC timestamps and return the written rows."""
    return replicate.publish_utc_log(Warehouse.scratch_copy(spark, folder)).rows(
        schemas.PUNCH_LOG_UTC
    )


def export_to_hr(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Run one HR export and return the appended outbox rows with the updated cursor."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    appended = export.export_to_hr(warehouse, as_of).rows(schemas.HR_OUTBOX)
    stored_cursor = read_cursor(
        warehouse.read(schemas.CURSORS), warehouse.rules.export_cursor
    )
    return appended.withColumn("cursor_after", lit(stored_cursor).cast("long"))


def terminal_to_hr(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Sync all shards, export to HR and return the appended outbox rows with their source keys."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    *_, export_report = cycles.terminal_to_hr(warehouse, as_of)
    rows = with_source_keys(
        export_report.rows(schemas.HR_OUTBOX),
        warehouse,
        export_report.notes["cursor_before"],
    )
    return rows.drop("record_last_updated")


def retract_hr_punches(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the cancellations and corrections issued for punches already exported to HR."""
    return export.issue_corrections(Warehouse.scratch_copy(spark, folder), as_of).rows(
        schemas.HR_CORRECTIONS
    )


def deliver_punch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the punch log to a six-column UTC feed table, where only timestamps may be null, and return that table."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    feed = schemas.PUNCH_FEED
    transfer.deliver_copy(
        warehouse,
        schemas.PUNCH_LOG,
        feed,
        list(feed.columns),
        _UTC_OFFSET,
        blank_nulls=True,
    )
    return warehouse.read(feed)


def deliver_activities_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the field activities to a feed table with UTC timestamps and return that table."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    transfer.deliver_copy(
        warehouse, schemas.TASKS, schemas.TASK_FEED, target_zone_offset=_UTC_OFFSET
    )
    return warehouse.read(schemas.TASK_FEED)


def refresh_roster(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Refresh the roster and return the resulting table."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    sales.refresh_roster(warehouse, as_of)
    return warehouse.read(schemas.ROSTER)


def ingest_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed timelines and return the activities appended to the task table."""
    report = sales.ingest_timelines(Warehouse.scratch_copy(spark, folder))
    return report.rows(schemas.TASKS).select(*schemas.TASKS.columns)


def publish_sales_today(
    spark: SparkSession, folder: str, as_of: datetime = sample.SALES_EVENING_RUN
) -> DataFrame:
    """Return the daily attendance rows written by the evening field-sales run."""
    return sales.publish_sales_days(
        Warehouse.scratch_copy(spark, folder), as_of, "today"
    ).rows(schemas.SALES_DAYS)


def publish_sales_yesterday(
    spark: SparkSession, folder: str, as_of: datetime = sample.SALES_MORNING_RUN
) -> DataFrame:
    """Return the punches inserted into the current shard by the morning field-sales run."""
    return _get_inserted_punches(
        sales.publish_sales_days(
            Warehouse.scratch_copy(spark, folder), as_of, "yesterday"
        )
    )


def field_sales_to_punches(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Refresh the roster, ingest timelines, publish, and return the punches inserted into the current shard."""
    *_, publish_report = cycles.field_sales_to_punches(
        Warehouse.scratch_copy(spark, folder), as_of
    )
    return _get_inserted_punches(publish_report)


def publish_crm_current_day(
    spark: SparkSession, folder: str, as_of: datetime = sample.CRM_EVENING_RUN
) -> DataFrame:
    """Return the daily attendance rows written by the evening CRM run."""
    return crm.publish_crm_days(
        Warehouse.scratch_copy(spark, folder), as_of, "today"
    ).rows(schemas.CRM_DAYS)


def publish_crm_previous_day(
    spark: SparkSession, folder: str, as_of: datetime = sample.CRM_MORNING_RUN
) -> DataFrame:
    """Return the punches inserted into the current shard by the morning CRM run."""
    return _get_inserted_punches(
        crm.publish_crm_days(Warehouse.scratch_copy(spark, folder), as_of, "yesterday")
    )


def get_exports_with_origin(
    warehouse: Warehouse, reports: list[JobReport]
) -> DataFrame:
    """Return the outbox rows appended by a daily cycle, with each punch's source key and `origin`."""
    *upstream_reports, export_report = reports
    origin_by_job = {"publish_sales_days": "sales", "publish_crm_days": "crm"}
    origin_dfs = (
        to_log_rows(report.rows(schemas.DEVICE_LOGS)).select(
            *LOG_KEY, lit(origin_by_job[report.job]).alias("origin")
        )
        for report in upstream_reports
        if report.job in origin_by_job
    )
    return (
        with_source_keys(
            export_report.rows(schemas.HR_OUTBOX),
            warehouse,
            export_report.notes["cursor_before"],
        )
        .join(reduce(DataFrame.unionByName, origin_dfs), LOG_KEY, "left")
        .fillna({"origin": "earlier"})
    )


def run_daily_cycle(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Run the daily cycle and return the appended outbox rows, with the stage that produced each punch."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    exports = get_exports_with_origin(
        warehouse, cycles.run_daily_cycle(warehouse, as_of)
    )
    return exports.select(
        "id", "empid", "punch_date_time", "origin", "rp_created_date", "is_read"
    )


def run_counts(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Run the daily cycle and return its run log: counts of rows read, skipped and written per stage and table."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    return log_run(warehouse, cycles.run_daily_cycle(warehouse, as_of), as_of).rows


def merge_late_sales_days(
    spark: SparkSession, folder: str, first_merge: datetime = sample.FIRST_MERGE
) -> DataFrame:
    """Merge field-sales days in two batches split at `first_merge`; return all rows with the second merge's outcome."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    times = struct("in_time", "out_time")
    sales.merge_field_days(warehouse, loaded_before=first_merge)
    before_df = warehouse.read(schemas.FIELD_DAYS).select(
        *DAY_KEY, times.alias("before")
    )
    sales.merge_field_days(warehouse, loaded_from=first_merge)
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == times, "unchanged")
        .otherwise("updated")
    )
    after_df = warehouse.read(schemas.FIELD_DAYS)
    return after_df.join(before_df, DAY_KEY, "left").select(
        *after_df.columns, outcome.alias("outcome")
    )


def compact_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the task table and return the deduplicated rows."""
    return (
        sales.compact_tasks(Warehouse.scratch_copy(spark, folder))
        .rows(schemas.TASKS)
        .drop("load_day")
    )


def quarantine_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed timelines that fail validation."""
    report = sales.audit_timelines(Warehouse.scratch_copy(spark, folder))
    return report.rows(schemas.TIMELINE_AUDIT).drop("fetched_at", "body")


def roster_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of each user's status and assignment."""
    return sales.rebuild_roster_history(Warehouse.scratch_copy(spark, folder)).rows(
        schemas.ROSTER_HISTORY
    )


def quarantine_crm_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CRM records that fail validation."""
    validated_df = crm.screen_crm_records(Warehouse.scratch_copy(spark, folder)).rows(
        schemas.CRM_SCREENED
    )
    return validated_df.where(col("verdict") == "rejected").drop("verdict")


def backfill_crm_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the CRM daily attendance table for all history and return its rows."""
    return crm.backfill_crm_days(Warehouse.scratch_copy(spark, folder)).rows(
        schemas.CRM_DAY_HISTORY
    )


def repair_crm_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published CRM punches whose time offset the repair job corrects."""
    return crm.repair_crm_shift(Warehouse.scratch_copy(spark, folder)).rows(
        schemas.CRM_REPAIRS
    )


def punch_fan_in(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Backfill and return the unified punch history from all three sources."""
    return publish.backfill_punches(Warehouse.scratch_copy(spark, folder), as_of).rows(
        schemas.PUNCH_HISTORY
    )
