"""Jobs that turn the field-sales app's raw payloads into the roster, activities, daily rows and punches."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from shiftledger.functions.clock import in_date_range, in_time_range
from shiftledger.operators import sales, timelines
from shiftledger.operators.punches import pairs_to_punches, with_audit_timestamps
from shiftledger.operators.roster import extract_active_users, find_latest_valid_fetch
from shiftledger.plans.publish import (
    first_published_day,
    publish_punches,
    publishing_run,
)
from shiftledger.plans.report import JobReport
from shiftledger.reports.fetches import roster_history, with_refetch_flag
from shiftledger.schemas import (
    DEVICE_LOGS,
    FIELD_DAYS,
    ROSTER,
    ROSTER_HISTORY,
    ROSTER_PAYLOADS,
    SALES_DAYS,
    SALES_MAPPING,
    STORED_TASKS,
    TASKS,
    TIMELINE_AUDIT,
    TIMELINE_LOADS,
    TIMELINE_PAYLOADS,
    TIMELINE_QUARANTINE,
)
from shiftledger.sources.extents import build_extent_aggregates
from shiftledger.sources.staging import WriteResult, stage
from shiftledger.sources.tables import WriterCheckpoint, Table
from shiftledger.sources.warehouse import Warehouse


def refresh_roster(warehouse: Warehouse, as_of: datetime) -> JobReport:
    """Overwrite the roster with the active users from the latest fetch whose pages are all valid.

    If there is no valid fetch, the roster is left unchanged, because a partial roster would stop timeline
    ingestion for every missing user.
    """
    fetch = find_latest_valid_fetch(warehouse.read(ROSTER_PAYLOADS))
    roster = warehouse.table(ROSTER)
    result = roster.nothing()
    if fetch.fetched_at is not None:
        result = roster.overwrite(
            with_audit_timestamps(
                extract_active_users(fetch.pages, warehouse.rules), as_of
            )
        )
    notes = {"fetch_used": fetch.fetched_at, "fetches_refused": fetch.refused}
    return JobReport(
        "refresh_roster",
        fetch.entries,
        {ROSTER.name: result},
        fetch.entries - result.count,
        notes,
    )


def ingest_timelines(
    warehouse: Warehouse, first_day: date | None = None, last_day: date | None = None
) -> JobReport:
    """Append the activities of rostered users' replies that were not loaded yet, and set bad replies aside.

    Each reply is decoded once, into `timeline_loads`. The tasks and the quarantine then catch up with that
    table separately, so a stop between the writes neither loses a reply nor loads it twice.
    """
    loads = warehouse.table(TIMELINE_LOADS)
    in_range = in_date_range(col("punch_date"), first_day, last_day)
    landed_df = timelines.filter_by_roster(
        warehouse.read(TIMELINE_PAYLOADS).where(in_range), warehouse.read(ROSTER)
    )
    new_df = (
        _filter_unloaded_payloads(landed_df, loads.read().where(in_range))
        if loads.exists
        else landed_df
    )
    decoded = loads.append(
        timelines.decode_timelines(new_df).withColumn("load_no", lit(loads.version + 1))
    )
    rejected = _append_pending_loads(
        warehouse.table(TIMELINE_QUARANTINE), loads, timelines.rejected_timelines
    )
    activities = _append_pending_loads(
        warehouse.table(STORED_TASKS), loads, _to_stored_tasks
    )
    written = {TASKS.name: activities, TIMELINE_QUARANTINE.name: rejected}
    return JobReport("ingest_timelines", decoded.count, written, skipped=rejected.count)


def _to_stored_tasks(decoded: DataFrame) -> DataFrame:
    return _with_load_day(timelines.flatten_timelines(decoded)).withColumn(
        "copies", lit(None)
    )


def _with_load_day(tasks_df: DataFrame) -> DataFrame:
    return tasks_df.withColumn("load_day", col("created_at").cast("date"))


def _filter_unloaded_payloads(landed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return unloaded payloads, anti-joining on ids first to avoid reading or shuffling already loaded bodies."""
    new_ids_df = landed_df.select("payload_id").join(
        loaded_df, "payload_id", "left_anti"
    )
    staged_ids = stage(new_ids_df, **build_extent_aggregates(new_ids_df, "payload_id"))
    return landed_df.where(staged_ids.span("payload_id")).join(
        staged_ids.rows, "payload_id", "left_semi"
    )


def _append_pending_loads(
    target: Table, loads: Table, transform: Callable[[DataFrame], DataFrame]
) -> WriteResult:
    pending_df = loads.read().where(
        col("load_no") > (target.position(loads.spec.name) or 0)
    )
    return target.append(
        transform(pending_df), WriterCheckpoint(loads.spec.name, loads.version)
    )


def select_tasks_to_publish(
    tasks_df: DataFrame, as_of: datetime, day: str, lookback_days: int = 1
) -> DataFrame:
    """Return the activities on or after the run's first day, so a run for `yesterday` also covers today."""
    return tasks_df.where(
        in_date_range(
            col("punch_date"), first_published_day(as_of, day, lookback_days), None
        )
    )


def publish_sales_days(
    warehouse: Warehouse, as_of: datetime, day: str, lookback_days: int = 1
) -> JobReport:
    """Append the daily field-sales rows from `today` or `yesterday` onward, then publish their punches.

    Each run appends a new set of daily rows, but a retry with the same `as_of` is idempotent. Punches are never
    retracted: when a day's last-out time changes, the previous punch remains in the shard.
    """
    run = publishing_run(as_of, day, lookback_days)
    recent_df = select_tasks_to_publish(
        warehouse.read(TASKS), as_of, day, lookback_days
    )
    aggregated_df = sales.aggregate_employee_day_pairs(
        recent_df, warehouse.read(SALES_MAPPING), warehouse.rules
    )
    missing_times_count = count_if(coalesce("in_time", "out_time").isNull())
    pairs = stage(
        aggregated_df.select("employee_id", "in_time", "out_time"),
        timeless=missing_times_count,
    )
    days_df = with_audit_timestamps(
        sales.fill_missing_times(pairs.rows, fallback=as_of), as_of
    )
    days_result = warehouse.table(SALES_DAYS).append(days_df, run)
    punches_result = publish_punches(warehouse, pairs_to_punches(pairs.rows), as_of)
    written = {SALES_DAYS.name: days_result, DEVICE_LOGS.name: punches_result}
    return JobReport(
        "publish_sales_days",
        pairs.count,
        written,
        pairs.measures["timeless"],
        {"day": day},
    )


def merge_field_days(
    warehouse: Warehouse,
    loaded_from: datetime | None = None,
    loaded_before: datetime | None = None,
) -> JobReport:
    """Upsert the activities loaded in a period into `field_days`, which has one current row per field day.

    Merging by min and max time is idempotent, so periods may overlap or be reprocessed. Files written by ingestion
    or compaction are pruned by `load_day`, so only those within the period are read.
    """
    load_day = col("load_day")
    in_load_days = in_date_range(
        load_day,
        loaded_from and loaded_from.date(),
        loaded_before and loaded_before.date(),
    )
    in_period = in_time_range(col("created_at"), loaded_from, loaded_before)
    tasks_df = warehouse.read(STORED_TASKS).where(
        (load_day.isNull() | in_load_days) & in_period
    )
    by_day = sales.derive_punch_candidates(tasks_df, warehouse.rules).groupBy(
        *sales.DAY_KEY
    )
    days_df = by_day.agg(
        F.min("in_time").alias("in_time"),
        F.max("out_time").alias("out_time"),
        count("*").alias("n"),
    )
    staged = stage(days_df, tasks=zeroifnull(F.sum("n")))
    merged = warehouse.table(FIELD_DAYS).fold(
        staged.rows, sales.DAY_KEY, sales.widest_pairs
    )
    return JobReport(
        "merge_field_days", staged.measures["tasks"], {FIELD_DAYS.name: merged}
    )


def compact_tasks(warehouse: Warehouse) -> JobReport:
    """Deduplicate tasks to one row per activity version, preserving each day's first-in and last-out times."""
    tasks = warehouse.table(STORED_TASKS)
    original_df = tasks.read()
    result = tasks.overwrite(_with_load_day(sales.compact_activities(original_df)))
    return JobReport("compact_tasks", original_df.count(), {TASKS.name: result})


def audit_timelines(warehouse: Warehouse) -> JobReport:
    """Write every invalid timeline payload to the audit table, flagging those recovered by a later fetch."""
    decoded = stage(
        timelines.decode_timelines(warehouse.read(TIMELINE_PAYLOADS)).drop("activities")
    )
    result = warehouse.table(TIMELINE_AUDIT).overwrite(with_refetch_flag(decoded.rows))
    return JobReport("audit_timelines", decoded.count, {TIMELINE_AUDIT.name: result})


def rebuild_roster_history(warehouse: Warehouse) -> JobReport:
    """Rebuild the effective-dated history of each user's status, manager and designation."""
    payloads_df = warehouse.read(ROSTER_PAYLOADS)
    result = warehouse.table(ROSTER_HISTORY).overwrite(roster_history(payloads_df))
    return JobReport(
        "rebuild_roster_history", payloads_df.count(), {ROSTER_HISTORY.name: result}
    )
