"""Queries that apply individual job steps to full tables, for tracing punch lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, zeroifnull

from shiftledger import schemas
from shiftledger.functions.badges import to_hr_id
from shiftledger.operators import (
    crm,
    identity,
    outbox,
    punches,
    replication,
    roster,
    sales,
    timelines,
)
from shiftledger.plans import crm as crm_jobs
from shiftledger.plans import sales as sales_jobs
from shiftledger.plans.export import export_missing
from shiftledger.plans.publish import publish_punches
from shiftledger.queries import sample
from shiftledger.reports.mappings import get_mapping_keys
from shiftledger.rules import DEFAULT_RULES
from shiftledger.sources.files import read_input, read_inputs
from shiftledger.sources.warehouse import Warehouse


def _load_day_pairs(spark: SparkSession, folder: str) -> DataFrame:
    pairs = sales.aggregate_employee_day_pairs(
        *read_inputs(spark, folder, schemas.TASKS, schemas.SALES_MAPPING)
    )
    return pairs.drop("is_mapped")


def _load_resolved_tasks(spark: SparkSession, folder: str) -> DataFrame:
    tasks, mapping = read_inputs(spark, folder, schemas.TASKS, schemas.SALES_MAPPING)
    return identity.resolve_employees(
        tasks, "user_erp_id", identity.build_sales_lookup(mapping)
    )


# Terminals and the HR export.


def scan_month_shard(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the device log rows in the monthly shard that is current at `as_of`."""
    return punches.filter_current_shard(
        read_input(spark, folder, schemas.DEVICE_LOGS), as_of
    )


def project_device_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all device log rows with columns renamed to match the punch log."""
    return replication.to_log_rows(read_input(spark, folder, schemas.DEVICE_LOGS))


def eligible_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the punch log rows whose badge is eligible for HR export."""
    return outbox.filter_eligible_punches(read_input(spark, folder, schemas.PUNCH_LOG))


def truncate_employee_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eligible punch with its badge truncated to the HR employee id."""
    return eligible_punches(spark, folder).select(
        "log_id", "user_id", to_hr_id(col("user_id")).alias("empid")
    )


def ordered_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible punches after the export cursor, ordered by id."""
    log, cursors = read_inputs(spark, folder, schemas.PUNCH_LOG, schemas.CURSORS)
    return outbox.get_export_delta(
        log, outbox.read_cursor(cursors, DEFAULT_RULES.export_cursor)
    ).orderBy("log_id")


def append_outbox(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Re-export the full punch log and return the appended rows: exactly those missing from the outbox."""
    return export_missing(Warehouse.scratch_copy(spark, folder), as_of).rows(
        schemas.HR_OUTBOX
    )


# The field-sales app.


def parse_roster_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of all valid roster pages, with defaults for missing fields."""
    entries = roster.explode_page_entries(
        roster.decode_pages(read_input(spark, folder, schemas.ROSTER_PAYLOADS))
    )
    return roster.fill_defaults(
        entries.where("entry_no IS NOT NULL").drop("is_bad_page")
    )


def filter_active_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed roster entries for active users."""
    return parse_roster_json(spark, folder).where(roster.is_active_user())


def overwrite_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Overwrite the roster with its active rows and new audit timestamps, then return the table."""
    table = Warehouse.scratch_copy(spark, folder).table(schemas.ROSTER)
    table.overwrite(
        punches.with_audit_timestamps(
            table.read().where(roster.is_active_user()), as_of
        )
    )
    return table.read()


def parse_timeline_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed timeline with its rejection reason, if any, and its activity count."""
    decoded = timelines.decode_timelines(
        read_input(spark, folder, schemas.TIMELINE_PAYLOADS)
    )
    return decoded.drop("body").withColumn(
        "activities", zeroifnull(array_size("activities"))
    )


def flatten_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all valid timelines into activities, including those of users not on the roster."""
    return timelines.flatten_timelines(
        timelines.decode_timelines(read_input(spark, folder, schemas.TIMELINE_PAYLOADS))
    )


def filter_since_day(
    spark: SparkSession, folder: str, as_of: datetime = sample.SALES_MORNING_RUN
) -> DataFrame:
    """Return the activities selected by a field-sales run for yesterday."""
    return sales_jobs.select_tasks_to_publish(
        read_input(spark, folder, schemas.TASKS), as_of, "yesterday"
    )


def punch_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate punch-in and punch-out times derived from each activity."""
    return sales.derive_punch_candidates(
        read_input(spark, folder, schemas.TASKS)
    ).selectExpr(
        *sales.DAY_KEY,
        "transaction_id",
        "activity_type",
        "in_time AS in_candidate",
        "out_time AS out_candidate"
    )


def map_sales_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activities of mapped logins, with their employee id."""
    return _load_resolved_tasks(spark, folder).where("is_mapped").drop("is_mapped")


def unmapped_sales_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmapped activities, which are published under their raw login."""
    return (
        _load_resolved_tasks(spark, folder)
        .where("NOT is_mapped")
        .drop("employee_id", "is_mapped")
    )


def order_day_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all daily in/out pairs, mapped or not, ordered by day start type, login and date."""
    return _load_day_pairs(spark, folder).orderBy(*sales.REPORT_ORDER)


def fill_pair_or_now(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Fill each daily pair's missing time from the other one, using `as_of` when both are null."""
    return sales.fill_missing_times(_load_day_pairs(spark, folder), fallback=as_of)


def fill_pair_or_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each daily pair's missing time from the other one, dropping pairs where both are null."""
    return sales.fill_missing_times(_load_day_pairs(spark, folder))


def pair_to_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot all daily in/out pairs into candidate punches."""
    return punches.pairs_to_punches(_load_day_pairs(spark, folder))


def append_with_audit(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Append all daily pairs with audit timestamps to the sales attendance table, then return the table."""
    table = Warehouse.scratch_copy(spark, folder).table(schemas.SALES_DAYS)
    table.append(
        punches.with_audit_timestamps(fill_pair_or_now(spark, folder, as_of), as_of)
    )
    return table.read()


def insert_if_absent(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Insert the field-sales punches missing from the current shard and return the inserted rows."""
    write_result = publish_punches(
        Warehouse.scratch_copy(spark, folder), pair_to_punches(spark, folder), as_of
    )
    return write_result.rows.select(
        "user_id", "log_date", "created_date", "shard_month"
    )


def publish_sales_days(
    spark: SparkSession,
    folder: str,
    as_of: datetime = sample.SALES_MORNING_RUN,
    lookback_days: int = 7,
) -> DataFrame:
    """Return the daily rows written by a field-sales run with a longer lookback to catch late-arriving activities."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    return sales_jobs.publish_sales_days(
        warehouse, as_of, "yesterday", lookback_days
    ).rows(schemas.SALES_DAYS)


# The service CRM.


def filter_previous_day(
    spark: SparkSession, folder: str, as_of: datetime = sample.CRM_MORNING_RUN
) -> DataFrame:
    """Return the records selected by a CRM run for yesterday."""
    return crm_jobs.records_to_publish(
        read_input(spark, folder, schemas.CRM_RECORDS), as_of, "yesterday"
    )


def parse_crm_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's in and out times as timestamps; unparseable values become null."""
    return crm.validate_records(read_input(spark, folder, schemas.CRM_RECORDS)).drop(
        "reason"
    )


def shift_crm_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid shifts with the publishing offset applied to their times."""
    validated_df = crm.validate_records(read_input(spark, folder, schemas.CRM_RECORDS))
    return crm.with_published_times(crm.get_valid_shifts(validated_df))


def union_mapped_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of mapped and unmapped records, identified by employee id or raw login respectively."""
    records, mapping = read_inputs(
        spark, folder, schemas.CRM_RECORDS, schemas.CRM_MAPPING
    )
    return identity.resolve_employees(
        records, "eng_id", identity.build_crm_lookup(mapping)
    )


def map_crm_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of mapped logins, once per matching mapping row."""
    return union_mapped_unmapped(spark, folder).where("is_mapped").drop("is_mapped")


def unmapped_crm_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmapped records, which are published under their raw login."""
    return (
        union_mapped_unmapped(spark, folder)
        .where("NOT is_mapped")
        .drop("employee_id", "is_mapped")
    )


def distinct_mapping_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct logins in each mapping table."""
    return get_mapping_keys(
        *read_inputs(spark, folder, schemas.SALES_MAPPING, schemas.CRM_MAPPING)
    )


def publish_crm_days(
    spark: SparkSession,
    folder: str,
    as_of: datetime = sample.CRM_MORNING_RUN,
    lookback_days: int = 7,
) -> DataFrame:
    """Return the daily rows written by a CRM run with a longer lookback to catch shifts that were closed late."""
    warehouse = Warehouse.scratch_copy(spark, folder)
    return crm_jobs.publish_crm_days(warehouse, as_of, "yesterday", lookback_days).rows(
        schemas.CRM_DAYS
    )
