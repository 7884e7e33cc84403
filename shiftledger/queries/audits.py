"""Data quality and reconciliation queries for the sources and each stage of the HR pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shiftledger.operators.punches import filter_current_shard
from shiftledger.operators.replication import (
    to_log_rows,
    get_first_page,
    get_month_watermark,
)
from shiftledger.operators.timelines import activity_times
from shiftledger.queries import sample
from shiftledger.reports import (
    exports,
    fetches,
    field,
    health,
    mappings,
    replication,
    service,
    terminals,
)
from shiftledger.schemas import (
    CRM_MAPPING,
    CRM_RECORDS,
    CURSORS,
    DEVICE_LOGS,
    HR_OUTBOX,
    PUNCH_LOG,
    ROSTER,
    ROSTER_PAYLOADS,
    SALES_MAPPING,
    TASKS,
    TIMELINE_PAYLOADS,
)
from shiftledger.sources.files import read_input, read_inputs


def table_freshness(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the time since each source and job output table last received a row."""
    tables = (
        DEVICE_LOGS,
        PUNCH_LOG,
        HR_OUTBOX,
        ROSTER_PAYLOADS,
        ROSTER,
        TIMELINE_PAYLOADS,
        TASKS,
        CRM_RECORDS,
    )
    return health.table_freshness(*read_inputs(spark, folder, *tables), as_of)


def table_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each input constraint the jobs rely on."""
    tables = (
        DEVICE_LOGS,
        PUNCH_LOG,
        HR_OUTBOX,
        ROSTER_PAYLOADS,
        TIMELINE_PAYLOADS,
        TASKS,
    )
    return health.table_integrity(*read_inputs(spark, folder, *tables))


def month_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's replication high-water marks and pending row counts."""
    return replication.high_water_marks(
        *read_inputs(spark, folder, DEVICE_LOGS, PUNCH_LOG)
    )


def keyset_page(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the page of terminal rows that the next keyset-paginated poll would fetch."""
    device_logs_df, punch_log_df = read_inputs(spark, folder, DEVICE_LOGS, PUNCH_LOG)
    pending_df = to_log_rows(filter_current_shard(device_logs_df, as_of)).where(
        col("frt_log_id") > get_month_watermark(punch_log_df, as_of)
    )
    return get_first_page(pending_df).drop("shard_month")


def reconcile_punch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return every key with a mismatch between the punch log and its source."""
    return replication.log_discrepancies(
        *read_inputs(spark, folder, DEVICE_LOGS, PUNCH_LOG)
    )


def replication_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source id ranges missing from the punch log."""
    return replication.gap_ranges(*read_inputs(spark, folder, DEVICE_LOGS, PUNCH_LOG))


def duplicate_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate punches within and across shards."""
    return replication.duplicate_punches(read_input(spark, folder, DEVICE_LOGS))


def reconcile_hr_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Return missing, duplicate, stale and orphaned exports."""
    return exports.outbox_discrepancies(
        *read_inputs(spark, folder, PUNCH_LOG, HR_OUTBOX, CURSORS)
    )


def delivery_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's punches at every stage of delivery to HR."""
    return exports.delivery_funnel(
        *read_inputs(spark, folder, DEVICE_LOGS, PUNCH_LOG, HR_OUTBOX)
    )


def export_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily latency statistics from punch arrival to outbox export."""
    return exports.export_latency(*read_inputs(spark, folder, PUNCH_LOG, HR_OUTBOX))


def outbox_unread_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly backlog of exported punches not yet read by HR."""
    return exports.unread_backlog(read_input(spark, folder, HR_OUTBOX))


def truncated_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the truncated HR ids that map to more than one badge."""
    return exports.id_collisions(read_input(spark, folder, PUNCH_LOG))


def terminal_upload_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time, late and invalid-timestamp punches per terminal and day."""
    return terminals.upload_health(read_input(spark, folder, DEVICE_LOGS))


def terminal_clock_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate corrected timestamps for punches affected by terminal clock skew."""
    return terminals.clock_repairs(read_input(spark, folder, DEVICE_LOGS))


def terminal_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which a terminal was offline but still recording punches."""
    return terminals.outages(read_input(spark, folder, DEVICE_LOGS))


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return conflicting or invalid entries in the sales and CRM mappings."""
    return mappings.mapping_conflicts(
        *read_inputs(spark, folder, SALES_MAPPING, CRM_MAPPING)
    )


def unmapped_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logins that have activity but no employee code mapping."""
    return mappings.unmapped_logins(
        *read_inputs(spark, folder, TASKS, CRM_RECORDS, SALES_MAPPING, CRM_MAPPING)
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of logins and employee codes linked by the mappings."""
    return mappings.identity_clusters(
        *read_inputs(spark, folder, SALES_MAPPING, CRM_MAPPING)
    )


def roster_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return page and entry counts for each roster fetch."""
    return fetches.fetch_audit(read_input(spark, folder, ROSTER_PAYLOADS))


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes that the next roster refresh would apply."""
    return fetches.roster_changes(*read_inputs(spark, folder, ROSTER, ROSTER_PAYLOADS))


def activity_while_inactive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field days of users who were not active at the time."""
    return fetches.activity_while_inactive(
        *read_inputs(spark, folder, TASKS, ROSTER_PAYLOADS)
    )


def roster_timeline_lookup(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return each rostered user's latest timeline for every day in the refetch window."""
    return fetches.timeline_coverage(
        *read_inputs(spark, folder, ROSTER, TIMELINE_PAYLOADS), as_of
    )


def missed_timeline_fetches(
    spark: SparkSession, folder: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Return the scheduled timeline requests that received no response."""
    return fetches.missed_fetches(
        *read_inputs(spark, folder, ROSTER, TIMELINE_PAYLOADS), as_of
    )


def misdirected_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timeline payloads whose user or date does not match the request."""
    return fetches.misdirected_timelines(read_input(spark, folder, TIMELINE_PAYLOADS))


def normalize_iso_times(spark: SparkSession, folder: str) -> DataFrame:
    """Classify and parse every activity timestamp in the raw timeline payloads."""
    return activity_times(read_input(spark, folder, TIMELINE_PAYLOADS))


def refetch_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new activity versions added by each timeline fetch slot."""
    return field.refetch_yield(read_input(spark, folder, TASKS))


def activity_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes to activity end times between fetches."""
    return field.activity_revisions(read_input(spark, folder, TASKS))


def withdrawn_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activities missing from later fetches but still included in daily aggregates."""
    return field.withdrawn_activities(
        *read_inputs(spark, folder, TASKS, TIMELINE_PAYLOADS)
    )


def superseded_sales_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published field punches superseded by later activities."""
    return field.superseded_punches(read_input(spark, folder, TASKS))


def crm_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the service records that publishing fetches, maps, skips and writes per date."""
    return service.publishing_counts(
        *read_inputs(spark, folder, CRM_RECORDS, CRM_MAPPING)
    )
