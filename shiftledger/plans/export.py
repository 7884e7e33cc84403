"""Jobs that export the punch log to the HR outbox."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiftledger.functions.clock import timestamp_ntz_lit
from shiftledger.operators.joins import anti_join
from shiftledger.operators.outbox import (
    to_outbox_rows,
    find_pending_corrections,
    get_export_delta,
    read_cursor,
    upsert_cursor,
)
from shiftledger.plans.landing import ingest_landed_rows
from shiftledger.plans.report import JobReport
from shiftledger.schemas import (
    CURSORS,
    DEVICE_LOGS,
    HR_CORRECTIONS,
    HR_OUTBOX,
    PUNCH_LOG,
)
from shiftledger.sources.files import create_empty_table
from shiftledger.sources.staging import WriteResult, stage
from shiftledger.sources.warehouse import Warehouse


def export_to_hr(
    warehouse: Warehouse, as_of: datetime, cursor_name: str | None = None
) -> JobReport:
    """Export the eligible punches after the stored cursor, then advance the cursor."""
    return export_punches(warehouse, warehouse.read(PUNCH_LOG), as_of, cursor_name)


def export_missing(warehouse: Warehouse, as_of: datetime) -> JobReport:
    """Backfill every eligible punch missing from the outbox, including those behind the cursor."""
    return replace(
        export_punches(warehouse, warehouse.read(PUNCH_LOG), as_of, above=0),
        job="export_missing",
    )


def issue_corrections(warehouse: Warehouse, as_of: datetime) -> JobReport:
    """Append to `hr_corrections` the exported punches that were later deleted or updated in the source.

    The outbox is not modified, and previously issued corrections are skipped.
    """
    ingest_landed_rows(warehouse)
    corrections = warehouse.table(HR_CORRECTIONS)
    pending = stage(
        find_pending_corrections(
            *map(warehouse.read, (HR_OUTBOX, PUNCH_LOG, DEVICE_LOGS)), warehouse.rules
        )
    )
    new_df = pending.rows.subtract(corrections.read().select(*pending.rows.columns))
    appended = corrections.append(
        new_df.withColumn("issued_at", timestamp_ntz_lit(as_of))
    )
    return JobReport(
        "issue_corrections",
        pending.count,
        {HR_CORRECTIONS.name: appended},
        skipped=pending.count - appended.count,
    )


def export_punches(
    warehouse: Warehouse,
    punches_df: DataFrame,
    as_of: datetime,
    cursor_name: str | None = None,
    above: int | None = None,
) -> JobReport:
    """Append eligible punches with a `log_id` greater than `above` (default: the cursor) and advance the cursor.

    The export is idempotent: the cursor is written last and ids already in the outbox are skipped, so if a run
    fails between the two writes, the next run completes it without exporting duplicates.
    """
    cursor_name = cursor_name or warehouse.rules.export_cursor
    outbox = warehouse.sink(HR_OUTBOX)
    cursors = warehouse.table(CURSORS)
    cursor = read_cursor(cursors.read(), cursor_name)
    delta_df = get_export_delta(
        punches_df, cursor if above is None else above, warehouse.rules
    )
    delta_count, first_id, last_id = delta_df.agg(
        count("*"), F.min("log_id"), F.max("log_id")
    ).first()

    appended = WriteResult(create_empty_table(warehouse.spark, HR_OUTBOX))
    cursor_after = cursor
    if delta_count:
        exported_df = outbox.read().where(col("id").between(first_id, last_id))
        appended = outbox.append(
            anti_join(
                to_outbox_rows(delta_df, as_of, warehouse.rules), exported_df, ["id"]
            )
        )
        cursor_after = max(cursor, last_id)
    if cursor_after != cursor:
        cursors.overwrite(
            upsert_cursor(cursors.read(), cursor_name, cursor_after, as_of)
        )

    notes = {"cursor_before": cursor, "cursor_after": cursor_after}
    return JobReport(
        "export_to_hr",
        delta_count,
        {HR_OUTBOX.name: appended},
        delta_count - appended.count,
        notes,
    )
