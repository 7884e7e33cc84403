"""Maintenance jobs that speed up reads: pre-aggregated summaries and small-file compaction."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftledger.functions.clock import in_date_range, timestamp_in_date_range
from shiftledger.plans.report import JobReport
from shiftledger.reports.timesheets import build_daily_sketches
from shiftledger.schemas import (
    DEVICE_LOGS,
    HEADCOUNT_SKETCHES,
    STORED_TASKS,
    TASKS,
    TableSpec,
)
from shiftledger.sources.warehouse import Warehouse


def summarize_headcount(
    warehouse: Warehouse, first_day: date | None = None, last_day: date | None = None
) -> JobReport:
    """Rebuild the daily headcount sketches for a date range (default: all dates)."""
    punches_df = warehouse.read(DEVICE_LOGS).where(
        timestamp_in_date_range(col("log_date"), first_day, last_day)
    )
    in_range = in_date_range(col("work_day"), first_day, last_day)
    result = warehouse.table(HEADCOUNT_SKETCHES).replace_where(
        build_daily_sketches(punches_df, rules=warehouse.rules), in_range
    )
    punch_count = result.rows.agg(F.sum("punches")).first()[0] or 0
    return JobReport(
        "summarize_headcount", punch_count, {HEADCOUNT_SKETCHES.name: result}
    )


def compact_files(
    warehouse: Warehouse, spec: TableSpec, small_file_mb: int = 16
) -> JobReport:
    """Compact the small files created by frequent appends, without changing the table's rows."""
    table = warehouse.table(STORED_TASKS if spec is TASKS else spec)
    rewritten = table.gather_files(smaller_than=small_file_mb * 2**20)
    return JobReport("compact_files", rewritten.count, {spec.name: rewritten})
