"""Job run reports and their persistence to the `run_log` table."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from shiftledger.functions.clock import timestamp_ntz_lit
from shiftledger.schemas import RUN_LOG, TableSpec
from shiftledger.sources.staging import WriteResult
from shiftledger.sources.tables import ConcurrentWriteError
from shiftledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class JobReport:
    """The result of a single job run.

    Attributes:
        job: Job name.
        read: Number of rows read.
        written: Write results, keyed by table name.
        skipped: Number of rows read but skipped.
        notes: Additional run metadata, such as the starting watermark.
    """

    job: str
    read: int
    written: Mapping[str, WriteResult]
    skipped: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return the rows that this run wrote to the given table."""
        return self.written[spec.name].rows

    def summary(self) -> dict[str, Any]:
        """Return the row counts and notes as a plain dict for logging."""
        written_counts = {table: result.count for table, result in self.written.items()}
        return {
            "job": self.job,
            "read": self.read,
            "written": written_counts,
            "skipped": self.skipped,
            **self.notes,
        }


def log_run(
    warehouse: Warehouse, reports: Sequence[JobReport], as_of: datetime
) -> WriteResult:
    """Append a run's row counts to `run_log`, one row per stage and output table."""
    count_structs = [
        struct(
            *map(
                lit,
                (
                    stage_no,
                    report.job,
                    table,
                    report.read,
                    report.skipped,
                    result.count,
                ),
            )
        )
        for stage_no, report in enumerate(reports, start=1)
        for table, result in report.written.items()
    ]
    log_df = warehouse.spark.range(0, 1, numPartitions=1).select(
        timestamp_ntz_lit(as_of), inline(array(*count_structs))
    )
    # Retry on write conflicts: all jobs share this table, so a conflict only means another job just committed.
    while True:
        with suppress(ConcurrentWriteError):
            return warehouse.table(RUN_LOG).append(log_df.toDF(*RUN_LOG.columns))
