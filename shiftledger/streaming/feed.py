"""File source, checkpoint and trigger configuration for streaming queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftledger.functions.clock import SECOND
from shiftledger.schemas import TableSpec
from shiftledger.sources.files import get_input_path, read_input
from shiftledger.sources.staging import create_scratch_folder, staging_scope
from shiftledger.sources.tables import WriterCheckpoint
from shiftledger.sources.warehouse import Warehouse

Clock = Callable[[], datetime]

# Moved files keep their modification time, and by default Spark silently skips files a week older than the newest.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """The file source for one streaming query.

    Attributes:
        landing: Landing folder with one `<table>.parquet` subfolder per table, into which completed files are moved.
        checkpoint: The query's own checkpoint location on shared storage. Reusing it resumes the query.
        interval: Trigger interval. If None, the query stops after processing all available files.
        files_per_batch: Maximum number of files per table in each micro-batch.
    """

    landing: str
    checkpoint: str
    interval: timedelta | None = None
    files_per_batch: int | None = None

    @classmethod
    def replay(
        cls, warehouse: Warehouse, *specs: TableSpec, batches: int = 3
    ) -> "Feed":
        """Create a feed that replays entire tables in a few micro-batches to backfill a stream's target table.

        Unmodified inputs with enough files are streamed in place. Otherwise, the tables are first split into files.
        """
        spark = warehouse.spark
        scratch_path = create_scratch_folder(warehouse.spark, "replay").path

        def count_files_per_table(landing_path: str) -> list[int]:
            return [
                len(read_input(spark, landing_path, spec).inputFiles())
                for spec in specs
            ]

        landing_path = warehouse.inputs
        if (
            not all(map(warehouse.is_unchanged_input, specs))
            or min(count_files_per_table(landing_path)) < batches
        ):
            landing_path = f"{scratch_path}/landing"
            for spec in specs:
                df = warehouse.read(spec)
                writer = df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / batches)
                )
                writer.parquet(get_input_path(landing_path, spec))
        return cls(
            landing_path,
            f"{scratch_path}/checkpoint",
            files_per_batch=math.ceil(
                max(count_files_per_table(landing_path)) / batches
            ),
        )

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        reader = spark.readStream.schema(spec.ddl).options(
            maxFileAge=_MAX_FILE_AGE, **rate_limit_options
        )
        return reader.parquet(get_input_path(self.landing, spec))

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, WriterCheckpoint], object],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` for each micro-batch of `stream_df`.

        After a restart, Spark replays the unfinished micro-batch. Non-idempotent writes must pass the
        batch's `WriterCheckpoint` to their table.
        """
        trigger_options = (
            {"processingTime": f"{self.interval / SECOND} seconds"}
            if self.interval
            else {"availableNow": True}
        )

        @staging_scope()
        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch_df, WriterCheckpoint(f"stream {query_id}", batch_id))

        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger_options)
        return writer.foreachBatch(on_batch).start()
