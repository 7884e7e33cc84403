"""Incremental ingestion of terminal files from the input folder into the stored shards."""

from pyspark.sql import DataFrame

from shiftledger.operators.joins import anti_join
from shiftledger.operators.punches import (
    SHARD_KEY,
    assert_no_app_ids,
    shard_range_filter,
)
from shiftledger.schemas import DEVICE_LOGS
from shiftledger.sources import filesystem
from shiftledger.sources.arrivals import unseen_rows
from shiftledger.sources.staging import stage
from shiftledger.sources.tables import FILE_PATH_COLUMN
from shiftledger.sources.warehouse import Warehouse


def ingest_landed_rows(warehouse: Warehouse, before_replacing: bool = False) -> int:
    """Append rows from new input files to the stored shards, preserving their ids, and return the appended count.

    Input files that the shards already reference are not copied. Rows whose key already exists are skipped, so
    redelivered files create no duplicates. Every job that publishes or replicates punches calls this first.
    Set `before_replacing` before overwriting shards: it also marks the referenced files as processed, so that their
    rows are not re-ingested afterwards.
    """
    if (landed_df := _read_landed_rows(warehouse)) is None:
        return 0
    shards = warehouse.table(DEVICE_LOGS)
    shard_files = shards.read().inputFiles()
    if set(landed_df.inputFiles()) <= set(shard_files) and not before_replacing:
        return 0
    with unseen_rows(
        warehouse, DEVICE_LOGS.name, landed_df, ignore=shard_files
    ) as unprocessed_df:
        if unprocessed_df is None:
            return 0
        new_df = stage(assert_no_app_ids(unprocessed_df).dropDuplicates(SHARD_KEY)).rows
        return shards.append(
            anti_join(
                new_df,
                shards.read().where(shard_range_filter(new_df, SHARD_KEY)),
                SHARD_KEY,
            )
        ).count


def _read_landed_rows(warehouse: Warehouse) -> DataFrame | None:
    path = warehouse.input_of(DEVICE_LOGS)
    if (
        DEVICE_LOGS.name in warehouse.links
        or not path
        or not filesystem.exists(warehouse.spark, path)
    ):
        return None
    df = warehouse.spark.read.schema(DEVICE_LOGS.ddl).parquet(path)
    return df.selectExpr(
        *DEVICE_LOGS.columns, f"_metadata.file_path AS {FILE_PATH_COLUMN}"
    )
