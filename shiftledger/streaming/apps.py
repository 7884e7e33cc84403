"""Streams from the field-sales app and the service CRM. The roster and mappings are reloaded per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from shiftledger.operators import sales, timelines
from shiftledger.operators.crm import crm_punches
from shiftledger.operators.joins import anti_join
from shiftledger.operators.punches import PUNCH_KEY
from shiftledger.plans.crm import quarantine_records
from shiftledger.plans.landing import ingest_landed_rows
from shiftledger.schemas import (
    ACTIVITY_VERSIONS,
    CRM_MAPPING,
    CRM_PUNCHES,
    CRM_RECORDS,
    DEVICE_LOGS,
    HELD_PUNCHES,
    LIVE_SALES_DAYS,
    ROSTER,
    SALES_MAPPING,
    TASKS,
    TIMELINE_PAYLOADS,
    TIMELINE_QUARANTINE,
)
from shiftledger.sources.arrivals import unseen_rows
from shiftledger.sources.extents import build_extent_aggregates
from shiftledger.sources.staging import stage
from shiftledger.sources.tables import WriterCheckpoint
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming.feed import Clock, Feed


def collect_activity_versions(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Decode incoming timelines into deduplicated `activity_versions` rows and quarantine invalid payloads."""

    def process_batch(batch_df: DataFrame, checkpoint: WriterCheckpoint) -> None:
        decoded_df = timelines.decode_timelines(
            timelines.filter_by_roster(batch_df, warehouse.read(ROSTER))
        )
        staged = stage(decoded_df, **build_extent_aggregates(decoded_df, "punch_date"))
        warehouse.table(TIMELINE_QUARANTINE).append(
            timelines.rejected_timelines(staged.rows), checkpoint
        )
        table = warehouse.table(ACTIVITY_VERSIONS)
        existing_df = table.read().where(staged.span("punch_date"))
        versions_df = (
            timelines.flatten_timelines(staged.rows)
            .select(*existing_df.columns)
            .distinct()
        )
        table.append(versions_df.subtract(existing_df))

    return feed.start(feed.read(warehouse.spark, TIMELINE_PAYLOADS), process_batch)


def track_sales_days(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain the in and out times of each field-sales day in `live_sales_days`.

    `in_time` and `out_time` fall back to each other when missing. The raw `first_in` and `last_out` are also
    stored, so that a fallback value never overrides a late-arriving actual time. Each day is attributed to the
    employee it was mapped to when its latest activity arrived.
    """

    def aggregate_days(days_df: DataFrame) -> DataFrame:
        aggregated_df = days_df.groupBy(*sales.DAY_KEY).agg(
            max_by("employee_id", "revision").alias("employee_id"),
            F.max("revision").alias("revision"),
            F.min("first_in").alias("first_in"),
            F.max("last_out").alias("last_out"),
        )
        return sales.fill_missing_times(
            aggregated_df.withColumns(
                {"in_time": col("first_in"), "out_time": col("last_out")}
            )
        )

    def process_batch(batch_df: DataFrame, _: WriterCheckpoint) -> None:
        pairs_df = sales.aggregate_employee_day_pairs(
            batch_df, warehouse.read(SALES_MAPPING), warehouse.rules
        )
        days_df = pairs_df.withColumnsRenamed(
            {"in_time": "first_in", "out_time": "last_out"}
        )
        table = warehouse.table(LIVE_SALES_DAYS)
        table.fold(
            days_df.withColumn("revision", lit(table.version + 1)),
            sales.DAY_KEY,
            aggregate_days,
        )

    activities_df = feed.read(warehouse.spark, TASKS).select(
        *sales.DAY_KEY, "activity_type", "in_time", "out_time"
    )
    return feed.start(activities_df, process_batch)


def collect_crm_punches(
    warehouse: Warehouse, feed: Feed, clock: Clock | None = None
) -> StreamingQuery:
    """Append punches from incoming shifts to `crm_punches`, skipping those already seen there or in any shard.

    Both lookups are pruned to the dates in the micro-batch.
    """
    clock = clock or warehouse.rules.now

    def process_batch(batch_df: DataFrame, checkpoint: WriterCheckpoint) -> None:
        quarantine_records(warehouse, batch_df, clock(), checkpoint)
        punches_df = _deduplicate_punches(
            crm_punches(batch_df, warehouse.read(CRM_MAPPING), warehouse.rules)
        )
        staged = stage(
            punches_df, **build_extent_aggregates(punches_df, "punch_day", "log_date")
        )
        table = warehouse.table(CRM_PUNCHES)
        existing_df = table.read().unionByName(_index_shard_punches(warehouse))
        table.append(
            anti_join(
                staged.rows,
                existing_df.where(staged.span("punch_day", "log_date")),
                PUNCH_KEY,
            )
        )

    return feed.start(
        feed.read(warehouse.spark, CRM_RECORDS).where("punch_date IS NOT NULL"),
        process_batch,
    )


def _deduplicate_punches(punches_df: DataFrame) -> DataFrame:
    return (
        punches_df.select(*PUNCH_KEY, col("log_date").cast("date").alias("punch_day"))
        .dropna()
        .distinct()
    )


def _index_shard_punches(warehouse: Warehouse) -> DataFrame:
    """Return the punches from all shards in a form that supports pruning by date.

    File skipping does not work on TIMESTAMP_NTZ columns, so each new file's punches are copied once to
    `held_punches`, which is organized by date. A JDBC-linked table is queried directly.
    """
    ingest_landed_rows(warehouse)
    shards_df = warehouse.read(DEVICE_LOGS)
    if DEVICE_LOGS.name in warehouse.links:
        return _deduplicate_punches(shards_df)
    index_table = warehouse.table(HELD_PUNCHES)
    with unseen_rows(
        warehouse, HELD_PUNCHES.name, warehouse.table(DEVICE_LOGS).read_located()
    ) as new_rows_df:
        if new_rows_df is not None:
            index_table.append(_deduplicate_punches(new_rows_df))
    return index_table.read()
