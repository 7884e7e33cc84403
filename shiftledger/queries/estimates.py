"""Approximate and model-based queries. Results are validated against error bounds rather than exact rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.clock import format_shard_month
from shiftledger.models.direction import infer_directions
from shiftledger.models.shift_length import impute_shift_lengths
from shiftledger.models.shift_patterns import shift_patterns
from shiftledger.models.terminal_load import forecast_load
from shiftledger.models.unusual_days import unusual_days
from shiftledger.plans.upkeep import summarize_headcount
from shiftledger.queries import sample
from shiftledger.reports import terminals, timesheets
from shiftledger.schemas import (
    CRM_MAPPING,
    CRM_RECORDS,
    DEVICE_LOGS,
    HEADCOUNT_SKETCHES,
    SALES_MAPPING,
    TASKS,
)
from shiftledger.sources.files import read_input, read_inputs
from shiftledger.sources.warehouse import Warehouse


def approx_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct employees per day, week and month from stored daily sketches."""
    return timesheets.headcount(
        summarize_headcount(Warehouse.scratch_copy(spark, folder)).rows(
            HEADCOUNT_SKETCHES
        )
    )


def approx_upload_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate upload lag quantiles for each terminal."""
    return terminals.upload_lag_quantiles(read_input(spark, folder, DEVICE_LOGS))


def approx_heavy_badges(spark: SparkSession, folder: str) -> DataFrame:
    """Find each terminal's heavy-hitter badges, which may be shared or stuck."""
    return terminals.heavy_badges(read_input(spark, folder, DEVICE_LOGS))


def impute_crm_out_time(
    spark: SparkSession, folder: str, train_before: datetime = sample.SCORING_START
) -> DataFrame:
    """Predict the duration of open and recent service shifts."""
    return impute_shift_lengths(read_input(spark, folder, CRM_RECORDS), train_before)


def infer_punch_direction(
    spark: SparkSession, folder: str, score_from: datetime = sample.SCORING_START
) -> DataFrame:
    """Predict the direction (in or out) of each terminal punch in the recent shards."""
    return infer_directions(
        read_input(spark, folder, DEVICE_LOGS), format_shard_month(score_from)
    )


def forecast_terminal_load(
    spark: SparkSession,
    folder: str,
    first_day: date = sample.FIRST_DAY,
    last_day: date = sample.FORECAST_CUTOFF_DATE,
) -> DataFrame:
    """Forecast hourly punch counts per terminal for the week after `last_day`."""
    return forecast_load(read_input(spark, folder, DEVICE_LOGS), first_day, last_day)


def shift_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster regular employees by shift pattern."""
    return shift_patterns(read_input(spark, folder, DEVICE_LOGS))


def unusual_workdays(spark: SparkSession, folder: str) -> DataFrame:
    """Score each employee's workdays for anomalies against that employee's own baseline."""
    return unusual_days(
        *read_inputs(
            spark, folder, DEVICE_LOGS, TASKS, CRM_RECORDS, SALES_MAPPING, CRM_MAPPING
        )
    )
