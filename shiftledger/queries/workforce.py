"""Queries for the timesheet, field work and organisation reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators.debounce import debounce
from shiftledger.queries import sample
from shiftledger.reports import (
    buddies,
    field,
    organisation,
    payroll,
    service,
    timesheets,
)
from shiftledger.schemas import (
    CRM_MAPPING,
    CRM_RECORDS,
    DEVICE_LOGS,
    ROSTER,
    SALES_MAPPING,
    TASKS,
)
from shiftledger.sources.files import read_input, read_inputs


def sales_day_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily start and end times for each mapped field employee."""
    return field.mapped_days(*read_inputs(spark, folder, TASKS, SALES_MAPPING))


def sales_day_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily start and end times for each field login with no employee mapping."""
    return field.unmapped_days(*read_inputs(spark, folder, TASKS, SALES_MAPPING))


def daily_first_in_last_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last punch per employee and day."""
    return timesheets.first_in_last_out(read_input(spark, folder, DEVICE_LOGS))


def debounce_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminal punches with rapid repeat taps removed."""
    return debounce(read_input(spark, folder, DEVICE_LOGS))


def pair_in_out_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Pair clock-ins with clock-outs, keeping and flagging unmatched punches."""
    return timesheets.paired_punches(read_input(spark, folder, DEVICE_LOGS))


def unified_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the terminal, sales and CRM sources into one timesheet."""
    tables = read_inputs(
        spark, folder, DEVICE_LOGS, TASKS, SALES_MAPPING, CRM_RECORDS, CRM_MAPPING
    )
    return timesheets.unified_timesheet(*tables)


def monthly_muster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly muster roll (attendance register) for payroll."""
    return timesheets.monthly_muster(read_input(spark, folder, DEVICE_LOGS))


def monthly_payroll_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return working time, overtime and night work per employee and month."""
    return payroll.monthly_hours(read_input(spark, folder, DEVICE_LOGS))


def implausible_app_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published field days and service shifts with missing or implausible times."""
    return payroll.implausible_days(
        *read_inputs(spark, folder, TASKS, SALES_MAPPING, CRM_RECORDS, CRM_MAPPING)
    )


def absence_streaks(
    spark: SparkSession,
    folder: str,
    first_day: date = sample.FIRST_DAY,
    last_day: date = sample.AS_OF.date(),
) -> DataFrame:
    """Return streaks of three or more consecutive working days without a punch."""
    return timesheets.absence_streaks(
        read_input(spark, folder, DEVICE_LOGS), first_day, last_day
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrivals well after the employee's rolling median arrival time."""
    return timesheets.late_arrivals(read_input(spark, folder, DEVICE_LOGS))


def hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the employees on site at the start of each hour."""
    return timesheets.hourly_occupancy(read_input(spark, folder, DEVICE_LOGS))


def buddy_punch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of badges that are repeatedly punched together."""
    return buddies.buddy_pairs(read_input(spark, folder, DEVICE_LOGS))


def weekly_crm_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return working time and overtime per service engineer and week."""
    return service.weekly_hours(read_input(spark, folder, CRM_RECORDS))


def terminal_punch_during_crm_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service shifts during which the engineer also punched at a terminal."""
    return service.terminal_use_during_shifts(
        *read_inputs(spark, folder, CRM_RECORDS, CRM_MAPPING, DEVICE_LOGS)
    )


def field_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return visit counts and durations per field user and day."""
    return field.visit_summary(read_input(spark, folder, TASKS))


def field_route_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance travelled per field user and day."""
    return field.route_distance(read_input(spark, folder, TASKS))


def visit_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster field visit locations into market areas."""
    return field.visit_areas(read_input(spark, folder, TASKS))


def region_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count rostered and active field users by headquarters and region."""
    return organisation.field_coverage(*read_inputs(spark, folder, ROSTER, TASKS))


def reporting_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the management chain for each rostered user."""
    return organisation.reporting_chains(read_input(spark, folder, ROSTER))


def team_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up headcount and field days to each manager."""
    return organisation.team_activity(*read_inputs(spark, folder, ROSTER, TASKS))
