"""Parse and validate the service CRM's text records and convert them to publishable shifts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, least, struct, when, year

from shiftledger.functions.clock import parse_timestamp_ntz
from shiftledger.operators.identity import build_crm_lookup, resolve_employees
from shiftledger.operators.punches import pairs_to_punches
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.schemas import CRM_RECORDS


def validate_records(crm_records: DataFrame) -> DataFrame:
    """Add the parsed `started` and `ended` timestamps and a rejection `reason`, which is null for valid records."""
    parsed_times = struct(
        parse_timestamp_ntz(col("in_time"), " ").alias("started"),
        parse_timestamp_ntz(col("out_time"), " ").alias("ended"),
    )
    reason = (
        when(col("started").isNull(), "bad_in_time")
        .when(col("ended").isNull(), "bad_out_time")
        .when(year(least("started", "ended")) == 1, "zero_time")
    )
    # The inline generator ensures the strings are parsed only once, however many filters use the result.
    return crm_records.select("*", inline(array(parsed_times))).withColumn(
        "reason", reason
    )


def get_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Return the records that failed validation, unchanged, with their rejection `reason`."""
    return validated_records.where("reason IS NOT NULL").select(
        *CRM_RECORDS.columns, "reason"
    )


def get_valid_shifts(validated_records: DataFrame) -> DataFrame:
    """Return the valid records with their unadjusted times as timestamps. Times are never imputed or swapped."""
    return (
        validated_records.where("reason IS NULL")
        .withColumns({"in_time": col("started"), "out_time": col("ended")})
        .drop("started", "ended", "reason")
    )


def with_published_times(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subtract the time zone offset from `in_time` and `out_time`, unless `Rules.shift_crm_times` is disabled."""
    if not rules.shift_crm_times:
        return shifts
    return shifts.withColumns(
        {name: col(name) - rules.zone_offset for name in ("in_time", "out_time")}
    )


def build_employee_shifts(
    crm_records: DataFrame, crm_mapping: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return valid shifts in their published form, with `employee_id` and `is_mapped`, once per mapping row."""
    shifts = with_published_times(
        get_valid_shifts(validate_records(crm_records)), rules
    )
    return resolve_employees(
        shifts, "eng_id", build_crm_lookup(crm_mapping, rules), rules
    )


def crm_punches(
    crm_records: DataFrame, crm_mapping: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert `build_employee_shifts` output to punches. Duplicates may occur, but not from duplicate mapping rows."""
    return pairs_to_punches(
        build_employee_shifts(crm_records, crm_mapping.distinct(), rules)
    )
