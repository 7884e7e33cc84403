"""Parse the sales app's daily timelines. Each request for a user and date returns one JSON document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

from shiftledger.functions.clock import parse_timestamp_ntz
from shiftledger.functions.documents import evaluate_once, parse_json_strict
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.sizing import repartition_if_small

# The documented timeline schema. Loading ignores the header, as it may refer to a different user or day.
_DOCUMENT_SCHEMA = """
    EmployeeName string, ErpId string, Date string, Designation string, EmailId string, ContactNo string,
    ManagerName string,
    UserTimelineDay array<struct<
        TransactionId: bigint, DayStartType: bigint, InTime: string, OutTime: string, ActivityType: string,
        Latitude: float, Longitude: float
    >>
"""
# Sentinel value that the app sends for a missing timestamp.
_PLACEHOLDER_TIME = "0001-01-01T00:00:00"
_REQUEST_COLUMNS = ["payload_id", "user_erp_id", "punch_date", "fetched_at"]


def _is_missing(raw_time: Column) -> Column:
    return raw_time.isNull() | raw_time.contains(_PLACEHOLDER_TIME)


def _parse_time(raw_time: Column) -> Column:
    return when(~_is_missing(raw_time), parse_timestamp_ntz(raw_time, "T"))


def _parse_documents(timeline_payloads: DataFrame) -> DataFrame:
    document = evaluate_once(
        parse_json_strict(col("body"), DataType.fromDDL(_DOCUMENT_SCHEMA))
    )
    return repartition_if_small(timeline_payloads, "payload_id").withColumn(
        "document", document
    )


def filter_by_roster(timeline_payloads: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the responses for users on the roster."""
    return lookup_join(
        timeline_payloads,
        roster.select("user_erp_id").distinct(),
        ["user_erp_id"],
        "left_semi",
    )


def decode_timelines(timeline_payloads: DataFrame) -> DataFrame:
    """Return one row per response, with either its typed `activities` or a rejection `reason` and the raw `body`.

    A single unparseable timestamp rejects the whole document, because a partial day would give a wrong first-in
    or last-out. The rejection reasons are `empty`, `malformed` and `bad_time`.
    """

    def parse_activity(raw: Column) -> Column:
        return struct(
            coalesce(raw["TransactionId"], lit(0)).alias("transaction_id"),
            coalesce(raw["DayStartType"], lit(0)).alias("day_start_type"),
            _parse_time(raw["InTime"]).alias("in_time"),
            _parse_time(raw["OutTime"]).alias("out_time"),
            coalesce(raw["ActivityType"], lit("")).alias("activity_type"),
            coalesce(raw["Latitude"], lit(0).cast("float")).alias("latitude"),
            coalesce(raw["Longitude"], lit(0).cast("float")).alias("longitude"),
        )

    def has_invalid_time(raw: Column, parsed: Column) -> Column:
        has_invalid_start = parsed["in_time"].isNull() & ~_is_missing(raw["InTime"])
        return has_invalid_start | (
            parsed["out_time"].isNull() & ~_is_missing(raw["OutTime"])
        )

    raw_activities = col("document.UserTimelineDay")
    reason = (
        when(coalesce("body", lit("")) == "", "empty")
        .when(col("document").isNull(), "malformed")
        .when(
            array_contains(
                zip_with(raw_activities, "activities", has_invalid_time), True
            ),
            "bad_time",
        )
    )
    is_rejected = col("reason").isNotNull()
    return (
        _parse_documents(timeline_payloads)
        .withColumn(
            "activities", evaluate_once(transform(raw_activities, parse_activity))
        )
        .withColumn("reason", reason)
        .select(
            *_REQUEST_COLUMNS,
            "reason",
            when(is_rejected, col("body")).alias("body"),
            when(~is_rejected, col("activities")).alias("activities"),
        )
    )


def rejected_timelines(decoded: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection reason and raw body."""
    return decoded.where("reason IS NOT NULL").select(
        *_REQUEST_COLUMNS, "reason", "body"
    )


def flatten_timelines(decoded: DataFrame) -> DataFrame:
    """Return one task row per activity, with the requested user and date and the fetch time as audit timestamps."""
    return decoded.selectExpr(
        "user_erp_id",
        "punch_date",
        "inline(activities)",
        "fetched_at AS created_at",
        "fetched_at AS updated_at",
    )


def extract_timeline_headers(timeline_payloads: DataFrame) -> DataFrame:
    """Return each request with the user and day from its response header, both null if the response is malformed."""
    return _parse_documents(timeline_payloads).selectExpr(
        *_REQUEST_COLUMNS,
        "nullif(document.ErpId, '') AS named_user",
        "nullif(left(document.Date, 10), '') AS named_day",
        "zeroifnull(array_size(document.UserTimelineDay)) AS activities",
    )


def activity_times(timeline_payloads: DataFrame) -> DataFrame:
    """Unpivot each activity's in and out times from well-formed documents, marked `missing`, `valid` or `invalid`."""
    raw_time = col("raw_text")
    status = (
        when(_is_missing(raw_time), "missing")
        .when(col("parsed_time").isNull(), "invalid")
        .otherwise("valid")
    )
    return (
        _parse_documents(timeline_payloads)
        .select(
            "payload_id",
            posexplode("document.UserTimelineDay").alias("index", "activity"),
        )
        .selectExpr(
            "payload_id",
            "index + 1 AS activity_no",
            "stack(2, 'in', activity.InTime, 'out', activity.OutTime) AS (side, raw_text)",
        )
        .withColumn("parsed_time", _parse_time(raw_time))
        .select(
            "payload_id",
            "activity_no",
            "side",
            "raw_text",
            status.alias("status"),
            "parsed_time",
        )
    )
