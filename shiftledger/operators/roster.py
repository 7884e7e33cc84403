"""Parse the sales app's user list. Each fetch consists of several JSON pages."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    col,
    desc,
    every,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import DataType

from shiftledger.functions.clock import timestamp_ntz_lit
from shiftledger.functions.documents import evaluate_once, parse_json_strict
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.schemas import FLAG, LONG, ROSTER, TEXT

# Maps each JSON key of a user-list entry to its roster column.
_JSON_KEY_TO_COLUMN = {
    "UserName": "user_name",
    "UserErpId": "user_erp_id",
    "UserRank": "user_rank",
    "UserDesignation": "user_designation",
    "ManagerErpId": "manager_erp_id",
    "RegionErpId": "region_erp_id",
    "IsFieldUser": "is_field_user",
    "HQ": "hq",
    "IsOrderBookingAllowed": "is_order_booking_allowed",
    "Phone": "phone",
    "Email": "email",
    "ImeiNo": "imei_no",
    "DateOfJoining": "date_of_joining",
    "DateOfLeaving": "date_of_leaving",
    "UserType": "user_type",
    "UserStatus": "user_status",
    "IsNewEntry": "is_new_entry",
    "LastUpdatedAtAsEpochTime": "last_updated_at_as_epoch_time",
}
_PAGE_SCHEMA = "array<struct<{}>>".format(
    ", ".join(
        f"{key}: {ROSTER.columns[column]}"
        for key, column in _JSON_KEY_TO_COLUMN.items()
    )
)
_DEFAULT_BY_TYPE = {TEXT: "", LONG: 0, FLAG: False}


@dataclass(frozen=True)
class FetchSelection:
    """The latest valid fetch, if any, with its pages, its entry count and the times of newer, rejected fetches."""

    fetched_at: datetime | None
    pages: DataFrame
    entries: int
    refused: list[datetime]


def decode_pages(roster_payloads: DataFrame) -> DataFrame:
    """Parse each page's `body` into `entries`, which is null if the page is malformed."""
    entries = evaluate_once(
        parse_json_strict(col("body"), DataType.fromDDL(_PAGE_SCHEMA))
    )
    return roster_payloads.select("payload_id", "fetched_at", entries.alias("entries"))


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode decoded pages into one row per entry, using roster column names and leaving missing fields null.

    A page with no entries yields one row with a null `entry_no`; `is_bad_page` distinguishes malformed from empty.
    """
    return pages.select(
        "payload_id",
        "fetched_at",
        col("entries").isNull().alias("is_bad_page"),
        posexplode_outer("entries").alias("index", "entry"),
    ).selectExpr(
        "payload_id",
        "fetched_at",
        "is_bad_page",
        "index + 1 AS entry_no",
        *(f"entry.{key} AS {column}" for key, column in _JSON_KEY_TO_COLUMN.items()),
    )


def fill_defaults(entries: DataFrame) -> DataFrame:
    """Fill null fields with the roster's default for their type: '', 0 or false."""
    roster_cols = set(entries.columns) & set(_JSON_KEY_TO_COLUMN.values())
    return entries.fillna(
        {column: _DEFAULT_BY_TYPE[ROSTER.columns[column]] for column in roster_cols}
    )


def is_active_user(rules: Rules = DEFAULT_RULES) -> Column:
    """Build a predicate for active users with a non-empty id. The status match is case- and whitespace-sensitive."""
    return (col("user_erp_id") != "") & (col("user_status") == rules.active_status)


def extract_active_users(
    roster_payloads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract roster rows for active users from the pages of one fetch, keeping duplicates."""
    entries = explode_page_entries(decode_pages(roster_payloads))
    return fill_defaults(entries.where(is_active_user(rules))).select(
        *_JSON_KEY_TO_COLUMN.values()
    )


def get_latest_entries(
    users: DataFrame, fields: list[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the `fields` of each login's most recently updated entry, breaking ties by `fields` in ascending order."""
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    latest = F.min(struct(bitwise_not("last_updated_at_as_epoch_time"), *fields)).alias(
        "newest"
    )
    latest_df = users.groupBy("user_erp_id", *per).agg(latest)
    return latest_df.select("user_erp_id", *per, *(f"newest.{name}" for name in fields))


def find_latest_valid_fetch(roster_payloads: DataFrame) -> FetchSelection:
    """Find the latest fetch with no malformed pages.

    Fetches are decoded newest first, in batches of increasing size, to avoid reading the bodies of older ones.
    """
    id_ranges = roster_payloads.groupBy("fetched_at").agg(
        F.min("payload_id"), F.max("payload_id")
    )
    rejected: list[datetime] = []
    while (
        batch := id_ranges.orderBy(desc("fetched_at"))
        .offset(len(rejected))
        .take(2 + 3 * len(rejected))
    ):
        pages = _filter_pages_by_fetches(roster_payloads, batch)
        fetch_stats = (
            decode_pages(pages)
            .groupBy("fetched_at")
            .agg(
                every(col("entries").isNotNull()).alias("is_good"),
                F.sum(array_size("entries")).alias("entries"),
            )
        )
        for fetched_at, is_valid, entry_count in sorted(
            fetch_stats.collect(), reverse=True
        ):
            if is_valid:
                selected_pages = pages.where(
                    col("fetched_at") == timestamp_ntz_lit(fetched_at)
                )
                return FetchSelection(fetched_at, selected_pages, entry_count, rejected)
            rejected.append(fetched_at)
    return FetchSelection(None, roster_payloads.limit(0), 0, rejected)


def _filter_pages_by_fetches(
    roster_payloads: DataFrame, fetches: list[Row]
) -> DataFrame:
    """Return the pages of consecutive fetches. The scan is pruned by the id range, not the time range."""
    fetch_times, first_ids, last_ids = zip(*fetches)
    return roster_payloads.where(
        col("fetched_at").between(
            timestamp_ntz_lit(min(fetch_times)), timestamp_ntz_lit(max(fetch_times))
        )
        & col("payload_id").between(min(first_ids), max(last_ids))
    )
