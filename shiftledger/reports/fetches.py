"""Audit reports on the sales app's raw API responses and on roster changes between fetches."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shiftledger.functions.clock import (
    DAY,
    in_date_range,
    start_of_day,
    timestamp_ntz_lit,
)
from shiftledger.functions.labels import explode_labels
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.roster import (
    extract_active_users,
    decode_pages,
    is_active_user,
    find_latest_valid_fetch,
    get_latest_entries,
    explode_page_entries,
    fill_defaults,
)
from shiftledger.operators.timelines import rejected_timelines, extract_timeline_headers
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.staging import stage

# Request schedule for a day's timeline, as offsets from the start of that day.
FETCH_TIMES = (
    timedelta(hours=8),
    timedelta(hours=20, minutes=15),
    timedelta(hours=20, minutes=30),
    timedelta(days=1, hours=5, minutes=30),
    timedelta(days=1, hours=6),
    timedelta(days=2, hours=4),
    timedelta(days=2, hours=4, minutes=30),
)

_REQUEST_KEY = ["user_erp_id", "punch_date"]
_ASSIGNMENT_COLUMNS = ["manager_erp_id", "user_designation"]


def fetch_audit(roster_payloads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each fetch's total and invalid pages, and the total and active entries on its valid pages."""
    active_id = when(is_active_user(rules), col("user_erp_id"))
    return (
        explode_page_entries(decode_pages(roster_payloads))
        .groupBy("fetched_at")
        .agg(
            count_if(coalesce("entry_no", lit(1)) == 1).alias("pages"),
            count_if("is_bad_page").alias("bad_pages"),
            (count_if("is_bad_page") == 0).alias("is_good"),
            count("entry_no").alias("entries"),
            count(active_id).alias("active_entries"),
            count_distinct(active_id).alias("active_ids"),
        )
    )


def roster_changes(
    roster: DataFrame, roster_payloads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Diff the roster against the latest valid fetch, labelling changed users `joined`, `left` or `reassigned`."""
    latest_fetch = find_latest_valid_fetch(roster_payloads)
    new_roster = (
        roster
        if latest_fetch.fetched_at is None
        else extract_active_users(latest_fetch.pages, rules)
    )
    old_df, new_df = (
        get_latest_entries(users, _ASSIGNMENT_COLUMNS).select(
            "user_erp_id", struct(*_ASSIGNMENT_COLUMNS).alias(side)
        )
        for side, users in (("old", roster), ("new", new_roster))
    )
    change_type = (
        when(col("old").isNull(), "joined")
        .when(col("new").isNull(), "left")
        .otherwise("reassigned")
    )
    return (
        old_df.join(new_df, "user_erp_id", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            "user_erp_id",
            change_type.alias("movement"),
            col("old.manager_erp_id").alias("old_manager_erp_id"),
            col("new.manager_erp_id").alias("new_manager_erp_id"),
            col("old.user_designation").alias("old_designation"),
            col("new.user_designation").alias("new_designation"),
        )
    )


def _decode_all_fetches(
    roster_payloads: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Decode the payloads once and return all entries and the valid fetches, each with its valid `next_fetch`."""
    decoded = explode_page_entries(decode_pages(roster_payloads))
    entries = stage(
        decoded.select("fetched_at", "is_bad_page", "user_erp_id", *columns)
    ).rows
    valid_df = (
        entries.groupBy("fetched_at")
        .agg(bool_or("is_bad_page").alias("spoilt"))
        .where("NOT spoilt")
    )
    next_fetch = lead("fetched_at").over(Window.orderBy("fetched_at"))
    return (
        entries.drop("is_bad_page"),
        stage(valid_df.select("fetched_at", next_fetch.alias("next_fetch"))).rows,
    )


def roster_history(roster_payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's status and assignment across consecutive valid fetches."""
    tracked_columns = ["user_status", *_ASSIGNMENT_COLUMNS]
    entries, fetches = _decode_all_fetches(
        roster_payloads, [*tracked_columns, "last_updated_at_as_epoch_time"]
    )
    valid_entries = lookup_join(
        fill_defaults(entries).where(col("user_erp_id") != ""), fetches, ["fetched_at"]
    )
    user_window = Window.partitionBy("user_erp_id").orderBy("fetched_at")
    expected_state = lag(
        struct(col("next_fetch").alias("fetched_at"), *tracked_columns)
    ).over(user_window)
    return (
        get_latest_entries(
            valid_entries, tracked_columns, per=["fetched_at", "next_fetch"]
        )
        .withColumn(
            "opens", ~expected_state.eqNullSafe(struct("fetched_at", *tracked_columns))
        )
        .withColumn("period", count_if("opens").over(user_window))
        .groupBy("user_erp_id", "period", *tracked_columns)
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_fetch", "fetched_at").alias("valid_to"),
        )
        .select("user_erp_id", "valid_from", "valid_to", *tracked_columns)
    )


def activity_while_inactive(
    tasks: DataFrame, roster_payloads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return days worked by users who were `unlisted` or `not_active` in the latest valid fetch as of that date."""
    entries, fetches = _decode_all_fetches(roster_payloads, ["user_status"])
    fetch_days = fetches.select(
        col("fetched_at").cast("date").alias("punch_date"), "fetched_at"
    )
    latest_fetch_by_date = (
        tasks.select("punch_date")
        .unionByName(fetch_days, allowMissingColumns=True)
        .groupBy("punch_date")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .withColumn(
            "fetched_at", F.max("fetched_at").over(Window.orderBy("punch_date"))
        )
        .dropna()
    )
    user_statuses = entries.groupBy("fetched_at", "user_erp_id").agg(
        bool_or(col("user_status").eqNullSafe(rules.active_status)).alias("is_active")
    )
    reason = when(col("is_active").isNull(), "unlisted").when(
        ~col("is_active"), "not_active"
    )
    return (
        tasks.groupBy(*_REQUEST_KEY)
        .agg(count("*").alias("task_rows"))
        .join(broadcast(latest_fetch_by_date), "punch_date")
        .join(user_statuses, ["fetched_at", "user_erp_id"], "left")
        .select(*_REQUEST_KEY, "fetched_at", reason.alias("reason"), "task_rows")
        .where("reason IS NOT NULL")
    )


def _get_expected_days_and_responses(
    roster: DataFrame, timeline_payloads: DataFrame, first_day: date, last_day: date
) -> tuple[DataFrame, DataFrame]:
    """Return one row per roster user and date in the range, and all responses for those dates."""
    in_range = in_date_range(col("punch_date"), first_day, last_day)
    days = explode(sequence(lit(first_day), lit(last_day)))
    requests = roster.select("user_erp_id").distinct().withColumn("punch_date", days)
    return requests.where(in_range), timeline_payloads.where(in_range)


def timeline_coverage(
    roster: DataFrame,
    timeline_payloads: DataFrame,
    as_of: datetime,
    lookback_days: int = 2,
) -> DataFrame:
    """Return the response count and latest response for each roster user and day in the refetch window."""
    requests, responses = _get_expected_days_and_responses(
        roster, timeline_payloads, as_of.date() - lookback_days * DAY, as_of.date()
    )
    response_stats = responses.groupBy(*_REQUEST_KEY).agg(
        count("*").alias("replies"),
        F.max(struct("fetched_at", "payload_id", "body")).alias("last"),
    )
    return requests.join(response_stats, _REQUEST_KEY, "left").select(
        *_REQUEST_KEY,
        zeroifnull("replies").alias("replies"),
        *(
            col("last")[name].alias(f"last_{name}")
            for name in ("fetched_at", "payload_id", "body")
        ),
    )


def missed_fetches(
    roster: DataFrame,
    timeline_payloads: DataFrame,
    as_of: datetime,
    schedule: Sequence[timedelta] = FETCH_TIMES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the scheduled requests up to `as_of` that received no response before the next one was due.

    Covers the given date range or, by default, all requests starting from the scheduled run of the earliest response.
    `is_made_up` is true if a later response filled the gap; the remaining requests still need to be retried.
    """
    received_payloads = timeline_payloads.where(
        col("fetched_at") <= timestamp_ntz_lit(as_of)
    )
    if first_day is None:
        earliest_fetch = received_payloads.agg(F.min("fetched_at")).first()[0] or as_of
        since = earliest_fetch - min(
            (earliest_fetch - datetime.min - offset) % DAY for offset in schedule
        )
        first_day = (since - max(schedule)).date()
    else:
        since = datetime.min
    requests, responses = _get_expected_days_and_responses(
        roster, received_payloads, first_day, last_day or as_of.date()
    )
    due_times = [
        start_of_day(col("punch_date")) + offset for offset in sorted(schedule)
    ]
    matched_due_time = coalesce(
        *(when(due <= col("fetched_at"), due) for due in reversed(due_times))
    )
    fulfilled_requests = responses.groupBy(*_REQUEST_KEY).agg(
        collect_set(matched_due_time).alias("answered")
    )
    due_at = col("due_at")
    return (
        requests.join(fulfilled_requests, _REQUEST_KEY, "left")
        .withColumn("due_at", explode(array(*due_times)))
        .where(due_at.between(timestamp_ntz_lit(since), timestamp_ntz_lit(as_of)))
        .where(~array_contains("answered", due_at).eqNullSafe(True))
        .select(
            *_REQUEST_KEY,
            "due_at",
            (array_max("answered") > due_at).eqNullSafe(True).alias("is_made_up"),
        )
    )


def misdirected_timelines(timeline_payloads: DataFrame) -> DataFrame:
    """Return responses that do not match their request, with one row per mismatch (`other_user` or `other_day`).

    Activities are loaded under the request key, so these may be attributed to the wrong user or date.
    """
    problem = explode_labels(
        other_user=col("named_user") != col("user_erp_id"),
        other_day=col("named_day") != col("punch_date").cast("string"),
    )
    return extract_timeline_headers(timeline_payloads).withColumn("problem", problem)


def with_refetch_flag(decoded_timelines: DataFrame) -> DataFrame:
    """Return the rejected timelines, with `is_refetched` set if the same request later received a valid response."""
    accepted = (
        decoded_timelines.where("reason IS NULL")
        .groupBy(*_REQUEST_KEY)
        .agg(F.max("fetched_at").alias("last_accepted"))
    )
    is_refetched = coalesce(col("last_accepted") > col("fetched_at"), lit(False))
    rejected = lookup_join(
        rejected_timelines(decoded_timelines), accepted, _REQUEST_KEY, "left"
    )
    return rejected.withColumn("is_refetched", is_refetched).drop("last_accepted")
