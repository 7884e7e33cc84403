"""Tests for the field-sales jobs. All app API payloads, including the malformed ones, are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from shiftledger import Rules, schemas
from shiftledger.operators.sales import (
    aggregate_day_pairs,
    aggregate_employee_day_pairs,
)
from shiftledger.plans import sales
from shiftledger.schemas import (
    DEVICE_LOGS,
    ROSTER,
    ROSTER_PAYLOADS,
    SALES_DAYS,
    SALES_MAPPING,
    TASKS,
)
from tests.support import (
    parse_ts,
    row_multiset,
    make_df,
    write_input_table,
    count_io_rows,
    stop_before_storing,
)

AS_OF = parse_ts("2024-01-31 21:00")
START = "Day Start"
END = "Day End (Normal)"
VISIT = "Outlet Visit"


def parse_optional_ts(text):
    return text and parse_ts(text if " " in text else f"2024-01-31 {text}")


def make_task_row(activity_type, start, end, login="S1"):
    timestamps = dict(
        in_time=parse_optional_ts(start),
        out_time=parse_optional_ts(end),
        created_at=AS_OF,
        updated_at=AS_OF,
    )
    return dict(
        user_erp_id=login,
        punch_date="2024-01-31",
        day_start_type=0,
        activity_type=activity_type,
        **timestamps,
    )


def make_payload_row(payload_id, body, login="S1", day="2024-01-31"):
    return dict(
        payload_id=payload_id,
        user_erp_id=login,
        punch_date=day,
        fetched_at=AS_OF,
        body=body,
    )


def timeline(*in_times):
    return json.dumps(
        {
            "ErpId": "someone else",
            "UserTimelineDay": [{"InTime": time} for time in in_times],
        }
    )


def write_roster_fetches(warehouse, *fetches):
    pages = [
        (day, body) for day, bodies in enumerate(fetches, start=1) for body in bodies
    ]
    rows = [
        dict(payload_id=n, fetched_at=f"2024-01-{day:02d}", body=body)
        for n, (day, body) in enumerate(pages)
    ]
    write_input_table(warehouse, ROSTER_PAYLOADS, rows)
    write_input_table(warehouse, ROSTER, [dict(user_erp_id="old")])


def test_first_in_and_last_out_edge_cases(spark):
    normal_day = [
        (START, "09:00", "09:05"),
        (VISIT, "11:00", "11:30"),
        (END, "17:55", "18:00"),
    ]
    cases = {
        "normal": (normal_day, "09:00", "18:00"),
        "refetched": (normal_day * 7, "09:00", "18:00"),
        "start only": ([(START, "09:00", "09:05")], "09:00", "09:00"),
        "end only": ([(END, "17:55", "18:00")], "18:00", "18:00"),
        "start without in": ([(START, None, "09:05")], "09:05", None),
        "end without out": ([(END, "17:55", None)], None, "17:55"),
        "began the day before": (
            [(VISIT, "2024-01-30 23:00", "01:00")],
            "01:00",
            "01:00",
        ),
        "ends the day after": (
            [(VISIT, "22:00", "2024-02-01 01:00")],
            "22:00",
            "2024-02-01 01:00",
        ),
        "inverted": (
            [(START, "2024-01-30 23:00", "09:05")],
            "09:05",
            "2024-01-30 23:00",
        ),
        "at midnight": ([(VISIT, "00:00", None)], None, None),
    }
    tasks_df = make_df(
        spark,
        TASKS,
        [
            make_task_row(*task, login=name)
            for name, (day_tasks, *_) in cases.items()
            for task in day_tasks
        ],
    )
    expected = {
        (name, parse_optional_ts(first_in), parse_optional_ts(last_out)): 1
        for name, (_, first_in, last_out) in cases.items()
    }
    assert (
        row_multiset(
            aggregate_day_pairs(tasks_df), "user_erp_id", "in_time", "out_time"
        )
        == expected
    )


def test_ignore_case_applies_to_join_keys_and_activity_types(spark):
    tasks_df = make_df(spark, TASKS, [make_task_row("day start", "09:00", "09:05")])
    mapping_df = make_df(
        spark, SALES_MAPPING, [dict(sales_id="s1", new_e_code="50001")]
    )
    case_sensitive_df, case_insensitive_df = (
        aggregate_employee_day_pairs(tasks_df, mapping_df, Rules(ignore_case=flag))
        for flag in (False, True)
    )
    assert row_multiset(case_sensitive_df, "employee_id", "out_time") == {
        ("S1", parse_optional_ts("09:05")): 1
    }
    assert row_multiset(case_insensitive_df, "employee_id", "out_time") == {
        ("50001", parse_optional_ts("09:00")): 1
    }


def test_roster_falls_back_to_latest_valid_fetch(warehouse):
    statuses = [("S1", "Active"), ("S1", "Active"), ("S2", "active"), ("", "Active")]
    valid_body = json.dumps(
        [{"UserErpId": login, "UserStatus": status} for login, status in statuses]
    )
    write_roster_fetches(
        warehouse,
        ["[]"],
        [valid_body, "[]"],
        [valid_body, None],
        [valid_body[:-1]],
        ['{"Message": "busy"}'],
    )
    with stop_before_storing(ROSTER):
        sales.refresh_roster(warehouse, AS_OF)
    assert row_multiset(warehouse.read(ROSTER), "user_erp_id") == {"old": 1}

    report = sales.refresh_roster(warehouse, AS_OF)
    assert row_multiset(
        warehouse.read(ROSTER), "user_erp_id", "hq", "user_rank", "is_new_entry"
    ) == {("S1", "", 0, False): 2}
    assert (report.read, [fetch.day for fetch in report.notes["fetches_refused"]]) == (
        4,
        [5, 4, 3],
    )


@pytest.mark.parametrize(
    "body, logins", [("", {"old": 1}), ('[]],"error":["x"', {"old": 1}), ("[]", {})]
)
def test_malformed_payload_preserves_roster_and_empty_list_clears_it(
    warehouse, body, logins
):
    write_roster_fetches(warehouse, [body])
    sales.refresh_roster(warehouse, AS_OF)
    assert row_multiset(warehouse.read(ROSTER), "user_erp_id") == logins


def test_payloads_are_ingested_once_across_failures_and_date_ranges(warehouse):
    valid_body = timeline("2024-01-31T09:00:00")
    invalid_body = timeline("2024-01-31T09:00:00", "2024-01-31T10:00:00Z")
    payloads = [
        make_payload_row(1, valid_body),
        make_payload_row(2, valid_body),
        make_payload_row(3, invalid_body),
        make_payload_row(4, valid_body, "S9"),
        make_payload_row(5, valid_body, day="2024-01-30"),
    ]
    write_input_table(warehouse, schemas.TIMELINE_PAYLOADS, payloads)
    write_input_table(warehouse, ROSTER, [dict(user_erp_id="S1")] * 2)
    for table in (schemas.TIMELINE_LOADS, schemas.TIMELINE_QUARANTINE, TASKS):
        with stop_before_storing(table):
            sales.ingest_timelines(warehouse, first_day=date(2024, 1, 31))

    assert [
        sales.ingest_timelines(warehouse).written["tasks"].count for _ in range(2)
    ] == [3, 0]
    assert row_multiset(warehouse.read(TASKS), "punch_date") == {
        date(2024, 1, 31): 2,
        date(2024, 1, 30): 1,
    }
    assert row_multiset(
        warehouse.read(schemas.TIMELINE_QUARANTINE), "reason", "body"
    ) == {("bad_time", invalid_body): 1}


@pytest.fixture
def field_day(warehouse):
    write_input_table(
        warehouse,
        TASKS,
        [
            make_task_row(VISIT, "00:00", None, "S0"),
            make_task_row(VISIT, "09:00", "09:20"),
        ],
    )
    write_input_table(
        warehouse,
        SALES_MAPPING,
        [dict(sales_id="S1", new_e_code=code) for code in ("50002", "50001", None)],
    )
    write_input_table(
        warehouse,
        DEVICE_LOGS,
        [dict(shard_month="2024-01", device_log_id=700, user_id="40001")],
    )
    return warehouse


def read_app_punches(warehouse, *columns):
    return row_multiset(
        warehouse.read(DEVICE_LOGS).where("user_id != '40001'"), *columns
    )


def test_publish_retry_does_not_duplicate_days_or_punches(field_day):
    write_input_table(
        field_day,
        schemas.PUNCH_LOG,
        [dict(log_id=1, shard_month="2024-01", frt_log_id=5000)],
    )
    with stop_before_storing(DEVICE_LOGS):
        sales.publish_sales_days(field_day, AS_OF, "today")
    assert sales.publish_sales_days(field_day, AS_OF, "today").skipped == 1
    expected_days = {
        ("S0", AS_OF, AS_OF): 1,
        ("50001", parse_optional_ts("09:00"), parse_optional_ts("09:20")): 1,
    }
    assert (
        row_multiset(field_day.read(SALES_DAYS), "employee_id", "in_time", "out_time")
        == expected_days
    )
    assert read_app_punches(
        field_day, "user_id", "device_id", "c1", "created_date"
    ) == {("50001", None, None, AS_OF): 2}
    assert min(read_app_punches(field_day, "device_log_id")) > 5000


def test_later_publish_appends_new_last_out_and_keeps_existing_rows(spark, field_day):
    sales.publish_sales_days(field_day, parse_optional_ts("09:30"), "today")
    field_day.table(TASKS).append(
        make_df(spark, TASKS, [make_task_row(END, "17:55", "18:00")])
    )
    sales.publish_sales_days(field_day, AS_OF, "today")
    assert read_app_punches(field_day, "log_date") == {
        parse_optional_ts(time): 1 for time in ("09:00", "09:20", "18:00")
    }
    assert field_day.read(SALES_DAYS).count() == 4


@pytest.mark.parametrize(
    "across, shards", [(False, {"2024-01": 2, "2024-02": 2}), (True, {"2024-01": 2})]
)
def test_republish_at_month_boundary_respects_dedupe_across_shards(
    field_day, across, shards
):
    warehouse = replace(field_day, rules=Rules(dedupe_across_shards=across))
    sales.publish_sales_days(warehouse, AS_OF, "today")
    sales.publish_sales_days(warehouse, parse_ts("2024-02-01 06:03"), "yesterday")
    assert read_app_punches(warehouse, "shard_month") == shards


def test_publish_accepts_only_today_or_yesterday(field_day):
    with pytest.raises(ValueError, match="'today' or 'yesterday'"):
        sales.publish_sales_days(field_day, AS_OF, "Today")


def test_merge_recovers_from_failure_and_is_idempotent(spark, field_day):
    sales.merge_field_days(field_day)
    field_day.table(TASKS).append(
        make_df(spark, TASKS, [make_task_row(END, "17:55", "18:00")])
    )
    with stop_before_storing(schemas.FIELD_DAYS):
        sales.merge_field_days(field_day)
    assert field_day.read(schemas.FIELD_DAYS).count() == 2
    for _ in range(2):
        sales.merge_field_days(field_day)
        assert row_multiset(field_day.read(schemas.FIELD_DAYS)) == row_multiset(
            aggregate_day_pairs(field_day.read(TASKS))
        )


def test_repeated_compaction_accumulates_duplicate_counts(spark, warehouse):
    visit = make_task_row(VISIT, "09:00", None)
    write_input_table(warehouse, TASKS, [visit] * 3)
    with stop_before_storing(TASKS):
        sales.compact_tasks(warehouse)
    assert sales.compact_tasks(warehouse).read == 3
    warehouse.table(TASKS).append(make_df(spark, TASKS, [visit] * 2))
    assert row_multiset(sales.compact_tasks(warehouse).rows(TASKS), "copies") == {5: 1}
    assert row_multiset(warehouse.read(TASKS)) == row_multiset(
        make_df(spark, TASKS, [visit])
    )


def test_merge_reads_only_rows_loaded_in_requested_range(spark, warehouse):
    historical_payload = make_payload_row(
        1, timeline(*["2023-05-01T09:00:00"] * 5000), day="2023-05-01"
    ) | dict(fetched_at="2023-05-02")
    write_input_table(warehouse, ROSTER, [dict(user_erp_id="S1")])
    for payloads in (
        [historical_payload],
        [historical_payload, make_payload_row(2, timeline("2024-01-31T09:00:00"))],
    ):
        write_input_table(warehouse, schemas.TIMELINE_PAYLOADS, payloads)
        sales.ingest_timelines(warehouse)
    assert sales.merge_field_days(warehouse, loaded_before=AS_OF).read == 5000
    assert (
        count_io_rows(
            spark, lambda: sales.merge_field_days(warehouse, loaded_from=AS_OF)
        )
        < 20
    )
    assert warehouse.read(schemas.FIELD_DAYS).count() == 2
