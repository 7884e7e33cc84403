"""Test reports on small inputs with hand-computed expected results. The app's API responses are synthetic."""

import json
from datetime import date, timedelta

import pytest

from shiftledger import cli, schemas
from shiftledger.plans.sales import compact_tasks
from shiftledger.reports import fetches, field, health, payroll
from tests.support import parse_ts, row_multiset, make_df, write_input_table

SECONDS_PER_HOUR = 3600


def test_overtime_and_night_hours_are_attributed_to_shift_start_date(spark):
    punches = [
        ("2024-02-29 20:00", "in"),
        ("2024-03-01 07:00", "out"),
        ("2024-03-10 01:30", "in"),
        ("2024-03-10 08:30", "out"),
        ("2024-03-10 19:30", "in"),
        ("2024-03-10 22:30", "out"),
        ("2024-03-11 09:00", "in"),
    ]
    rows = [
        dict(user_id="50001T", log_date=time, c1=direction)
        for time, direction in punches * 2
    ]
    assert set(
        row_multiset(payroll.monthly_hours(make_df(spark, schemas.DEVICE_LOGS, rows)))
    ) == {
        (
            "50001",
            date(2024, 2, 1),
            1,
            11 * SECONDS_PER_HOUR,
            2 * SECONDS_PER_HOUR,
            8 * SECONDS_PER_HOUR,
            0,
        ),
        (
            "50001",
            date(2024, 3, 1),
            1,
            10 * SECONDS_PER_HOUR,
            1 * SECONDS_PER_HOUR,
            5 * SECONDS_PER_HOUR,
            1,
        ),
    }


def test_implausible_days_reports_first_failed_check_per_shift(spark):
    shifts = {
        "sound": ("02 09:00", "03 01:00"),
        "single_time": ("02 09:00", "02 09:00"),
        "inverted": ("03 09:00", "02 09:00"),
        "too_long": ("01 09:00", "02 01:01"),
        "other_day": ("01 23:59", "02 08:00"),
    }
    records = [
        dict(
            eng_id=name,
            punch_date="2024-03-02",
            in_time=f"2024-03-{start}:00",
            out_time=f"2024-03-{end}:00",
        )
        for name, (start, end) in shifts.items()
    ]
    result_df = payroll.implausible_days(
        make_df(
            spark, schemas.TASKS, [dict(user_erp_id="no_time", punch_date="2024-03-02")]
        ),
        make_df(spark, schemas.SALES_MAPPING, []),
        make_df(spark, schemas.CRM_RECORDS, records * 2),
        make_df(spark, schemas.CRM_MAPPING, []),
    )
    assert row_multiset(result_df, "login", "problem") == {
        (name, name): 1 for name in {*shifts, "no_time"} - {"sound"}
    }


def test_double_tap_is_not_counted_as_unpaired_punch(spark):
    taps = [
        ("09:00:00", "in"),
        ("09:00:03", "in"),
        ("17:00:00", "out"),
        ("17:00:59", "out"),
    ]
    base_row = dict(shard_month="2024-03", device_id=1, user_id="50001")
    rows = [
        dict(base_row, device_log_id=n, log_date=f"2024-03-04 {time}", c1=direction)
        for n, (time, direction) in enumerate(taps)
    ]
    hours_df = payroll.monthly_hours(make_df(spark, schemas.DEVICE_LOGS, rows))
    assert row_multiset(hours_df, "worked_seconds", "unpaired_punches") == {
        (8 * SECONDS_PER_HOUR, 0): 1
    }


def make_visit_rows(transaction_id, time, *load_days, login="S1", kind=0):
    base_row = dict(
        user_erp_id=login,
        punch_date="2024-03-02",
        day_start_type=kind,
        activity_type="Visit",
    )
    audit_timestamps = (
        dict.fromkeys(("created_at", "updated_at"), f"2024-03-0{load_day}")
        for load_day in load_days
    )
    return [
        dict(
            base_row,
            transaction_id=transaction_id,
            in_time=f"2024-03-02 {time}",
            **timestamps,
        )
        for timestamps in audit_timestamps
    ]


def test_compaction_preserves_withdrawn_activities_but_invalidates_refetch_yield(
    spark, warehouse
):
    active_rows = make_visit_rows(1, "10:00", 3, 4, 5) + make_visit_rows(
        2, "16:00", 3, 5
    )
    write_input_table(
        warehouse,
        schemas.TASKS,
        active_rows
        + make_visit_rows(3, "08:00", 3, 4)
        + make_visit_rows(4, "12:00", 3)
        + make_visit_rows(0, "19:00", 3),
    )
    empty_payloads_df = make_df(spark, schemas.TIMELINE_PAYLOADS, [])
    before_df = field.withdrawn_activities(
        warehouse.read(schemas.TASKS), empty_payloads_df
    )
    assert row_multiset(before_df, "transaction_id", "widens_in", "widens_out") == {
        (3, True, False): 1,
        (4, False, False): 1,
    }
    assert field.refetch_yield(warehouse.read(schemas.STORED_TASKS)).count() == 3

    compact_tasks(warehouse)
    assert row_multiset(
        field.withdrawn_activities(warehouse.read(schemas.TASKS), empty_payloads_df)
    ) == row_multiset(before_df)
    with pytest.raises(ValueError, match="up to 2024-03-02 are compacted"):
        cli.main(["report", "refetch_yield", "--warehouse", warehouse.root])
    assert (
        field.refetch_yield(
            warehouse.read(schemas.STORED_TASKS), first_day=date(2024, 3, 3)
        ).count()
        == 0
    )


def test_empty_latest_response_withdraws_activities_but_start_type_edit_does_not(spark):
    bodies = {
        "emptied": {"UserTimelineDay": []},
        "error reply": {"Message": "busy"},
        "bad reply": {"UserTimelineDay": [{"InTime": "soon"}]},
        "not loaded yet": {"UserTimelineDay": [{"TransactionId": 1}]},
    }
    request = dict(punch_date="2024-03-02", fetched_at="2024-03-05")
    payloads = [
        dict(request, user_erp_id=login, body=json.dumps(body))
        for login, body in bodies.items()
    ]
    tasks = [
        row
        for login in [*bodies, "edited"]
        for row in make_visit_rows(1, "10:00", 3, login=login)
    ]
    tasks += make_visit_rows(1, "10:00", 4, login="edited", kind=1)
    tables = make_df(spark, schemas.TASKS, tasks), make_df(
        spark, schemas.TIMELINE_PAYLOADS, payloads
    )
    assert row_multiset(
        field.withdrawn_activities(*tables), "user_erp_id", "last_load"
    ) == {("emptied", parse_ts("2024-03-05")): 1}


def test_detects_fetch_missed_on_earlier_day(spark):
    as_of = parse_ts("2024-03-14 22:00")
    first_fetch_at = parse_ts("2024-03-07 20:15")
    missed_at = parse_ts("2024-03-09 20:15")
    days = [parse_ts(f"2024-03-{day:02}") for day in range(1, 15)]
    schedule = [
        (day.date(), day + offset) for day in days for offset in fetches.FETCH_TIMES
    ]
    payloads = [
        dict(user_erp_id="S1", punch_date=day, fetched_at=time + timedelta(seconds=30))
        for day, time in schedule
        if time >= first_fetch_at and time != missed_at
    ]
    tables = make_df(spark, schemas.ROSTER, [dict(user_erp_id="S1")]), make_df(
        spark, schemas.TIMELINE_PAYLOADS, payloads
    )
    assert row_multiset(fetches.missed_fetches(*tables, as_of)) == {
        ("S1", date(2024, 3, 9), missed_at, True): 1
    }
    single_day_df = fetches.missed_fetches(
        *tables, as_of, first_day=date(2024, 3, 7), last_day=date(2024, 3, 7)
    )
    assert row_multiset(single_day_df, "due_at") == {parse_ts("2024-03-07 08:00"): 1}


def test_timeline_is_misdirected_only_when_header_conflicts_with_request(spark):
    headers = [
        {"ErpId": "S1", "Date": "2024-03-02T00:00:00"},
        {"ErpId": "s1", "Date": "2024-03-01"},
        {"ErpId": ""},
        [],
    ]
    payloads = [
        dict(
            payload_id=payload_id,
            user_erp_id="S1",
            punch_date="2024-03-02",
            body=json.dumps(header),
        )
        for payload_id, header in enumerate(headers)
    ]
    result_df = fetches.misdirected_timelines(
        make_df(spark, schemas.TIMELINE_PAYLOADS, payloads)
    )
    assert row_multiset(result_df, "payload_id", "problem") == {
        (1, "other_user"): 1,
        (1, "other_day"): 1,
    }


def test_freshness_treats_empty_tables_as_stale_and_ignores_future_timestamps(spark):
    rows_by_table = {
        "device_logs": [
            dict(created_date=time) for time in ("2024-03-01", "2036-01-01", None)
        ],
        "tasks": [dict(updated_at="2024-03-13 10:00")],
    }
    table_names = [
        *rows_by_table,
        "punch_log",
        "hr_outbox",
        "roster_payloads",
        "roster",
        "timeline_payloads",
        "crm_records",
    ]
    tables = {
        name: make_df(spark, schemas.TABLES[name], rows_by_table.get(name, []))
        for name in table_names
    }
    result_df = health.table_freshness(**tables, as_of=parse_ts("2024-03-14 22:00"))
    assert row_multiset(
        result_df.where("NOT is_stale"), "table_name", "age_seconds"
    ) == {("tasks", 36 * SECONDS_PER_HOUR): 1}
    assert row_multiset(
        result_df.where("future_rows > 0"), "total_rows", "last_arrival"
    ) == {(3, parse_ts("2024-03-01")): 1}


def test_integrity_counts_duplicate_keys_nulls_and_malformed_shard_months(spark):
    rows_by_table = {
        "device_logs": [
            dict(shard_month=month, device_log_id=1)
            for month in ("2024-02", "2024-03", "2024-3", None)
        ],
        "punch_log": [
            dict(log_id=log_id, shard_month="2024-03", frt_log_id=1)
            for log_id in (1, 2, 3)
        ],
    }
    table_names = [
        *rows_by_table,
        "hr_outbox",
        "roster_payloads",
        "timeline_payloads",
        "tasks",
    ]
    result_df = health.table_integrity(
        **{
            name: make_df(spark, schemas.TABLES[name], rows_by_table.get(name, []))
            for name in table_names
        }
    )
    assert set(row_multiset(result_df.where("violations > 0"))) == {
        ("device_logs", "shard_month is filled", 1),
        ("device_logs", "shard_month is a month", 1),
        ("punch_log", "shard_month, frt_log_id is unique", 2),
    }
