"""Tests for replication into the punch log and the export to HR."""

from dataclasses import replace

import pytest
from shiftledger.operators.replication import get_month_watermark
from shiftledger.plans.cycles import terminal_to_hr
from shiftledger.plans.export import export_to_hr, issue_corrections
from shiftledger.schemas import (
    CURSORS,
    DEVICE_LOGS,
    HR_CORRECTIONS,
    HR_OUTBOX,
    PUNCH_LOG,
)
from tests.support import (
    parse_ts,
    row_multiset,
    make_df,
    write_input_table,
    stop_before_storing,
)

AS_OF = parse_ts("2024-03-14 22:00")


def make_source_row(source_id, badge="50001", shard="2024-03", time="2024-03-02 09:00"):
    return dict(
        shard_month=shard, device_log_id=source_id, user_id=badge, log_date=time
    )


def make_log_row(
    log_id, source_id, badge="50001", shard="2024-03", time="2024-03-02 09:00"
):
    return dict(
        log_id=log_id,
        shard_month=shard,
        frt_log_id=source_id,
        user_id=badge,
        log_date=time,
    )


def make_cursor_row(position, name="FRT_TO_PS"):
    return dict(config_name=name, param1_int=position)


def test_watermark_compares_string_ids_numerically_and_excludes_month_start_midnight(
    spark,
):
    log_df = make_df(
        spark,
        PUNCH_LOG,
        [
            make_log_row(1, 9),
            make_log_row(2, 10),
            make_log_row(3, 99, time="2024-03-01 00:00"),
        ],
    )
    assert (
        get_month_watermark(
            log_df.withColumn("frt_log_id", log_df.frt_log_id.cast("string")), AS_OF
        )
        == 10
    )
    assert get_month_watermark(log_df, parse_ts("2024-04-01")) == 0


def test_watermark_is_independent_of_previous_watermark(spark):
    log_df = make_df(
        spark,
        PUNCH_LOG,
        [make_log_row(1, 9), make_log_row(2, 10), make_log_row(3, 99, time=None)],
    )
    assert {
        get_month_watermark(log_df, AS_OF, earlier=previous_watermark)
        for previous_watermark in (0, 9, 10, 99)
    } == {10}


def test_export_interrupted_before_cursor_update_sends_no_duplicates(warehouse):
    badges = {10: "50000", 11: "50001T", 12: "6000299", 13: "71", 14: "40001"}
    write_input_table(
        warehouse,
        PUNCH_LOG,
        [make_log_row(log_id, log_id, badge) for log_id, badge in badges.items()],
    )
    write_input_table(
        warehouse,
        CURSORS,
        [
            make_cursor_row(10),
            make_cursor_row(99, "FRT_TO_PS_TRIAL"),
            make_cursor_row(1, None),
        ],
    )
    for table in (HR_OUTBOX, CURSORS):
        with stop_before_storing(table):
            export_to_hr(warehouse, AS_OF)
        assert warehouse.table(CURSORS).version == 0

    report = export_to_hr(warehouse, AS_OF)
    assert (report.read, report.skipped) == (3, 3)
    assert row_multiset(warehouse.read(HR_OUTBOX), "id", "empid") == {
        (11, "50001"): 1,
        (12, "60002"): 1,
        (13, "71"): 1,
    }
    expected_cursors = [
        ("FRT_TO_PS", 13, AS_OF),
        ("FRT_TO_PS_TRIAL", 99, None),
        (None, 1, None),
    ]
    assert row_multiset(warehouse.read(CURSORS)) == dict.fromkeys(expected_cursors, 1)

    assert export_to_hr(warehouse, parse_ts("2024-03-15")).read == 0
    assert warehouse.table(CURSORS).version == 1


def test_export_creates_missing_cursor(warehouse):
    write_input_table(warehouse, PUNCH_LOG, [make_log_row(5, 1)])
    export_to_hr(warehouse, AS_OF, cursor_name="PAYROLL")
    assert row_multiset(warehouse.read(CURSORS)) == {("PAYROLL", 5, AS_OF): 1}


@pytest.mark.parametrize("last_export, position", [(9000, 10), (10, 9000)])
def test_backfilled_rows_are_exported_when_latest_log_rows_are_missing(
    warehouse, last_export, position
):
    write_input_table(
        warehouse,
        DEVICE_LOGS,
        [
            make_source_row(n, shard=shard)
            for n in (1, 2, 3)
            for shard in ("2024-01", "2024-02")
        ],
    )
    write_input_table(warehouse, PUNCH_LOG, [make_log_row(10, 2, shard="2024-01")])
    write_input_table(warehouse, HR_OUTBOX, [dict(id=last_export)])
    write_input_table(warehouse, CURSORS, [make_cursor_row(position)])
    with stop_before_storing(HR_OUTBOX):
        terminal_to_hr(warehouse, AS_OF)
    replication_report, export_report = terminal_to_hr(warehouse, AS_OF)
    exported_ids = row_multiset(export_report.rows(HR_OUTBOX), "id")
    assert (
        replication_report.read == 0
        and len(exported_ids) == 4
        and min(exported_ids) > 9000
    )


def test_corrections_are_issued_once_without_modifying_outbox(warehouse):
    def run_corrections(*badges):
        write_input_table(
            warehouse,
            DEVICE_LOGS,
            [make_source_row(n, badge) for n, badge in enumerate(badges, start=1)],
        )
        return row_multiset(
            issue_corrections(warehouse, AS_OF).rows(HR_CORRECTIONS),
            "id",
            "action",
            "new_empid",
        )

    write_input_table(warehouse, PUNCH_LOG, [make_log_row(n, n) for n in (1, 2, 3, 4)])
    write_input_table(
        warehouse,
        HR_OUTBOX,
        [
            dict(id=n, empid="50001", punch_date_time="2024-03-02 09:00")
            for n in range(1, 6)
        ]
        * 2,
    )
    expected_first_run = [
        (2, "correct", "60002"),
        (3, "cancel", None),
        (4, "cancel", None),
        (5, "review", None),
    ]
    assert run_corrections("50001T", "60002T", "40001") == dict.fromkeys(
        expected_first_run, 1
    )
    assert run_corrections("50001T", "60003", "40001") == {(2, "correct", "60003"): 1}
    assert warehouse.table(HR_OUTBOX).version == 0
