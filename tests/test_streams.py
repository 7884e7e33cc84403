"""Tests that streams resume from their checkpoints and handle replayed micro-batches idempotently."""

import os
import time
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiftledger import Warehouse, schemas
from shiftledger.queries import streams_sql
from shiftledger.queries.jobs_sql import REJECTED_CRM_RECORDS, REJECTED_TIMELINES
from shiftledger.queries.sample import AS_OF
from shiftledger.schemas import CURSORS, DEVICE_LOGS, HR_OUTBOX, PUNCH_LOG
from shiftledger.streaming import apps, boards, exports
from shiftledger.streaming.feed import Feed
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    parse_ts,
    row_multiset,
    make_df,
    write_input_table,
    count_io_rows,
    run_duckdb_sql,
    stop_before_storing,
)


class CrashingFeed(Feed):
    """Feed that fails after writing the second micro-batch, before Spark commits it to the checkpoint."""

    def start(self, stream_df, write_batch):
        def write_then_fail(batch_df, checkpoint):
            write_batch(batch_df, checkpoint)
            if checkpoint.position == 1:
                raise Stopped

        return super().start(stream_df, write_then_fail)


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


def write_feed_file(feed, spec, *rows, days_old=0):
    landing_dir = Path(feed.landing, f"{spec.name}.parquet")
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), landing_dir / "_partial")
    os.utime(landing_dir / "_partial", (time.time() - days_old * 86400,) * 2)
    (landing_dir / "_partial").rename(landing_dir / f"{uuid4().hex}.parquet")


def make_punch_row(source_id, punch_time, direction="in", badge="50001"):
    timestamps = dict(log_date=punch_time, created_date="2024-03-14")
    return dict(
        shard_month="2024-03",
        device_log_id=source_id,
        device_id=1,
        user_id=badge,
        c1=direction,
        **timestamps,
    )


def with_fixed_clock(stream):
    return partial(stream, clock=lambda: AS_OF)


IN_ROSTER_FILTER = "user_erp_id IN (SELECT user_erp_id FROM roster)"
STREAM_CASES = {
    "sync_devices": (
        exports.sync_devices,
        [DEVICE_LOGS],
        [(PUNCH_LOG, streams_sql.SYNCED_LOG)],
    ),
    "export_logged_punches": (
        with_fixed_clock(exports.export_logged_punches),
        [PUNCH_LOG],
        [(HR_OUTBOX, streams_sql.FINAL_OUTBOX)],
    ),
    "relay_terminals_to_hr": (
        exports.relay_terminals_to_hr,
        [DEVICE_LOGS],
        [
            (
                HR_OUTBOX,
                f"SELECT empid, punch_date_time FROM ({streams_sql.RELAYED_EXPORTS})"
                " UNION ALL SELECT empid, punch_date_time FROM hr_outbox",
            )
        ],
    ),
    "watch_exports": (
        exports.watch_exports,
        [PUNCH_LOG, HR_OUTBOX],
        [(schemas.EXPORT_WATCH, streams_sql.OVERDUE_EXPORTS)],
    ),
    "collect_activity_versions": (
        apps.collect_activity_versions,
        [schemas.TIMELINE_PAYLOADS],
        [
            (schemas.ACTIVITY_VERSIONS, streams_sql.ACTIVITY_VERSIONS),
            (
                schemas.TIMELINE_QUARANTINE,
                f"SELECT payload_id, reason FROM ({REJECTED_TIMELINES}) WHERE {IN_ROSTER_FILTER}",
            ),
        ],
    ),
    "track_sales_days": (
        apps.track_sales_days,
        [schemas.TASKS],
        [(schemas.LIVE_SALES_DAYS, streams_sql.LIVE_SALES_DAYS)],
    ),
    "collect_crm_punches": (
        apps.collect_crm_punches,
        [schemas.CRM_RECORDS],
        [
            (schemas.CRM_PUNCHES, streams_sql.UNSEEN_CRM_PUNCHES),
            (
                schemas.CRM_QUARANTINE,
                f"SELECT * FROM ({REJECTED_CRM_RECORDS}) WHERE punch_date IS NOT NULL",
            ),
        ],
    ),
    "count_terminal_load": (
        boards.count_terminal_load,
        [DEVICE_LOGS],
        [(schemas.TERMINAL_LOAD, streams_sql.TERMINAL_LOAD)],
    ),
    "track_presence": (
        boards.track_presence,
        [DEVICE_LOGS],
        [(schemas.PRESENCE, streams_sql.PRESENCE_BOARD)],
    ),
    "track_work_sessions": (
        boards.track_work_sessions,
        [DEVICE_LOGS],
        [(schemas.WORK_SESSIONS, streams_sql.WORK_SESSIONS)],
    ),
}


@pytest.mark.parametrize(
    "stream, inputs, outputs", STREAM_CASES.values(), ids=STREAM_CASES
)
def test_stream_output_is_exactly_once_after_crash_and_restart(
    spark, hostile_tables, stream, inputs, outputs
):
    warehouse = Warehouse.scratch_copy(spark, str(hostile_tables))
    feed = Feed.replay(warehouse, *inputs)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        stream(warehouse, CrashingFeed(**vars(feed))).awaitTermination()
    resumed_query = stream(warehouse, feed)
    resumed_query.awaitTermination()

    assert [progress["batchId"] for progress in resumed_query.recentProgress] == [1, 2]
    for spec, sql in outputs:
        actual_df = warehouse.read(spec)
        expected = run_duckdb_sql(hostile_tables, sql)
        if spec is schemas.PRESENCE:
            actual_df = boards.presence_board(actual_df)
        if spec is schemas.EXPORT_WATCH:
            actual_df = actual_df.where("status = 'overdue'")
        assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)


def test_multi_file_input_is_replayed_in_place_until_modified(spark, warehouse):
    rows = [
        make_punch_row(n, "2024-03-02 09:00") | {"shard_month": f"2024-0{n}"}
        for n in (1, 2, 3)
    ]
    make_df(spark, DEVICE_LOGS, rows).write.parquet(
        f"{warehouse.inputs}/device_logs.parquet", partitionBy="shard_month"
    )
    feed = Feed.replay(warehouse, DEVICE_LOGS)
    exports.sync_devices(warehouse, feed).awaitTermination()
    assert feed.landing == warehouse.inputs
    assert row_multiset(warehouse.read(PUNCH_LOG), "shard_month") == {
        "2024-01": 1,
        "2024-02": 1,
        "2024-03": 1,
    }

    warehouse.table(DEVICE_LOGS).append(
        make_df(spark, DEVICE_LOGS, [make_punch_row(4, None)])
    )
    assert Feed.replay(warehouse, DEVICE_LOGS).landing != warehouse.inputs


def test_relay_completes_partially_written_batch_on_restart(warehouse, feed):
    write_feed_file(
        feed,
        DEVICE_LOGS,
        make_punch_row(1, "2024-03-02 09:00"),
        make_punch_row(1, "2024-03-02 09:00"),
        make_punch_row(2, None, badge="40001"),
    )
    for table in (HR_OUTBOX, CURSORS):
        with stop_before_storing(table):
            exports.relay_terminals_to_hr(warehouse, feed).awaitTermination()
    exports.relay_terminals_to_hr(warehouse, feed).awaitTermination()
    assert row_multiset(warehouse.read(PUNCH_LOG), "frt_log_id") == {1: 1, 2: 1}
    assert row_multiset(warehouse.read(HR_OUTBOX), "id") == row_multiset(
        warehouse.read(CURSORS), "param1_int"
    )
    assert row_multiset(warehouse.read(HR_OUTBOX), "empid") == {"50001": 1}


def test_out_of_order_id_is_exported_after_restart_without_rewinding_cursor(
    warehouse, feed
):
    write_input_table(
        warehouse, CURSORS, [dict(config_name="FRT_TO_PS", param1_int=10)]
    )
    for log_ids in ([30], [10, 20, 20, 30]):
        write_feed_file(
            feed,
            PUNCH_LOG,
            *(dict(log_id=log_id, user_id="50001") for log_id in log_ids),
        )
        exports.export_logged_punches(warehouse, feed).awaitTermination()
    assert row_multiset(warehouse.read(HR_OUTBOX), "id") == {20: 1, 30: 1}
    assert row_multiset(warehouse.read(CURSORS), "param1_int") == {30: 1}


def test_new_file_with_old_modification_time_is_processed(warehouse, feed):
    for source_id, days_old in ((1, 0), (2, 400)):
        write_feed_file(
            feed,
            DEVICE_LOGS,
            make_punch_row(source_id, "2024-03-02 09:00"),
            days_old=days_old,
        )
        boards.count_terminal_load(warehouse, feed).awaitTermination()
    assert row_multiset(warehouse.read(schemas.TERMINAL_LOAD), "punches") == {2: 1}


def test_stream_with_new_checkpoint_adds_to_existing_counts(warehouse, feed):
    write_feed_file(feed, DEVICE_LOGS, make_punch_row(1, "2024-03-02 09:00"))
    for suffix in ("first", "second"):
        boards.count_terminal_load(
            warehouse, replace(feed, checkpoint=feed.checkpoint + suffix)
        ).awaitTermination()
    assert row_multiset(warehouse.read(schemas.TERMINAL_LOAD), "punches") == {2: 1}


def test_live_sales_day_uses_updated_employee_mapping(warehouse, feed):
    base_task = dict(
        user_erp_id="S1",
        punch_date="2024-03-02",
        day_start_type=0,
        activity_type="Visit",
    )
    for code, hour in (("50001", "09"), ("60002", "17")):
        write_input_table(
            warehouse, schemas.SALES_MAPPING, [dict(sales_id="S1", new_e_code=code)]
        )
        write_feed_file(
            feed, schemas.TASKS, dict(base_task, in_time=f"2024-03-02 {hour}:00")
        )
        apps.track_sales_days(warehouse, feed).awaitTermination()
    sales_days = row_multiset(
        warehouse.read(schemas.LIVE_SALES_DAYS), "employee_id", "in_time", "out_time"
    )
    assert sales_days == {
        ("60002", parse_ts("2024-03-02 09:00"), parse_ts("2024-03-02 17:00")): 1
    }


def test_late_punch_merges_two_sessions(warehouse, feed):
    write_feed_file(
        feed,
        DEVICE_LOGS,
        make_punch_row(1, "2024-03-09 15:30"),
        make_punch_row(2, "2024-03-10 13:30"),
    )
    boards.track_work_sessions(warehouse, feed).awaitTermination()
    assert warehouse.read(schemas.WORK_SESSIONS).count() == 2
    write_feed_file(feed, DEVICE_LOGS, make_punch_row(3, "2024-03-10 02:30"))
    boards.track_work_sessions(warehouse, feed).awaitTermination()
    merged_session = (
        "50001",
        date(2024, 3, 9),
        parse_ts("2024-03-09 15:30"),
        parse_ts("2024-03-10 13:30"),
        3,
    )
    assert row_multiset(warehouse.read(schemas.WORK_SESSIONS)) == {merged_session: 1}


@pytest.mark.parametrize(
    "hours, late_hour",
    [((23, 33, 43, 47), 58), ((0, 10), -11), (range(0, 300, 10), 155)],
)
def test_late_punch_merges_into_session_started_on_another_day(
    warehouse, feed, hours, late_hour
):
    for batch_hours in (hours, [late_hour]):
        write_feed_file(
            feed,
            DEVICE_LOGS,
            *(
                make_punch_row(hour, parse_ts("2024-03-02") + timedelta(hours=hour))
                for hour in batch_hours
            ),
        )
        boards.track_work_sessions(warehouse, feed).awaitTermination()
    assert row_multiset(warehouse.read(schemas.WORK_SESSIONS), "punches") == {
        len(hours) + 1: 1
    }


def test_running_presence_stream_processes_new_files_and_ignores_older_punches(
    warehouse, feed
):
    write_feed_file(feed, DEVICE_LOGS, make_punch_row(1, "2024-03-02 18:00", "out"))
    query = boards.track_presence(
        warehouse, replace(feed, interval=timedelta(milliseconds=200))
    )
    try:
        query.processAllAvailable()
        write_feed_file(
            feed,
            DEVICE_LOGS,
            make_punch_row(2, "2024-03-02 09:00"),
            make_punch_row(3, "2036-03-02"),
            make_punch_row(4, "2024-03-02", badge="7"),
        )
        deadline = time.monotonic() + 60
        while (
            warehouse.table(schemas.PRESENCE).version < 4
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    board_df = boards.presence_board(warehouse.read(schemas.PRESENCE))
    assert row_multiset(board_df, "empid", "direction") == {
        ("50001", "out"): 1,
        ("7", "in"): 1,
    }


def test_small_batch_does_not_scan_or_rewrite_large_presence_table(
    spark, warehouse, feed
):
    write_feed_file(
        feed,
        DEVICE_LOGS,
        *(make_punch_row(n, "2024-03-02 09:00", badge=f"E{n}") for n in range(20_000)),
    )
    boards.track_presence(warehouse, feed).awaitTermination()
    write_feed_file(
        feed, DEVICE_LOGS, make_punch_row(20_000, "2024-03-02 18:00", "out", "E7")
    )
    assert (
        count_io_rows(
            spark, lambda: boards.track_presence(warehouse, feed).awaitTermination()
        )
        < 10
    )
    assert row_multiset(
        boards.presence_board(warehouse.read(schemas.PRESENCE)), "direction"
    ) == {"in": 19_999, "out": 1}


def test_superseded_presence_rows_are_removed(warehouse, feed):
    for hour in range(10, 15):
        write_feed_file(
            feed, DEVICE_LOGS, make_punch_row(hour, f"2024-03-02 {hour}:00")
        )
    boards.track_presence(
        warehouse, replace(feed, files_per_batch=1)
    ).awaitTermination()
    assert row_multiset(warehouse.read(schemas.PRESENCE), "device_log_id") == {14: 1}


def test_crm_batch_reads_only_its_dates_and_deduplicates_against_new_shard_rows(
    spark, warehouse, feed
):
    def ingest_shift(day):
        shift = dict(
            eng_id="50001",
            punch_date=day,
            in_time=f"{day} 14:30:00",
            out_time=f"{day} 20:30:00",
        )
        write_feed_file(feed, schemas.CRM_RECORDS, shift)
        apps.collect_crm_punches(warehouse, feed).awaitTermination()

    write_input_table(warehouse, schemas.CRM_MAPPING)
    write_input_table(
        warehouse,
        DEVICE_LOGS,
        [
            make_punch_row(n, parse_ts("2023-01-01") + timedelta(minutes=n))
            for n in range(20_000)
        ],
    )
    ingest_shift("2024-03-02")
    warehouse.table(DEVICE_LOGS).append(
        make_df(spark, DEVICE_LOGS, [make_punch_row(20_000, "2024-03-03 09:00")])
    )
    assert count_io_rows(spark, lambda: ingest_shift("2024-03-03")) < 100
    expected_times = ["2024-03-02 09:00", "2024-03-02 15:00", "2024-03-03 15:00"]
    assert row_multiset(
        warehouse.read(schemas.CRM_PUNCHES), "log_date"
    ) == dict.fromkeys(map(parse_ts, expected_times), 1)
