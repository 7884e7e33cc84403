import pytest

from shiftledger import Warehouse, schemas
from shiftledger.plans.cycles import run_daily_cycle
from shiftledger.queries import jobs
from shiftledger.queries import shared_sql as sql
from shiftledger.queries.sample import AS_OF
from tests.support import row_multiset, run_duckdb_sql, stop_before_storing

OUTPUT_TABLES = [
    schemas.ROSTER,
    schemas.TIMELINE_QUARANTINE,
    schemas.TASKS,
    schemas.SALES_DAYS,
    schemas.DEVICE_LOGS,
    schemas.CRM_QUARANTINE,
    schemas.CRM_DAYS,
    schemas.PUNCH_LOG,
    schemas.HR_OUTBOX,
    schemas.CURSORS,
]


def snapshot_tables(warehouse) -> dict:
    return {spec.name: row_multiset(warehouse.read(spec)) for spec in OUTPUT_TABLES}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def finished(spark, folder) -> Warehouse:
    warehouse = Warehouse.scratch_copy(spark, folder)
    run_daily_cycle(warehouse, AS_OF)
    return warehouse


def test_retry_after_repeated_failures_matches_uninterrupted_run(
    spark, folder, finished
):
    warehouse = Warehouse.scratch_copy(spark, folder)
    for failing_spec in (
        schemas.TASKS,
        schemas.DEVICE_LOGS,
        schemas.CRM_DAYS,
        schemas.CURSORS,
    ):
        with stop_before_storing(failing_spec):
            run_daily_cycle(warehouse, AS_OF)
        assert not any(
            warehouse.table(spec).version
            for spec in OUTPUT_TABLES[OUTPUT_TABLES.index(failing_spec) :]
        )
    run_daily_cycle(warehouse, AS_OF)
    assert snapshot_tables(warehouse) == snapshot_tables(finished)


def test_daily_cycle_is_idempotent(finished):
    before = snapshot_tables(finished)
    run_daily_cycle(finished, AS_OF)
    assert snapshot_tables(finished) == before


@pytest.fixture(scope="module")
def run_log(spark, folder):
    return jobs.run_counts(spark, folder)


def test_run_log_reconciles_with_rows_added(spark, folder, finished, run_log):
    logged_counts = dict(run_log.groupBy("table_name").sum("rows_written").collect())
    before = snapshot_tables(Warehouse.scratch_copy(spark, folder))
    after = snapshot_tables(finished)
    added_counts = {
        name: after[name].total() - before[name].total()
        for name in after
        if name != "cursors"
    }
    assert logged_counts == added_counts | {"roster": after["roster"].total()}


def test_run_log_records_rows_read_and_skipped_per_stage(folder, finished, run_log):
    has_invalid_times = f"({sql.HAS_VALID_TIMES}) IS NOT TRUE"
    has_no_times = "coalesce(in_time, out_time) IS NULL"
    sources_and_skip_conditions = [
        (sql.LATEST_ENTRIES, f"NOT ({sql.IS_ACTIVE})"),
        (
            f"{sql.TIMELINES} WHERE user_erp_id IN (SELECT user_erp_id FROM new_roster)",
            "reason IS NOT NULL",
        ),
        (
            f"{sql.build_employee_day_pairs_sql('new_tasks')} WHERE punch_date >= '2024-03-13'",
            has_no_times,
        ),
        (f"{sql.RESOLVED_RECORDS} WHERE punch_date = '2024-03-13'", has_invalid_times),
        (f"{sql.RESOLVED_RECORDS} WHERE punch_date >= '2024-03-14'", has_invalid_times),
        ("new_punch_log ANTI JOIN punch_log USING (log_id)", "false"),
        (
            f"new_punch_log WHERE log_id > {sql.CURSOR} AND {sql.IS_ELIGIBLE}",
            "log_id IN (SELECT id FROM hr_outbox)",
        ),
    ]
    updated_tables = {
        f"new_{name}": finished.read(schemas.TABLES[name]).toArrow()
        for name in ("roster", "tasks", "punch_log")
    }
    counts_sql = " UNION ALL ".join(
        f"SELECT {stage_no} AS stage_no, count(*) AS rows_read, count(*) FILTER ({skip_condition}) AS rows_skipped FROM {source}"
        for stage_no, (source, skip_condition) in enumerate(
            sources_and_skip_conditions, start=1
        )
    )
    expected = run_duckdb_sql(folder, counts_sql, **updated_tables)
    assert set(row_multiset(run_log, *expected.column_names)) == {
        tuple(row.values()) for row in expected.to_pylist()
    }
