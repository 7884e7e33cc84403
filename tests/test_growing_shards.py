"""Tests for shards that keep receiving terminal rows after app punches have been published to them."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from shiftledger import Rules, Warehouse
from shiftledger.plans.cycles import run_daily_cycle, terminal_to_hr
from shiftledger.plans.export import export_to_hr
from shiftledger.plans.upkeep import compact_files
from shiftledger.reports.replication import log_discrepancies
from shiftledger.schemas import DEVICE_LOGS, HR_OUTBOX, PUNCH_LOG
from tests.support import make_arrow_table, parse_ts, row_multiset, count_io_rows

AS_OF = parse_ts("2024-03-14 22:00")
ENGINEER_ID = "60001"


def make_device_log_rows(ids, month="2024-03"):
    time = "2024-03-14 09:00"
    return [
        dict(
            shard_month=month,
            device_log_id=n,
            device_id=1,
            user_id=f"5{n:04}",
            log_date=time,
        )
        for n in ids
    ]


def write_shard_file(warehouse, ids, month="2024-03"):
    input_dir = Path(warehouse.input_of(DEVICE_LOGS))
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(DEVICE_LOGS, make_device_log_rows(ids, month)),
        input_dir / f"{uuid4().hex} é.parquet",
    )


def assert_exported_once(warehouse, ids, app_punches=2):
    assert row_multiset(warehouse.read(HR_OUTBOX), "empid") == {
        ENGINEER_ID: app_punches
    } | {f"5{n:04}": 1 for n in ids}


@pytest.mark.parametrize("by_key", [False, True])
def test_incremental_run_io_does_not_grow_with_history(spark, tmp_path, by_key):
    def measure_incremental_io(history_size: int) -> int:
        base_dir = tmp_path / str(history_size)
        warehouse = Warehouse(
            spark, f"{base_dir}/out", f"{base_dir}/in", rules=Rules(log_by_key=by_key)
        )
        for month in ("2024-01", "2024-02", "2024-03"):
            write_shard_file(warehouse, range(1, history_size), month)
        terminal_to_hr(warehouse, AS_OF)
        write_shard_file(warehouse, range(history_size, history_size + 10))
        io_row_count = count_io_rows(spark, lambda: terminal_to_hr(warehouse, AS_OF))
        assert warehouse.read(HR_OUTBOX).count() == 3 * history_size + 7
        return io_row_count

    assert measure_incremental_io(10_000) == measure_incremental_io(1000) < 200
