"""Test predicate pushdown, column pruning and other physical plan properties needed at scale."""

import re

import pytest

from shiftledger import Warehouse
from shiftledger.operators.punches import filter_current_shard
from shiftledger.operators.roster import find_latest_valid_fetch
from shiftledger.queries import audits, steps, workforce
from shiftledger.queries.sample import AS_OF
from shiftledger.schemas import DEVICE_LOGS, ROSTER_PAYLOADS, TERMINAL_LOAD
from shiftledger.sources.extents import compute_extent_filter
from tests.support import make_df, get_physical_plan, count_scanned_rows


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "query, pushed",
    [
        (steps.scan_month_shard, "EqualTo(shard_month,2024-03)"),
        (steps.ordered_delta, "StringStartsWith(user_id,7)"),
        (steps.ordered_delta, "GreaterThan(log_id,"),
        (steps.filter_since_day, "GreaterThanOrEqual(punch_date,2024-03-06)"),
        (steps.filter_previous_day, "LessThanOrEqual(punch_date,2024-03-13)"),
        (audits.keyset_page, "GreaterThan(device_log_id,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, folder, query, pushed):
    assert any(
        pushed in line
        for line in re.findall(
            "PushedFilters: .*", get_physical_plan(query(spark, folder))
        )
    )


def test_unused_columns_are_pruned(spark, folder):
    schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(workforce.monthly_muster(spark, folder))
    )
    assert schemas == ["struct<user_id:string,log_date:timestamp_ntz>"]


def test_shard_filter_uses_partition_pruning(spark, folder):
    table = Warehouse.scratch_copy(spark, folder).table(DEVICE_LOGS)
    table.overwrite(table.read())
    assert re.search(
        r"PartitionFilters: .*shard_month#\d+ = 2024-03",
        get_physical_plan(filter_current_shard(table.read(), AS_OF)),
    )


def test_outlier_dates_in_batch_do_not_cause_full_history_scan(spark, tmp_path):
    daily_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "DATE '2024-03-01' + int(id / 100) AS window_day"
    )
    daily_df.write.parquet(str(tmp_path / "history"))
    batch_df = make_df(
        spark,
        TERMINAL_LOAD,
        [dict(window_day=day) for day in ("0001-01-01", "2024-03-08", "2036-01-01")],
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    assert (
        count_scanned_rows(
            history_df.where(compute_extent_filter(batch_df, "window_day"))
        )
        == 100
    )
    assert (
        history_df.where(compute_extent_filter(batch_df.limit(0), "window_day")).count()
        == 0
    )


def test_roster_refresh_skips_pages_of_old_fetches(spark, warehouse):
    pages_df = spark.range(0, 80, numPartitions=8).selectExpr(
        "id AS payload_id",
        "DATE '2024-03-01' + int(id / 10) AS fetched_at",
        "'[]' AS body",
    )
    fetch = find_latest_valid_fetch(
        warehouse.table(ROSTER_PAYLOADS).append(pages_df).rows
    )
    assert fetch.pages.count() == 10 and count_scanned_rows(fetch.pages) == 20


@pytest.mark.parametrize(
    "query",
    [steps.flatten_timeline, steps.filter_active_roster, audits.normalize_iso_times],
)
def test_json_body_is_parsed_once(spark, folder, query):
    assert get_physical_plan(query(spark, folder)).count("from_json(") == 1


@pytest.mark.parametrize(
    "query",
    [steps.union_mapped_unmapped, steps.map_sales_ids, workforce.unified_timesheet],
)
def test_mapping_joins_do_not_force_broadcast(spark, folder, without_broadcast, query):
    assert "Broadcast" not in get_physical_plan(query(spark, folder))
