import inspect
import json
from datetime import date

import pytest
from pyspark.sql import DataFrame

from shiftledger import cli, schemas
from shiftledger.streaming.feed import Feed
from tests.support import parse_ts, row_multiset, write_input_table

PUNCH = dict(
    shard_month="2024-03",
    device_log_id=1,
    device_id=1,
    user_id="40001",
    log_date="2024-03-02 09:00",
    c1="in",
)


@pytest.fixture
def run(warehouse):
    write_input_table(warehouse, schemas.DEVICE_LOGS, [PUNCH])
    return lambda *args: cli.main(
        [*args, "--warehouse", warehouse.root, "--inputs", warehouse.inputs]
    )


def test_run_applies_as_of_and_rule_options_and_prints_row_counts(
    run, warehouse, capsys
):
    run(
        "run",
        "terminal_to_hr",
        "--as-of",
        "2024-03-14T22:00",
        "--hr-prefixes",
        "4",
        "5",
        "--hr-id-width",
        "3",
    )
    summaries = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [summary["written"] for summary in summaries] == [
        {"punch_log": 1},
        {"hr_outbox": 1},
    ]
    assert row_multiset(
        warehouse.read(schemas.HR_OUTBOX), "empid", "rp_created_date"
    ) == {("400", parse_ts("2024-03-14 22:00")): 1}
    assert row_multiset(warehouse.read(schemas.RUN_LOG), "job") == {
        "drain_shards": 1,
        "export_to_hr": 1,
    }


def test_stream_processes_files_in_landing_directory(run, warehouse):
    feed = Feed.replay(warehouse, schemas.DEVICE_LOGS)
    run(
        "stream",
        "count_terminal_load",
        "--landing",
        feed.landing,
        "--checkpoint",
        feed.checkpoint,
        "--window",
        "7200",
    )
    assert row_multiset(warehouse.read(schemas.TERMINAL_LOAD)) == {
        (1, date(2024, 3, 2), parse_ts("2024-03-02 08:00"), 1, 1, 0): 1
    }


def test_report_prints_to_stdout_or_writes_parquet(spark, run, tmp_path, capsys):
    run("report", "monthly_muster")
    assert "-S---" in capsys.readouterr().out
    run("report", "first_in_last_out", "--output", str(tmp_path / "report"))
    assert row_multiset(spark.read.parquet(str(tmp_path / "report")), "empid") == {
        "40001": 1
    }


def test_missing_required_option_exits_with_error(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "publish_sales_days")
    assert "--day" in capsys.readouterr().err


def test_report_dataframe_parameters_match_table_names():
    parameters = (
        param
        for report in cli.REPORTS
        for param in inspect.signature(report).parameters.values()
    )
    assert {param.name for param in parameters if param.annotation is DataFrame} <= set(
        schemas.TABLES
    )
