"""Tests for monthly CSV extracts and JDBC reads and writes, using an in-process Apache Derby database."""

import json
from dataclasses import replace
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pytest

from shiftledger import Warehouse, cli
from shiftledger.operators.punches import filter_current_shard
from shiftledger.plans.cycles import terminal_to_hr
from shiftledger.plans.export import export_to_hr
from shiftledger.schemas import (
    CRM_DAYS,
    CRM_MAPPING,
    CRM_RECORDS,
    DEVICE_LOGS,
    HR_OUTBOX,
    PUNCH_FEED,
    PUNCH_LOG,
    TASK_FEED,
    TASKS,
)
from shiftledger.sources.extracts import MONTH_TABLE
from shiftledger.sources.jdbc import Database
from shiftledger.sources.links import Link
from tests.support import parse_ts, row_multiset, make_df, get_physical_plan

AS_OF = parse_ts("2024-03-14 22:00")
CSV_HEADER = "device_log_id,device_id,user_id,log_date,c1,created_date"


def write_extract(base_dir: Path, name: str, *lines: str) -> None:
    (base_dir / name).mkdir(parents=True, exist_ok=True)
    (base_dir / name / "rows.csv").write_text("\n".join(lines) + "\n")


@pytest.fixture
def database(spark) -> Database:
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in (
        """CREATE TABLE DeviceLogs_3_2024 (
            UserId CLOB, LogDate TIMESTAMP, Firmware INT, DeviceId INT, C1 VARCHAR(9), CreatedDate TIMESTAMP,
            DeviceLogId INT GENERATED ALWAYS AS IDENTITY)""",
        """INSERT INTO DeviceLogs_3_2024 (UserId, LogDate, DeviceId) VALUES
            ('50001', '2024-03-09 02:30:00.123456', 1), ('50002', NULL, 1), ('', '2024-03-02 09:00:00', 2)""",
        """CREATE TABLE Outbox (
            ID BIGINT PRIMARY KEY, Isread CLOB, Empid CLOB, Punch_Date_Time TIMESTAMP, RP_CREATED_DATE TIMESTAMP,
            Record_LastUpdated TIMESTAMP)""",
        """CREATE TABLE Punch_Log (
            Log_Id BIGINT PRIMARY KEY, Shard_Month VARCHAR(7), Frt_Log_Id BIGINT, Device_Id BIGINT, User_Id CLOB,
            Log_Date TIMESTAMP, Log_Type CLOB, Frt_Created_Date TIMESTAMP, UNIQUE (Shard_Month, Frt_Log_Id))""",
        """CREATE TABLE Crm_Days (
            Employee_Id CLOB, InTime TIMESTAMP, OutTime TIMESTAMP, CreatedAt TIMESTAMP, UpdatedAt TIMESTAMP)""",
    ):
        connection.createStatement().execute(statement)
    connection.close()
    return Database(url, connections=2)


def test_jdbc_read_resolves_columns_by_name_and_is_partitioned(spark, database):
    df = database.read(
        spark, "DeviceLogs_3_2024", MONTH_TABLE, split_by="device_log_id"
    )
    assert dict(df.dtypes) == MONTH_TABLE.columns and df.rdd.getNumPartitions() == 2
    assert set(row_multiset(df, "device_log_id", "user_id", "log_date")) == {
        (1, "50001", parse_ts("2024-03-09 02:30:00.123456")),
        (2, "50002", None),
        (3, "", parse_ts("2024-03-02 09:00")),
    }


def test_missing_column_error_includes_column_name(spark, database):
    with pytest.raises(ValueError, match="eng_id"):
        database.read(spark, "Outbox", CRM_RECORDS)


@pytest.fixture
def linked(warehouse, database) -> Warehouse:
    return replace(
        warehouse,
        links={
            "device_logs": Link(database),
            "hr_outbox": Link(database, "Outbox", "id"),
        },
    )


def test_incremental_read_pushes_down_filters_and_prunes_shards(linked):
    incremental_df = filter_current_shard(linked.read(DEVICE_LOGS), AS_OF).where(
        "device_log_id > 2"
    )
    assert "*GreaterThan(DEVICELOGID,2)" in get_physical_plan(incremental_df)
    assert "JDBC" not in get_physical_plan(
        filter_current_shard(linked.read(DEVICE_LOGS), parse_ts("2024-04-01"))
    )


def test_cli_loads_link_and_database_configs_from_files(
    spark, warehouse, database, tmp_path
):
    (tmp_path / "links.json").write_text(
        json.dumps({"device_logs": {"database": {"url": database.url}}})
    )
    (tmp_path / "hr.json").write_text(json.dumps({"url": database.url}))
    cli.main(
        [
            "run",
            "terminal_to_hr",
            "--warehouse",
            warehouse.root,
            "--links",
            str(tmp_path / "links.json"),
        ]
    )
    target_args = [
        "--database",
        str(tmp_path / "hr.json"),
        "--spec",
        "hr_outbox",
        "--table",
        "Outbox",
        "--id-column",
        "id",
    ]
    cli.main(["run", "deliver_table", "--warehouse", warehouse.root, *target_args])
    assert row_multiset(database.read(spark, "Outbox", HR_OUTBOX), "empid") == {
        "50001": 1,
        "50002": 1,
    }


def test_failed_replace_leaves_database_unchanged(spark, database):
    database.append(make_df(spark, HR_OUTBOX, [dict(id=9)]), "Outbox")
    tables_before = database.table_names(spark)
    original_append = Database.append
    with pytest.raises(Exception, match="duplicate key"):
        database.replace(make_df(spark, HR_OUTBOX, [dict(id=1)] * 2), "Outbox")

    task_retry_patch = mock.patch.object(
        Database,
        "append",
        lambda self, df, table_name: original_append(self, df.union(df), table_name),
    )
    with task_retry_patch, pytest.raises(RuntimeError, match="sent its rows twice"):
        database.replace(make_df(spark, HR_OUTBOX, [dict(id=1)]), "Outbox")
    assert row_multiset(database.read(spark, "Outbox", HR_OUTBOX), "id") == {9: 1}
    assert database.table_names(spark) == tables_before
