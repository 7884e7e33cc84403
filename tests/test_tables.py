import json
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftledger import Warehouse
from shiftledger.plans.report import JobReport, log_run
from shiftledger.plans.upkeep import compact_files
from shiftledger.schemas import LONG, RUN_LOG, SALES_MAPPING, TEXT, TableSpec
from shiftledger.sources.staging import create_scratch_folder, stage, staging_scope
from shiftledger.sources.tables import (
    FILE_PATH_COLUMN,
    ConcurrentWriteError,
    WriterCheckpoint,
)
from tests.support import (
    parse_ts,
    row_multiset,
    make_df,
    write_input_table,
    stop_before_storing,
)

NOTES = TableSpec(
    "notes", dict(id=LONG, month=TEXT, text=TEXT), partition_by="month", id_column="id"
)
SEED_ROWS = [
    dict(id=1, month="2024-01", text="a"),
    dict(id=2, month="2024-02", text="b"),
]


def notes(spark, *rows):
    return make_df(spark, NOTES, [dict(zip(NOTES.columns, row)) for row in rows])


def upsert(table, df):
    return table.upsert(
        df.join(table.read_located().select("id", FILE_PATH_COLUMN), "id", "left"),
        ["id"],
    )


def snapshot_files(directory) -> dict:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_writes_do_not_modify_input_files(spark, warehouse):
    write_input_table(warehouse, NOTES, SEED_ROWS)
    input_snapshot = snapshot_files(warehouse.inputs)
    warehouse.table(NOTES).append(notes(spark, (3, "2024-02", "c")))
    upsert(warehouse.table(NOTES), notes(spark, (1, "2024-01", None)))
    assert row_multiset(warehouse.read(NOTES), "id", "text") == {
        (1, None): 1,
        (2, "b"): 1,
        (3, "c"): 1,
    }
    assert snapshot_files(warehouse.inputs) == input_snapshot


def test_upsert_handles_partitioned_inputs_and_special_characters_in_paths(
    spark, tmp_path
):
    base_dir = tmp_path / "50% of #1 é"
    notes(spark, (1, "2024-01", "a"), (2, "2024-02", "b")).write.parquet(
        f"{base_dir}/in", partitionBy="month"
    )
    warehouse = Warehouse(
        spark, f"{base_dir}/out", input_paths={"notes": f"{base_dir}/in"}
    )
    for text in ("c", "d"):
        upsert(
            warehouse.table(NOTES),
            notes(spark, (2, "2024-02", text), (3, "a:b/c", text)),
        )
    assert row_multiset(warehouse.read(NOTES)) == {
        (1, "2024-01", "a"): 1,
        (2, "2024-02", "d"): 1,
        (3, "a:b/c", "d"): 1,
    }


def test_upsert_rewrites_only_files_with_matching_keys(spark, warehouse):
    table = warehouse.table(NOTES)
    unmatched_files = table.append(
        notes(spark, (1, "2024-01", "a"), (3, "2024-01", "c"))
    ).rows.inputFiles()
    matched_files = table.append(notes(spark, (2, "2024-01", "b"))).rows.inputFiles()
    upsert(table, notes(spark, (2, "2024-01", "new")))
    current_files = set(table.read().inputFiles())
    assert current_files >= set(unmatched_files) and not current_files & set(
        matched_files
    )


def test_manifest_lists_individual_files_only_for_partitions_with_removed_files(
    spark, warehouse
):
    def read_manifest_paths() -> list[str]:
        return json.loads(max(Path(table.path, "versions").glob("*.json")).read_text())[
            "own_paths"
        ]

    table = warehouse.table(NOTES)
    table.append(
        spark.range(0, 12, numPartitions=4).selectExpr(
            "id", "'m' || id % 3 AS month", "'old' AS text"
        )
    )
    assert len(read_manifest_paths()) == 1 and len(table.read().inputFiles()) == 12
    upsert(table, notes(spark, (0, "m0", "new")))
    assert [
        Path(path).parent.name
        for path in read_manifest_paths()
        if path.endswith(".parquet")
    ] == ["month=m0"] * 3
    assert row_multiset(warehouse.read(NOTES)) == {
        (n, f"m{n % 3}", "old" if n else "new"): 1 for n in range(12)
    }


@pytest.mark.parametrize(
    "change",
    [
        lambda table, df: table.append(df),
        lambda table, df: table.overwrite(df),
        lambda table, df: upsert(table, df),
        lambda table, df: table.replace_where(df, col("month") == "2024-01"),
    ],
    ids=["append", "overwrite", "upsert", "replace_where"],
)
def test_interrupted_write_preserves_existing_rows(spark, warehouse, change):
    warehouse.table(NOTES).append(make_df(spark, NOTES, SEED_ROWS))
    updates_df = notes(spark, (1, "2024-01", "new"))
    with stop_before_storing(NOTES):
        change(warehouse.table(NOTES), updates_df)
    assert row_multiset(warehouse.read(NOTES), "text") == {"a": 1, "b": 1}
    change(warehouse.table(NOTES), updates_df)
    assert row_multiset(warehouse.read(NOTES), "text")["new"] == 1


def test_task_failure_preserves_existing_rows(spark, warehouse):
    write_input_table(warehouse, NOTES, SEED_ROWS)
    partitioned_df = spark.range(0, 4, numPartitions=4)
    failing_df = partitioned_df.selectExpr(
        "id", "'m' AS month", "if(id = 3, raise_error('x'), '') AS text"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.table(NOTES).overwrite(failing_df)
    assert row_multiset(warehouse.read(NOTES), "id") == {1: 1, 2: 1}


def test_empty_replace_where_deletes_matches_and_keeps_rows_with_null_predicate(
    spark, warehouse
):
    write_input_table(warehouse, NOTES, [*SEED_ROWS, dict(id=3)])
    warehouse.table(NOTES).replace_where(notes(spark), col("month") == "2024-01")
    assert row_multiset(warehouse.read(NOTES), "id") == {2: 1, 3: 1}


def test_append_is_idempotent_per_writer_checkpoint(spark, warehouse):
    df = notes(spark, (1, "2024-01", "a"))
    checkpoints = [
        WriterCheckpoint("a", 0),
        WriterCheckpoint("b", 0),
        WriterCheckpoint("a", 0),
        WriterCheckpoint("a", 1),
    ]
    assert [
        warehouse.table(NOTES).append(df, checkpoint).count
        for checkpoint in checkpoints
    ] == [1, 1, 0, 1]
    assert warehouse.read(NOTES).count() == 3


def test_empty_write_creates_no_files(spark, warehouse):
    write_input_table(warehouse, NOTES, SEED_ROWS)
    warehouse.table(NOTES).append(notes(spark))
    upsert(warehouse.table(NOTES), notes(spark))
    assert snapshot_files(warehouse.root) == {}


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.table(NOTES)
    second_writer = warehouse.table(NOTES)
    first_writer.append(notes(spark, (1, "2024-01", "first")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(notes(spark, (1, "2024-01", "second")))
    assert row_multiset(warehouse.read(NOTES), "text") == {"first": 1}
    assert len(list(Path(second_writer.path, "data").iterdir())) == 1


def test_log_run_retries_on_write_conflict(warehouse):
    stale_table = warehouse.table(RUN_LOG)
    first_reports, second_reports = (
        [JobReport(job, 0, {"notes": stale_table.nothing()})]
        for job in ("first", "second")
    )
    log_run(warehouse, first_reports, parse_ts("2024-03-14"))
    with mock.patch.object(
        Warehouse, "table", side_effect=[stale_table, warehouse.table(RUN_LOG)]
    ):
        log_run(warehouse, second_reports, parse_ts("2024-03-14"))
    assert row_multiset(warehouse.read(RUN_LOG), "job") == {"first": 1, "second": 1}


def test_file_compaction_preserves_rows_and_writer_checkpoint(spark, warehouse):
    for batch_id in range(4):
        warehouse.table(NOTES).append(
            notes(spark, (batch_id, f"2024-0{batch_id % 2 + 1}", "a")),
            WriterCheckpoint("a", batch_id),
        )
    rows_before = row_multiset(warehouse.read(NOTES))
    assert compact_files(warehouse, NOTES, small_file_mb=0).read == 0
    assert compact_files(warehouse, NOTES).read == 4
    table = warehouse.table(NOTES)
    assert (
        row_multiset(table.read()),
        len(table.read().inputFiles()),
        table.position("a"),
    ) == (rows_before, 2, 3)


def test_last_id_persists_after_row_is_deleted(spark, warehouse):
    write_input_table(warehouse, NOTES, SEED_ROWS)
    warehouse.table(NOTES).overwrite(notes(spark, (1, "2024-01", "a")))
    assert warehouse.table(NOTES).last_id() == 2


def test_missing_external_table_raises_and_new_managed_table_is_empty(warehouse):
    with pytest.raises(FileNotFoundError, match="sales_mapping"):
        warehouse.read(SALES_MAPPING)
    assert warehouse.read(replace(SALES_MAPPING, external=False)).collect() == []


def test_staging_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_folder(spark, "x").path.startswith(checkpoint_dir)
    assert stage(spark.range(5), total=F.sum("id")).measures == {"total": 10}
    paths_before = set(Path(checkpoint_dir).iterdir())
    with staging_scope():
        staged = stage(spark.range(5))
        assert staged.count == staged.rows.count() == 5
        assert all(checkpoint_dir in file for file in staged.rows.inputFiles())
    assert set(Path(checkpoint_dir).iterdir()) == paths_before
