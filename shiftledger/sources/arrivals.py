"""Incremental file ingestion: track which files of a table each reader has processed."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shiftledger.schemas import SEEN_FILES
from shiftledger.sources.filesystem import plain_path
from shiftledger.sources.staging import stage
from shiftledger.sources.tables import FILE_PATH_COLUMN
from shiftledger.sources.warehouse import Warehouse


@contextmanager
def unseen_rows(
    warehouse: Warehouse, reader: str, located: DataFrame, ignore: Iterable[str] = ()
) -> Iterator[DataFrame | None]:
    """Yield the rows whose source file (`stored_in`) is new or modified for `reader`, or None if no file is.

    Files are marked as seen only after the `with` block succeeds, so the block must be idempotent. Files in `ignore`
    are marked as seen without being read.
    """
    paths = sorted(map(plain_path, located.inputFiles()))
    if not paths:
        yield None
        return
    seen_files = warehouse.table(SEEN_FILES)
    current_files = (
        warehouse.spark.read.format("binaryFile")
        .load(paths)
        .selectExpr(
            "_metadata.file_path AS path",
            "length AS size",
            "unix_millis(modificationTime) AS modified",
        )
        .select(lit(reader).alias("reader"), "*")
    )
    new_files = stage(current_files.subtract(seen_files.read()))
    ignored = set(map(plain_path, ignore))
    new_paths = (
        [f.path for f in new_files.rows.collect() if plain_path(f.path) not in ignored]
        if new_files.count
        else []
    )
    yield (
        located.where(col(FILE_PATH_COLUMN).isin(new_paths)).drop(FILE_PATH_COLUMN)
        if new_paths
        else None
    )
    if new_files.count:
        seen_files.append(new_files.rows)
