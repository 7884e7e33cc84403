"""Versioned Parquet tables with atomic commits.

Spark's built-in append and overwrite modes modify a folder file by file, so an interrupted job can
duplicate or lose rows. Here every write goes to a new folder and then commits a small JSON manifest that
lists the table's folders:

    <table>/data/write=w<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Readers see either the old manifest or the new one. Committed files are never modified or deleted, so a
DataFrame created before a write still reads its original snapshot. A folder's files are listed individually
only after some have been replaced, so the manifest grows with the number of writes rather than the row count.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, expr, lit

from shiftledger.schemas import TableSpec
from shiftledger.sources import filesystem
from shiftledger.sources.extents import build_extent_aggregates
from shiftledger.sources.files import conform_to_schema, create_empty_table
from shiftledger.sources.staging import WriteResult, write_folder

FILE_PATH_COLUMN = "stored_in"

_DATA_PATH_PREFIX = "data/write=w"
_MAX_BROADCAST_KEYS = 200_000


class WriterCheckpoint(NamedTuple):
    """A writer's position, committed atomically with the data to make the write idempotent."""

    writer: str
    position: int = 0


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this one opened it. The write was not committed; rerun the job."""


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. `own_paths` are relative to the table root; seed paths are absolute."""

    own_paths: list[str] = field(default_factory=list)
    seed_files: list[str] = field(default_factory=list)
    seed_folder: str | None = None
    progress: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None

    @property
    def has_files(self) -> bool:
        return bool(self.own_paths or self.seed_files)


class Table:
    """A snapshot of a table at the time it was opened, plus any changes committed through this instance.

    A table with no commits starts as a shallow clone of the Parquet data at `seed`, if it exists. The clone
    is copy-on-write: it references the seed files until their rows change, and never modifies them.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, seed: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self.path = path.rstrip("/")
        latest = filesystem.glob_names(spark, f"{self.path}/versions/*.json", last=1)
        self.version = int(latest[0].removesuffix(".json")) if latest else 0
        self._seed = (
            seed
            if not self.version and seed and filesystem.exists(spark, seed)
            else None
        )

    @property
    def exists(self) -> bool:
        return bool(self.version or self._seed)

    def read(self) -> DataFrame:
        return self._scan()

    def read_located(self) -> DataFrame:
        """Read the table with each row's source file path in the `stored_in` column."""
        return self._scan(**{FILE_PATH_COLUMN: "file_path"})

    def nothing(self) -> WriteResult:
        """Return an empty result for a no-op write."""
        return WriteResult(create_empty_table(self.spark, self.spec))

    def position(self, writer: str) -> int | None:
        """Return the writer's last committed position, or None if it has no checkpoint."""
        return self._listing.progress.get(writer)

    def positions(self, prefix: str) -> dict[str, int]:
        """Return the positions of writers whose names start with `prefix`, keyed by name without the prefix."""
        entries = self._listing.progress.items()
        return {
            writer.removeprefix(prefix): position
            for writer, position in entries
            if writer.startswith(prefix)
        }

    def last_id(self) -> int:
        """Return the high-water mark of the id column, or 0. Only a fresh clone requires a scan."""
        if self._listing.last_id is None:
            max_id = self.read().agg(F.max(self.spec.id_column)).first()[0]
            self._listing = replace(self._listing, last_id=max_id or 0)
        return self._listing.last_id

    def record(self, *checkpoints: WriterCheckpoint) -> None:
        """Commit writer checkpoints without changing any data."""
        self._publish(
            replace(self._listing, progress=self._listing.progress | dict(checkpoints)),
            [],
        )

    def append(
        self, rows: DataFrame, checkpoint: WriterCheckpoint | None = None
    ) -> WriteResult:
        if self._is_done(checkpoint):
            return self.nothing()
        result = self._write(rows)
        if result.count:
            self._publish(self._listing, [result], checkpoint)
        return result

    def overwrite(self, rows: DataFrame) -> WriteResult:
        result = self._write(rows)
        self._publish(replace(self._listing, own_paths=[], seed_files=[]), [result])
        return result

    def replace_where(self, rows: DataFrame, condition: Column) -> WriteResult:
        """Replace the existing rows that match `condition` with `rows`."""
        result = self._write(rows)
        touched, untouched = self._split(
            _collect_file_paths(self.read_located().where(condition))
        )
        rewritten = self._rewrite(
            touched, lambda df: df.where(~condition.eqNullSafe(True))
        )
        self._publish(untouched, [rewritten, result])
        return result

    def upsert(
        self,
        rows: DataFrame,
        key_columns: list[str],
        checkpoint: WriterCheckpoint | None = None,
    ) -> WriteResult:
        """Upsert rows with unique keys, rewriting only the files that contain a replaced row.

        Each row must include the `stored_in` value that `read_located` returns for its key, or null for a new key.
        `checkpoint` is committed with the rows but never causes the write to be skipped, as upserts are idempotent.
        """
        result = self._write(
            rows,
            FILE_PATH_COLUMN,
            files=collect_set(FILE_PATH_COLUMN),
            replaced=count(FILE_PATH_COLUMN),
        )
        if result.count:
            updated_keys_df = result.rows.where(
                col(FILE_PATH_COLUMN).isNotNull()
            ).select(*key_columns)
            if result.measures["replaced"] <= _MAX_BROADCAST_KEYS:
                updated_keys_df = broadcast(updated_keys_df)
            touched, untouched = self._split(result.measures["files"])
            rewritten = self._rewrite(
                touched, lambda df: df.join(updated_keys_df, key_columns, "left_anti")
            )
            self._publish(untouched, [rewritten, result], checkpoint)
        return replace(result, rows=result.rows.drop(FILE_PATH_COLUMN))

    def fold(
        self,
        rows: DataFrame,
        key_columns: list[str],
        aggregate: Callable[[DataFrame], DataFrame],
        checkpoint: WriterCheckpoint | None = None,
        find_affected: Callable[[DataFrame, WriteResult], DataFrame] | None = None,
    ) -> WriteResult:
        """Merge rows into an aggregate table, rewriting only the files that contain affected rows.

        `aggregate` must reduce both new and existing rows to one row per non-null key. By default, an existing
        row is affected if a new row has the same key; pass `find_affected` to override this matching.
        Returns all rows written, including those from rewritten files.
        """
        if self._is_done(checkpoint):
            return self.nothing()
        aggregated_df = aggregate(rows)
        result = self._write(
            aggregated_df, **build_extent_aggregates(aggregated_df, *key_columns)
        )
        if result.count:
            existing_df = self.read_located()
            affected_df = (
                find_affected(existing_df, result)
                if find_affected
                else _semi_join_on_key(existing_df, result, key_columns)
            )
            touched, untouched = self._split(_collect_file_paths(affected_df))
            if touched.has_files:
                batch = result
                result = self._rewrite(
                    touched, lambda df: aggregate(df.unionByName(batch.rows))
                )
                batch.folder.discard()
            self._publish(untouched, [result], checkpoint)
        return result

    def gather_files(self, smaller_than: int) -> WriteResult:
        """Compact files under `smaller_than` bytes into fewer, larger files."""
        small_files = _collect_file_paths(
            self._scan(**{FILE_PATH_COLUMN: "file_path"}, size="file_size").where(
                col("size") < smaller_than
            )
        )
        if len(small_files) < 2:
            return self.nothing()
        touched, untouched = self._split(small_files)
        partition_columns = [self.spec.partition_by] if self.spec.partition_by else []
        compacted = self._rewrite(
            touched, lambda rows: rows.hint("rebalance", *partition_columns)
        )
        self._publish(untouched, [compacted])
        return compacted

    @cached_property
    def _seed_rows(self) -> DataFrame:
        return self.spark.read.schema(self.spec.ddl).parquet(self._seed)

    @cached_property
    def _listing(self) -> _Manifest:
        if self.version:
            return _Manifest(
                **json.loads(
                    filesystem.read_text(self.spark, self._version_file(self.version))
                )
            )
        if self._seed is None:
            return _Manifest()
        is_folder = filesystem.is_folder(self.spark, self._seed)
        return _Manifest(
            seed_files=sorted(map(filesystem.plain_path, self._seed_rows.inputFiles())),
            seed_folder=(
                filesystem.qualify_path(self.spark, self._seed) if is_folder else None
            ),
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _is_done(self, checkpoint: WriterCheckpoint | None) -> bool:
        return (
            checkpoint is not None
            and self._listing.progress.get(checkpoint.writer, -1) >= checkpoint.position
        )

    def _scan(
        self, files: _Manifest | None = None, **metadata_columns: str
    ) -> DataFrame:
        """Read the given files (all by default), adding the requested fields from Spark's `_metadata` column."""
        scans = (
            [self._seed_rows]
            if files is None and self._seed and not self.version
            else self._open(files)
        )
        if not scans:
            return self.nothing().rows.withColumns(
                dict.fromkeys(metadata_columns, lit(None).cast("string"))
            )
        columns = [
            *self.spec.columns,
            *(
                f"_metadata.{field_name} AS {alias}"
                for alias, field_name in metadata_columns.items()
            ),
        ]
        return reduce(
            DataFrame.unionByName, (scan.selectExpr(*columns) for scan in scans)
        )

    def _open(self, files: _Manifest | None) -> list[DataFrame]:
        files = files or self._listing
        own_paths = [f"{self.path}/{name}" for name in files.own_paths]
        return [
            self.spark.read.schema(self.spec.ddl)
            .options(**({"basePath": base_path} if base_path else {}))
            .parquet(*paths)
            for base_path, paths in (
                (files.seed_folder, files.seed_files),
                (f"{self.path}/data", own_paths),
            )
            if paths
        ]

    def _split(self, uris: list[str]) -> tuple[_Manifest, _Manifest]:
        """Split the manifest in two: the files at `uris`, and all remaining files."""
        selected_paths = {
            name
            for path in map(filesystem.plain_path, uris)
            for name in (path, _to_relative_path(path))
        }
        ancestor_folders = {
            str(folder)
            for name in selected_paths
            for folder in PurePosixPath(name).parents
        }

        def expand_path(path: str) -> Iterator[str]:
            if path in ancestor_folders:
                for name in filesystem.glob_names(
                    self.spark, f"{self.path}/{path}/[^_.]*"
                ):
                    yield from expand_path(f"{path}/{name}")
            else:
                yield path

        own_paths = [
            expanded
            for path in self._listing.own_paths
            for expanded in expand_path(path)
        ]

        def filter_manifest(is_selected: bool) -> _Manifest:
            return replace(
                self._listing,
                own_paths=[
                    name
                    for name in own_paths
                    if (name in selected_paths) == is_selected
                ],
                seed_files=[
                    name
                    for name in self._listing.seed_files
                    if (name in selected_paths) == is_selected
                ],
            )

        return filter_manifest(True), filter_manifest(False)

    def _write(
        self, rows: DataFrame, *extra_columns: str, **metrics: Column
    ) -> WriteResult:
        rows = conform_to_schema(rows, self.spec, *extra_columns)
        if self.spec.cluster_by:
            clustered_df = rows.withColumn("_cluster", expr(self.spec.cluster_by))
            rows = (
                clustered_df.hint("rebalance", "_cluster")
                .sortWithinPartitions("_cluster")
                .drop("_cluster")
            )
        if self.spec.id_column:
            metrics["last_id"] = F.max(self.spec.id_column)
        folder = filesystem.UniqueFolder(self.spark, self.path, _DATA_PATH_PREFIX)
        result = write_folder(rows, folder, self.spec.partition_by, **metrics)
        if result.count:
            return result
        folder.discard()
        return self.nothing()

    def _rewrite(
        self, files: _Manifest, transform: Callable[[DataFrame], DataFrame]
    ) -> WriteResult:
        return (
            self._write(transform(self._scan(files)))
            if files.has_files
            else self.nothing()
        )

    def _publish(
        self,
        base_manifest: _Manifest,
        writes: list[WriteResult],
        checkpoint: WriterCheckpoint | None = None,
    ) -> None:
        new_folders = [result.folder for result in writes if result.count]
        manifest = replace(
            base_manifest,
            own_paths=base_manifest.own_paths
            + [_to_relative_path(folder.path) for folder in new_folders],
        )
        if checkpoint:
            manifest = replace(
                manifest,
                progress={
                    **base_manifest.progress,
                    checkpoint.writer: checkpoint.position,
                },
            )
        if self.spec.id_column:
            max_ids = (result.measures.get("last_id") or 0 for result in writes)
            manifest = replace(manifest, last_id=max([self.last_id(), *max_ids]))
        try:
            filesystem.publish_text(
                self.spark,
                self._version_file(self.version + 1),
                json.dumps(asdict(manifest)),
            )
        except FileExistsError as error:
            for folder in new_folders:
                folder.discard()
            raise ConcurrentWriteError(
                f"{self.spec.name} changed after version {self.version}"
            ) from error
        self.version, self._listing = self.version + 1, manifest


def _semi_join_on_key(
    existing_df: DataFrame, batch: WriteResult, key_columns: list[str]
) -> DataFrame:
    return existing_df.where(batch.span(*key_columns)).join(
        batch.rows, key_columns, "left_semi"
    )


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [row[0] for row in df.select(FILE_PATH_COLUMN).distinct().collect()]


def _to_relative_path(path: str) -> str:
    return _DATA_PATH_PREFIX + path.rpartition(_DATA_PATH_PREFIX)[2]
