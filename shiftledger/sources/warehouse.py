"""Resolve table specs to stored tables, input files or JDBC tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.schemas import DEVICE_LOGS, TableSpec
from shiftledger.sources.files import get_input_path
from shiftledger.sources.links import Link, LinkedTable
from shiftledger.sources.staging import create_scratch_folder
from shiftledger.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """The table catalog and business rules for one deployment.

    Attributes:
        root: Output folder, with one subfolder per stored table.
        inputs: Read-only folder of `<table>.parquet` datasets. A table is read from here until a job first
            modifies it, and from its stored copy under `root` afterwards. Terminal files that land later
            are ingested into that copy by the next job that publishes or replicates punches.
        input_paths: Input path overrides, keyed by table name.
        links: JDBC configs for inputs and the HR outbox hosted in external databases, keyed by table name.
    """

    spark: SparkSession
    root: str
    inputs: str | None = None
    input_paths: Mapping[str, str] = field(default_factory=dict)
    links: Mapping[str, Link] = field(default_factory=dict)
    rules: Rules = DEFAULT_RULES

    @classmethod
    def scratch_copy(
        cls, spark: SparkSession, inputs: str, rules: Rules = DEFAULT_RULES
    ) -> "Warehouse":
        """Create a warehouse in the shared scratch folder for trial runs against the tables in `inputs`."""
        return cls(
            spark, create_scratch_folder(spark, "warehouse").path, inputs, rules=rules
        )

    def table(self, spec: TableSpec) -> Table:
        """Open the latest version of a stored table."""
        if spec.name in self.links:
            raise ValueError(
                f"table {spec.name} is linked to a database, where it can only be read and added to"
            )
        return Table(
            self.spark,
            spec,
            f"{self.root.rstrip('/')}/{spec.name}",
            self.input_of(spec),
        )

    def input_of(self, spec: TableSpec) -> str | None:
        """Return the table's input path, if one is configured. The path may not exist."""
        return self.input_paths.get(spec.name) or (
            self.inputs and get_input_path(self.inputs, spec)
        )

    def sink(self, spec: TableSpec) -> Table | LinkedTable:
        """Open a stored or JDBC-linked table for reading and appending."""
        return (
            self.links[spec.name].open(self.spark, spec)
            if spec.name in self.links
            else self.table(spec)
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows. Tables created by jobs start empty; external tables must exist."""
        table = self.sink(spec)
        if spec.external and isinstance(table, Table) and not table.exists:
            raise FileNotFoundError(
                f"table {spec.name} is neither in {self.root} nor among the inputs"
            )
        return table.read()

    def read_shard(self, month: str) -> DataFrame:
        """Read one monthly shard of `device_logs`. Over JDBC, only that month's table is opened."""
        if DEVICE_LOGS.name in self.links:
            return self.sink(DEVICE_LOGS).read_months({month})
        shards_df = self.read(DEVICE_LOGS)
        return shards_df.where(shards_df["shard_month"] == month)

    def is_unchanged_input(self, spec: TableSpec) -> bool:
        """Return whether the table is read unmodified from the `inputs` folder."""
        if spec.name in self.links or spec.name in self.input_paths:
            return False
        table = self.table(spec)
        return table.exists and not table.version
