"""Tables in external databases that jobs read and append to directly over JDBC."""

from collections.abc import Container
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shiftledger.schemas import DEVICE_LOGS, TableSpec
from shiftledger.sources.extracts import (
    MONTH_TABLE,
    parse_shard_months,
    format_table_name,
)
from shiftledger.sources.files import conform_to_schema, create_empty_table
from shiftledger.sources.jdbc import Database
from shiftledger.sources.staging import WriteResult, stage


@dataclass(frozen=True)
class Link:
    """Location and read settings of an external JDBC table.

    Attributes:
        table: Table name in the database, if it differs from the spec's. Monthly shards are discovered by name.
        split_by: Numeric or date column used to range-partition parallel reads.
    """

    database: Database
    table: str | None = None
    split_by: str | None = None

    def open(self, spark: SparkSession, spec: TableSpec) -> "LinkedTable":
        return (JdbcShards if spec.name == DEVICE_LOGS.name else LinkedTable)(
            spark, spec, self
        )


class LinkedTable:
    """A JDBC-backed table. Filters are pushed down to the database, so a poll fetches only its delta.

    Appends are not atomic. Jobs compensate by skipping rows that already exist.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, config: Link):
        self.spark = spark
        self.spec = spec
        self._link = config
        self._database = config.database
        self._name = config.table or spec.name

    def read(self) -> DataFrame:
        return self._rows

    def append(self, df: DataFrame) -> WriteResult:
        # Materialize the rows first, since they are usually derived from this same table.
        staged = stage(conform_to_schema(df, self.spec))
        if staged.count:
            self._insert(staged.rows)
        return staged

    @cached_property
    def _rows(self) -> DataFrame:
        return self._database.read(
            self.spark, self._name, self.spec, self._link.split_by
        )

    def _insert(self, df: DataFrame) -> None:
        self._database.append(df, self._name)


class JdbcShards(LinkedTable):
    """The union of the terminals' monthly shards. The database assigns ids to both app and terminal punches."""

    @cached_property
    def _rows(self) -> DataFrame:
        return self.read_months()

    def read_months(self, months: Container[str] | None = None) -> DataFrame:
        """Read the shards for the given `months`, or all shards by default."""
        available_months = parse_shard_months(self._database.table_names(self.spark))
        shards = (
            self._read_month(month)
            for month in available_months
            if months is None or month in months
        )
        return reduce(
            DataFrame.unionByName, shards, create_empty_table(self.spark, self.spec)
        )

    def _read_month(self, month: str) -> DataFrame:
        df = self._database.read(
            self.spark, format_table_name(month), MONTH_TABLE, split_by="device_log_id"
        )
        return df.withColumn("shard_month", lit(month))

    def _insert(self, df: DataFrame) -> None:
        for (month,) in df.select("shard_month").distinct().collect():
            punches = df.where(col("shard_month") == month).select(
                "user_id", "log_date", "created_date"
            )
            self._database.append(punches, format_table_name(month))
