"""Read and write tables in MySQL, SQL Server or any other database with a JDBC driver on Spark's classpath."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from shiftledger.schemas import TableSpec
from shiftledger.sources.files import conform_to_schema

# DDL to create an empty staging table from selected columns of another table: standard SQL, then dialect overrides.
_CREATE_EMPTY_TABLE_SQL = (
    "CREATE TABLE {draft} AS SELECT {columns} FROM {table} WITH NO DATA"
)
_CREATE_EMPTY_TABLE_SQL_BY_DIALECT = {
    "mysql": "CREATE TABLE {draft} AS SELECT {columns} FROM {table} WHERE 1 = 0",
    "sqlserver": "SELECT {columns} INTO {draft} FROM {table} WHERE 1 = 0",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client.

    Columns are matched by name, ignoring case and underscores, so `DeviceLogId` maps to `device_log_id`.

    Attributes:
        url: JDBC URL.
        properties: Additional options for Spark's JDBC source, such as `user` and `password`.
        connections: Maximum number of connections per read or write.
        batch_size: Rows per network round trip.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read(
        self,
        spark: SparkSession,
        table: str,
        spec: TableSpec,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read the columns in `spec`, range-partitioned on the numeric or date column `split_by` if given."""
        reader = self._reader(spark, table)
        df = reader.load()
        column_map = _resolve_column_names(spec.columns, df.columns, table)
        if split_by is not None:
            partition_column = column_map[split_by]
            quoted = self._quoted(spark, partition_column)
            lower, upper = self._aggregate(
                spark, table, f"MIN({quoted}) AS low_end, MAX({quoted}) AS high_end"
            )
            if lower is not None:
                range_options = {
                    "lowerBound": str(lower),
                    "upperBound": str(upper),
                    "numPartitions": self.connections,
                }
                df = reader.options(
                    partitionColumn=partition_column, **range_options
                ).load()
        return conform_to_schema(
            df.select(
                *(df[db_name].alias(name) for name, db_name in column_map.items())
            ),
            spec,
        )

    def table_names(self, spark: SparkSession) -> list[str]:
        """List the tables visible to the connection."""
        with self._transaction(spark) as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), None, "%", None
            )
            names = []
            while result_set.next():
                names.append(result_set.getString("TABLE_NAME"))
            return names

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert rows into an existing table. Columns missing from `rows` get the table's default values."""
        writer = (
            rows.withColumnsRenamed(self._stored_names(rows, table))
            .write.format("jdbc")
            .mode("append")
        )
        writer.options(batchsize=self.batch_size, numPartitions=self.connections)
        writer.options(**self._options(table)).save()

    def replace(self, rows: DataFrame, table: str, key: Sequence[str] = ()) -> None:
        """Upsert `rows` on `key`, or overwrite the whole table if no key is given, in one transaction.

        Executors cannot share a transaction, so they write to a staging table that drives a delete and insert.
        """
        spark = rows.sparkSession
        staging = f"draft_{uuid4().hex}"
        quoted = {
            name: self._quoted(spark, db_name)
            for name, db_name in self._stored_names(rows, table).items()
        }
        columns = ", ".join(quoted.values())
        create_sql = _CREATE_EMPTY_TABLE_SQL_BY_DIALECT.get(
            self.url.split(":")[1], _CREATE_EMPTY_TABLE_SQL
        )
        self._execute(
            spark, create_sql.format(draft=staging, columns=columns, table=table)
        )
        try:
            self.append(rows, staging)
            if self._aggregate(spark, staging, "COUNT(*) AS total")[0] != rows.count():
                raise RuntimeError(
                    f"a repeated task sent its rows twice; {table} is unchanged, so run the job again"
                )
            delete_sql = f"DELETE FROM {table}"
            if key:
                self._execute(
                    spark,
                    f"CREATE INDEX {staging}_key ON {staging} ({', '.join(map(quoted.get, key))})",
                )
                join_condition = " AND ".join(
                    f"{staging}.{quoted[name]} = {table}.{quoted[name]}" for name in key
                )
                delete_sql += (
                    f" WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})"
                )
            self._execute(
                spark,
                delete_sql,
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging}")

    def _options(self, table: str) -> dict[str, str]:
        return {"url": self.url, "dbtable": table, **self.properties}

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            preferTimestampNTZ=True, fetchsize=self.batch_size
        )
        return reader.options(**self._options(table))

    def _stored_names(self, rows: DataFrame, table: str) -> dict[str, str]:
        return _resolve_column_names(
            rows.columns, self._reader(rows.sparkSession, table).load().columns, table
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )

    def _aggregate(self, spark: SparkSession, table: str, aggregates: str) -> Row:
        """Push the aggregation down to the database, since Spark would otherwise fetch every row."""
        return (
            self._reader(spark, f"(SELECT {aggregates} FROM {table}) summary")
            .load()
            .first()
        )

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _resolve_column_names(
    columns: Iterable[str], db_columns: list[str], table: str
) -> dict[str, str]:
    """Map each requested column to its name in the database, ignoring case and underscores."""

    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    matches = {
        name: [
            db_name for db_name in db_columns if normalize(db_name) == normalize(name)
        ]
        for name in columns
    }
    unresolved = [name for name, candidates in matches.items() if len(candidates) != 1]
    if unresolved:
        raise ValueError(
            f"table {table} has no column, or several, for {', '.join(unresolved)}"
        )
    return {name: candidates[0] for name, candidates in matches.items()}
