"""Plain Parquet inputs, always read with their declared schema."""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.schemas import TableSpec


def get_input_path(folder: str, spec: TableSpec) -> str:
    """Return a table's input path, which is either a single file or an optionally partitioned directory."""
    return f"{str(folder).rstrip('/')}/{spec.name}.parquet"


def read_input(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return (
        spark.read.schema(spec.ddl)
        .parquet(get_input_path(folder, spec))
        .selectExpr(*spec.columns)
    )


def read_inputs(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    return [read_input(spark, folder, spec) for spec in specs]


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Select the table's columns by name in schema order, cast to their declared types, plus `extra_columns`."""
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
    )
    return df.selectExpr(*cast_exprs, *extra_columns)


def create_empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
