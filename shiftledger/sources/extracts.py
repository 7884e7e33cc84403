"""Naming of the terminals' monthly shard tables, and readers for their CSV extracts."""

import re
from collections.abc import Iterable
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shiftledger.schemas import DEVICE_LOGS
from shiftledger.sources import filesystem

# Monthly tables have no `shard_month` column; the month is encoded in the table name.
MONTH_TABLE = replace(
    DEVICE_LOGS,
    columns={
        name: dtype
        for name, dtype in DEVICE_LOGS.columns.items()
        if name != "shard_month"
    },
)
# RFC 4180 with a header. An empty field is null, and `""` is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Match case-insensitively, since some databases report table names in all upper or lower case.
_TABLE_NAME_PATTERN = re.compile(
    r"DeviceLogs_(?P<month>1[0-2]|[1-9])_(?P<year>[0-9]{4})", re.IGNORECASE
)


def format_table_name(shard_month: str) -> str:
    """Return the table name for a shard month, e.g. `DeviceLogs_3_2024` for `2024-03`."""
    year, month = shard_month.split("-")
    return f"DeviceLogs_{int(month)}_{year}"


def parse_shard_months(table_names: Iterable[str]) -> list[str]:
    """Parse table names into sorted shard months, ignoring names that do not match the pattern."""
    matches = map(_TABLE_NAME_PATTERN.fullmatch, table_names)
    return sorted(
        f"{match['year']}-{int(match['month']):02d}" for match in matches if match
    )


def find_months(spark: SparkSession, folder: str) -> list[str]:
    """List the months that have an extract in `folder`."""
    return parse_shard_months(filesystem.glob_names(spark, f"{folder}/DeviceLogs_*"))


def read_extract(
    spark: SparkSession, folder: str, shard_month: str, multi_line: bool = True
) -> DataFrame:
    """Read one month's extract as `device_logs` rows, failing on a header mismatch or malformed value."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false"}
    # Spark parses `nullValue` as null even when quoted, so use a sentinel that no file contains.
    reader = spark.read.options(
        **CSV_OPTIONS, **strict_options, multiLine=multi_line, nullValue=uuid4().hex
    )
    df = reader.schema(MONTH_TABLE.ddl).csv(
        f"{folder}/{format_table_name(shard_month)}"
    )
    return df.withColumn("shard_month", lit(shard_month))
