"""Data-skipping filters that prune the parts of a large table that a small batch cannot match.

Spark skips Parquet row groups on numeric, string and date columns, but not on `timestamp_ntz`, even though its plans
list those filters as pushed down. Tables queried by time therefore have a date column. Dates are filtered with an IN
list rather than a range, since a single bad timestamp could widen the range to the entire history.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit
from pyspark.sql.types import DateType, StructField


def build_extent_aggregates(df: DataFrame, *column_names: str) -> dict[str, Column]:
    """Build aggregates for the distinct values of each date column and the min and max of any other column.

    Values are cast to strings to avoid time zone conversion on the round trip through Python.
    """

    def build_aggregate(field: StructField) -> Column:
        name = field.name
        return (
            collect_set(name)
            if isinstance(field.dataType, DateType)
            else array(F.min(name), F.max(name))
        )

    return {
        name: build_aggregate(df.schema[name]).cast("array<string>")
        for name in column_names
    }


def build_extent_filter(
    df: DataFrame, extents: Mapping[str, list[str | None]]
) -> Column:
    """Build a filter from the results of evaluating `build_extent_aggregates` on `df`."""

    def build_predicate(field: StructField, values: list[str | None]) -> Column:
        if isinstance(field.dataType, DateType):
            date_literals = ", ".join(f"DATE '{day}'" for day in sorted(values))
            return expr(f"{field.name} IN ({date_literals or 'NULL'})")
        return col(field.name).between(
            *(lit(bound).cast(field.dataType) for bound in values)
        )

    return reduce(
        and_,
        (build_predicate(df.schema[name], values) for name, values in extents.items()),
    )


def compute_extent_filter(df: DataFrame, *names: str) -> Column:
    """Compute the extents of the named columns in a single pass and return the corresponding filter."""
    return build_extent_filter(
        df,
        dict(zip(names, df.agg(*build_extent_aggregates(df, *names).values()).first())),
    )
