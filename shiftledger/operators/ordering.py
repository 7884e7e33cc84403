"""Row numbering and lag/lead operations that avoid sorting a whole table, or all rows of one key, in one task."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shiftledger.functions.clock import time_bucket
from shiftledger.operators.sizing import get_shuffle_partitions
from shiftledger.sources.staging import stage

# A hot key's rows are sorted in time blocks of this length, and only a summary of each block is sorted per key.
TIME_BLOCK = timedelta(minutes=15)
_ID_BUCKETS_PER_PARTITION = 16


def with_surrogate_ids(
    df: DataFrame, output_col: str, id_offset: int, key_cols: list[str]
) -> DataFrame:
    """Assign each row a unique id greater than `id_offset`. `key_cols` must uniquely identify a row.

    Rows are hashed into buckets that are numbered independently and then interleaved. The ids have small
    gaps, but they need only one pass and are deterministic across task retries.
    """
    num_buckets = _ID_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    rank = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key_cols)).cast("long")
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*key_cols), lit(num_buckets)))
        .withColumn(
            output_col, (rank - 1) * num_buckets + col("_lane") + (id_offset + 1)
        )
        .drop("_lane")
    )


def with_row_numbers(
    df: DataFrame, output_col: str, order_cols: list[str]
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by `order_cols`.

    Each range partition is numbered independently and then offset by the row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # Range boundaries are sampled, so materialize the rows to give both uses below the same partitioning.
    staged_df = stage(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).rows
    partition_sizes = staged_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last")
    partition_offsets = partition_sizes.select("_range", offset.alias("_offset"))
    return staged_df.join(broadcast(partition_offsets), "_range").select(
        *df.columns, (col("_serial") + col("_offset")).alias(output_col)
    )


def with_lag_lead(
    df: DataFrame,
    key_cols: list[str],
    time_col: str,
    ties: list[str | Column],
    carry: list[str],
) -> DataFrame:
    """Add `previous` and `next` structs with the `carry` columns of the adjacent rows of the same key, or null.

    Rows are ordered by `time_col`, with `ties` as tiebreakers. Lag and lead are first computed within short time
    blocks. Only the first and last row of each block then go through a window that spans the whole key.
    """
    value = struct(*carry)
    block_window = Window.partitionBy(*key_cols, "_block").orderBy(time_col, *ties)
    has_both_neighbours = col("previous").isNotNull() & col("next").isNotNull()
    return (
        df.withColumn("_block", time_bucket(col(time_col), TIME_BLOCK))
        .withColumns(
            {
                "previous": lag(value).over(block_window),
                "next": lead(value).over(block_window),
            }
        )
        .withColumn("_block", when(has_both_neighbours, col("_block")))
        .withColumns(
            {
                "previous": coalesce("previous", lag(value).over(block_window)),
                "next": coalesce("next", lead(value).over(block_window)),
            }
        )
        .drop("_block")
    )
