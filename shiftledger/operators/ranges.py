"""Operations on time spans and id runs. Each processes small blocks first and then combines the partial results."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from shiftledger.functions.clock import time_bucket
from shiftledger.operators.ordering import TIME_BLOCK
from shiftledger.sources.staging import stage

# Runs are merged within progressively wider id blocks and then per key, so no sort exceeds a few million rows.
_ID_BLOCK_BITS = (21, 42)


def merge_spans(
    spans: DataFrame,
    key: list[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    sums: tuple[str, ...] = (),
) -> DataFrame:
    """Merge each key's time spans that overlap or are at most `gap` apart, summing the `sums` columns.

    Spans that start in the same short block are merged first, which reduces the rows to sort for a hot key.
    """
    aggregates = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sums),
    ]

    def merge_within(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start_col, end_col)
        max_previous_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "_opens", coalesce(col(start_col) - max_previous_end > gap, lit(True))
            )
            .withColumn("_span", count_if("_opens").over(window))
            .groupBy(*partition_cols, "_span")
            .agg(*aggregates)
            .drop("_span")
        )

    bucketed_df = spans.withColumn(
        "_block", time_bucket(col(start_col), max(gap, TIME_BLOCK))
    )
    if gap >= TIME_BLOCK:
        # Spans that start in the same `gap`-wide block always merge, so a map-side aggregate is enough.
        pre_merged_df = bucketed_df.groupBy(*key, "_block").agg(*aggregates)
    else:
        pre_merged_df = merge_within(bucketed_df, [*key, "_block"])
    return merge_within(pre_merged_df, key)


def count_points_in_spans(
    spans: DataFrame,
    start_col: str,
    end_col: str,
    points: DataFrame,
    time_col: str,
    key: str,
) -> DataFrame:
    """Count the `points` of the same key strictly inside each distinct span, and find the `first_point`.

    Spans with no points are dropped. To avoid a range join, span boundaries and points are sorted together,
    and the count is the difference between the running totals at the two boundaries.
    """
    # At equal timestamps an end sorts before the points and a start after them, making both bounds exclusive.
    span_boundaries = spans.where(col(start_col) < col(end_col)).selectExpr(
        key,
        "struct(*) AS span",
        f"stack(2, {start_col}, 1, {end_col}, -1) AS (at, side)",
    )
    point_counts = stage(
        points.groupBy(key, col(time_col).alias("at")).agg(count("*").alias("points"))
    ).rows
    events = span_boundaries.unionByName(
        point_counts.withColumns({"side": lit(0), "point": col("at")}),
        allowMissingColumns=True,
    ).withColumn("block", time_bucket(col("at"), TIME_BLOCK))

    key_window = Window.partitionBy(key)
    preceding_frame = (Window.unboundedPreceding, -1)
    block_stats = (
        events.groupBy(key, "block")
        .agg(F.sum("points").alias("points"), F.min("point").alias("point"))
        .select(
            key,
            "block",
            F.sum("points")
            .over(key_window.orderBy("block").rowsBetween(*preceding_frame))
            .alias("in_earlier_blocks"),
            F.min("point")
            .over(key_window.orderBy(desc("block")).rowsBetween(*preceding_frame))
            .alias("in_later_block"),
        )
    )
    block_window = Window.partitionBy(key, "block")
    events_with_totals = events.withColumns(
        {
            "earlier": F.sum("points").over(block_window.orderBy("at", "side")),
            "later": F.min("point").over(
                block_window.orderBy(desc("at"), desc("side"))
            ),
        }
    )
    running_total = zeroifnull("in_earlier_blocks") + zeroifnull("earlier")
    return (
        events_with_totals.where("side != 0")
        .join(block_stats, [key, "block"])
        .groupBy("span")
        .agg(
            F.sum(-col("side") * running_total).alias("points"),
            F.min(coalesce("later", "in_later_block")).alias("first_point"),
        )
        .where("points > 0")
        .select("span.*", "points", "first_point")
    )


def find_flagged_runs(
    df: DataFrame, key: str, position_col: str, flag_col: str
) -> DataFrame:
    """Find maximal runs of consecutive flagged rows (gaps and islands), ordered by `position_col`, unique per key.

    Returns the `first`, `last` and `length` of each run, and `at_end` if no row of the key follows it. A run
    stays open while it touches a boundary of its block; only open runs are merged in the next wider block.
    """
    runs = df.selectExpr(
        key,
        flag_col,
        f"{position_col} AS first",
        f"{position_col} AS last",
        "1L AS length",
        "true AS at_start",
        "true AS at_end",
    )
    is_open = col("at_start") | col("at_end")
    partition_cols = [key, "is_open", "block"]
    window = Window.partitionBy(*partition_cols).orderBy("first")
    previous_flag = lag(flag_col).over(window)
    next_flag = lead(flag_col).over(window)
    for block in (*(shiftright("first", bits) for bits in _ID_BLOCK_BITS), lit(0)):
        runs = (
            runs.withColumns(
                {
                    "is_open": is_open,
                    "block": when(is_open, block).otherwise(col("first")),
                }
            )
            .withColumns(
                {
                    "opens": ~(
                        col("at_start") & previous_flag.eqNullSafe(col(flag_col))
                    ),
                    "at_start": col("at_start") & previous_flag.isNull(),
                    "at_end": col("at_end") & next_flag.isNull(),
                }
            )
            .withColumn("run", count_if("opens").over(window))
            .groupBy(*partition_cols, "run", flag_col)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("length").alias("length"),
                bool_or("at_start").alias("at_start"),
                bool_or("at_end").alias("at_end"),
            )
            .where(col(flag_col) | is_open)
        )
    return runs.where(flag_col).select(key, "first", "last", "length", "at_end")
