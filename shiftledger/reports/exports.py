"""Audit whether every punch is delivered to HR exactly once, on time and under the correct id."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shiftledger.functions.badges import to_hr_id
from shiftledger.functions.clock import HOUR, SECOND, floor_time, floor_seconds
from shiftledger.functions.labels import explode_labels
from shiftledger.operators.outbox import (
    EXPORT_DEADLINE,
    READ,
    to_hr_schema,
    filter_eligible_punches,
    read_cursor,
)
from shiftledger.operators.replication import LOG_KEY, to_log_rows
from shiftledger.rules import DEFAULT_RULES, Rules


def outbox_discrepancies(
    punch_log: DataFrame,
    hr_outbox: DataFrame,
    cursors: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per id and problem: `missing`, `repeated`, `ahead_of_cursor`, `orphan` or `differs`."""
    cursor = read_cursor(cursors, rules.export_cursor)
    payload = struct("empid", "punch_date_time")
    expected_exports = to_hr_schema(
        filter_eligible_punches(punch_log, rules), rules
    ).select("id", payload.alias("due"))
    # All rows for an id match the expected payload if and only if their min and max both do.
    actual_exports = hr_outbox.groupBy("id").agg(
        count("*").alias("outbox_rows"),
        F.min(payload).alias("least"),
        F.max(payload).alias("greatest"),
    )
    row_count = col("outbox_rows")
    expected_payload = col("due")
    problem = explode_labels(
        missing=(row_count == 0) & (col("id") <= cursor),
        repeated=row_count > 1,
        ahead_of_cursor=(row_count > 0) & (col("id") > cursor),
        orphan=expected_payload.isNull(),
        differs=(col("least") != expected_payload)
        | (col("greatest") != expected_payload),
    )
    return (
        expected_exports.join(actual_exports, "id", "full")
        .fillna({"outbox_rows": 0})
        .select("id", problem.alias("problem"), "outbox_rows")
    )


def delivery_funnel(
    device_logs: DataFrame,
    punch_log: DataFrame,
    hr_outbox: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count eligible source punches and how many were logged, exported and read, per arrival day and origin."""
    exports = hr_outbox.groupBy(col("id").alias("log_id")).agg(
        bool_or(col("is_read").eqNullSafe(READ)).alias("was_read")
    )
    logged = punch_log.select(*LOG_KEY, "log_id").join(exports, "log_id", "left")
    return (
        filter_eligible_punches(to_log_rows(device_logs), rules)
        .join(logged, LOG_KEY, "left")
        .groupBy(*_arrival_day_and_origin())
        .agg(
            count("*").alias("eligible"),
            count("log_id").alias("logged"),
            count("was_read").alias("exported"),
            count_if("was_read").alias("read_by_hr"),
        )
    )


def _arrival_day_and_origin() -> list[Column]:
    origin = when(col("device_id").isNull(), "app").otherwise("terminal")
    return [
        col("frt_created_date").cast("date").alias("arrival_day"),
        origin.alias("origin"),
    ]


def export_latency(
    punch_log: DataFrame, hr_outbox: DataFrame, deadline: timedelta = EXPORT_DEADLINE
) -> DataFrame:
    """Compute exact percentiles of the latency in seconds from arrival to first export, per arrival day and origin.

    Punches are pre-aggregated by whole seconds of latency, so only that histogram needs to be sorted.
    """
    exports = hr_outbox.groupBy(col("id").alias("log_id")).agg(
        F.min("rp_created_date").alias("exported_at")
    )
    histogram = (
        punch_log.where("frt_created_date IS NOT NULL")
        .join(exports, "log_id")
        .withColumn(
            "latency", floor_seconds(col("exported_at") - col("frt_created_date"))
        )
        .groupBy(*_arrival_day_and_origin(), "latency")
        .agg(count("*").alias("punches"))
    )
    window = Window.partitionBy("arrival_day", "origin")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("punches").over(window.orderBy("latency")),
            "total": F.sum("punches").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("total") * percent
        return F.min(when(reaches_percentile, col("latency"))).alias(
            f"p{percent}_seconds"
        )

    return ranked.groupBy("arrival_day", "origin").agg(
        F.sum("punches").alias("punches"),
        percentile(50),
        percentile(95),
        F.max("latency").alias("max_seconds"),
        F.sum(
            when(col("latency") > deadline // SECOND, col("punches")).otherwise(0)
        ).alias("overdue"),
    )


def unread_backlog(hr_outbox: DataFrame) -> DataFrame:
    """Count the rows exported, read by HR and still unread for each hour with outbox activity."""
    read_at = when(
        col("is_read") == READ, greatest("rp_created_date", "record_last_updated")
    )
    events = hr_outbox.select(
        posexplode(array("rp_created_date", read_at)).alias("is_read", "at")
    ).dropna()
    hourly_counts = events.groupBy(floor_time(col("at"), HOUR).alias("hour_start")).agg(
        count_if(col("is_read") == 0).alias("rows_added"),
        F.sum("is_read").alias("rows_read"),
    )
    running_backlog = F.sum(col("rows_added") - col("rows_read")).over(
        Window.orderBy("hour_start")
    )
    return hourly_counts.withColumn("unread", running_backlog)


def id_collisions(punch_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the HR ids shared by multiple badges after truncation. `only_t_suffix` flags intentional collisions."""
    badge, empid = col("user_id"), col("empid")
    badge_counts = (
        filter_eligible_punches(punch_log, rules)
        .groupBy("user_id")
        .agg(count("*").alias("punches"))
    )
    truncated_punches = when(
        length(badge) > rules.hr_id_width, col("punches")
    ).otherwise(0)
    return (
        badge_counts.groupBy(to_hr_id(badge, rules).alias("empid"))
        .agg(
            sort_array(collect_list(badge)).alias("badges"),
            F.sum("punches").alias("punches"),
            F.sum(truncated_punches).alias("cut_punches"),
        )
        .where(size("badges") > 1)
        .withColumn(
            "only_t_suffix", col("badges") == array(empid, concat(empid, lit("T")))
        )
    )
