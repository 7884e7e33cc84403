"""Freshness and integrity checks for the pipeline's source and output tables."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    lit,
    when,
    zeroifnull,
)

from shiftledger.functions.clock import (
    DAY,
    start_of_day,
    timestamp_ntz_lit,
    floor_seconds,
)
from shiftledger.operators.punches import SHARD_KEY
from shiftledger.operators.replication import LOG_KEY
from shiftledger.operators.sales import DAY_KEY

_SHARD_MONTH_PATTERN = r"\A\d{4}-(0[1-9]|1[0-2])\z"


def table_freshness(
    device_logs: DataFrame,
    punch_log: DataFrame,
    hr_outbox: DataFrame,
    roster_payloads: DataFrame,
    roster: DataFrame,
    timeline_payloads: DataFrame,
    tasks: DataFrame,
    crm_records: DataFrame,
    as_of: datetime,
    max_age: timedelta = 1.5 * DAY,
) -> DataFrame:
    """Return each table's latest arrival time up to `as_of`, with `is_stale` set if nothing arrived within `max_age`.

    Future-dated rows are counted separately so that clock skew cannot make a stale table look fresh.
    """
    now = timestamp_ntz_lit(as_of)

    def summarize_freshness(
        table_name: str, df: DataFrame, arrival_time: Column
    ) -> DataFrame:
        return df.agg(
            lit(table_name).alias("table_name"),
            F.count("*").alias("total_rows"),
            count_if(arrival_time > now).alias("future_rows"),
            F.max(when(arrival_time <= now, arrival_time)).alias("last_arrival"),
        )

    summaries = [
        summarize_freshness("device_logs", device_logs, col("created_date")),
        summarize_freshness("punch_log", punch_log, col("frt_created_date")),
        summarize_freshness("hr_outbox", hr_outbox, col("rp_created_date")),
        summarize_freshness("roster_payloads", roster_payloads, col("fetched_at")),
        summarize_freshness("roster", roster, col("updated_at")),
        summarize_freshness("timeline_payloads", timeline_payloads, col("fetched_at")),
        summarize_freshness("tasks", tasks, col("updated_at")),
        summarize_freshness(
            "crm_records", crm_records, start_of_day(col("punch_date"))
        ),
    ]
    age = now - col("last_arrival")
    return reduce(DataFrame.unionByName, summaries).withColumns(
        {"age_seconds": floor_seconds(age), "is_stale": age.isNull() | (age > max_age)}
    )


def table_integrity(
    device_logs: DataFrame,
    punch_log: DataFrame,
    hr_outbox: DataFrame,
    roster_payloads: DataFrame,
    timeline_payloads: DataFrame,
    tasks: DataFrame,
) -> DataFrame:
    """Count `violations` of the constraints that jobs rely on, with one row per table and `rule`.

    Missing input columns are read as null, so these checks also catch renamed columns. For a unique key, each
    duplicate after the first row counts as one violation.
    """

    def count_violations(
        table_name: str, df: DataFrame, violations: dict[str, Column]
    ) -> DataFrame:
        map_args = (
            arg
            for rule, count in violations.items()
            for arg in (lit(rule), zeroifnull(count))
        )
        counts_by_rule = df.agg(create_map(*map_args).alias("totals"))
        return counts_by_rule.select(
            lit(table_name).alias("table_name"),
            explode("totals").alias("rule", "violations"),
        )

    def check_required(table_name: str, df: DataFrame, *columns: str) -> DataFrame:
        violations = {
            f"{name} is filled": count_if(col(name).isNull()) for name in columns
        }
        if "shard_month" in columns:
            violations["shard_month is a month"] = count_if(
                ~col("shard_month").rlike(_SHARD_MONTH_PATTERN)
            )
        return count_violations(table_name, df, violations)

    def check_unique(table_name: str, df: DataFrame, *key: str) -> DataFrame:
        return count_violations(
            table_name,
            df.groupBy(*key).count(),
            {f"{', '.join(key)} is unique": F.sum(col("count") - 1)},
        )

    checks = [
        check_required("device_logs", device_logs, *SHARD_KEY),
        check_unique("device_logs", device_logs, *SHARD_KEY),
        check_required("punch_log", punch_log, "log_id", *LOG_KEY),
        check_unique("punch_log", punch_log, "log_id"),
        check_unique("punch_log", punch_log, *LOG_KEY),
        check_required("hr_outbox", hr_outbox, "id", "rp_created_date"),
        check_required("roster_payloads", roster_payloads, "payload_id", "fetched_at"),
        check_required(
            "timeline_payloads",
            timeline_payloads,
            "payload_id",
            "user_erp_id",
            "punch_date",
            "fetched_at",
        ),
        check_unique("timeline_payloads", timeline_payloads, "payload_id"),
        check_required("tasks", tasks, *DAY_KEY, "created_at"),
    ]
    return reduce(DataFrame.unionByName, checks)
