"""Reports on field staff activities and locations, and on activity changes between fetches."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    floor,
    inline_outer,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from shiftledger.functions.badges import ascii_lower
from shiftledger.functions.clock import (
    in_date_range,
    fractional_seconds,
    start_of_day,
    minute_of_day,
    floor_seconds,
)
from shiftledger.functions.places import haversine_km, has_gps_fix
from shiftledger.operators.graphs import with_components
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.ordering import with_lag_lead, with_row_numbers
from shiftledger.operators.sales import (
    DAY_KEY,
    REPORT_ORDER,
    VERSION_KEY,
    aggregate_employee_day_pairs,
    derive_punch_candidates,
    widest_pairs,
)
from shiftledger.operators.timelines import decode_timelines, flatten_timelines
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.staging import stage

USER_DAY_KEY = ["user_erp_id", "punch_date"]
# Publishing schedule for a field day's punches, as offsets from the start of that day.
PUBLISH_TIMES = (
    timedelta(hours=9, minutes=30),
    timedelta(hours=20, minutes=59),
    timedelta(days=1, hours=6, minutes=3),
)

_ACTIVITY_KEY = [*USER_DAY_KEY, "transaction_id"]


def mapped_days(
    tasks: DataFrame, sales_mapping: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return first-in and last-out times for mapped logins, numbered in order of day type, login and date."""
    pairs = aggregate_employee_day_pairs(tasks, sales_mapping, rules).where("is_mapped")
    return with_row_numbers(
        pairs.select(*DAY_KEY, "employee_id", "in_time", "out_time"),
        "report_position",
        REPORT_ORDER,
    )


def unmapped_days(
    tasks: DataFrame, sales_mapping: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return first-in and last-out times for unmapped logins, which are published under the raw login."""
    pairs = aggregate_employee_day_pairs(tasks, sales_mapping, rules).where(
        "NOT is_mapped"
    )
    return pairs.select(*DAY_KEY, "in_time", "out_time")


def superseded_punches(
    tasks: DataFrame,
    runs: Sequence[timedelta] = PUBLISH_TIMES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return published punches that are no longer the day's first-in or last-out, with the first run to send each."""
    run_times = [start_of_day(col("punch_date")) + offset for offset in runs]
    published_punches = [
        struct(
            agg_func(when(col("created_at") <= run_time, col(column))).alias(
                "punch_time"
            ),
            run_time.alias("run"),
        )
        for run_time in run_times
        for agg_func, column in ((F.min, "in_time"), (F.max, "out_time"))
    ]
    punch_time = col("punch_time")
    return (
        derive_punch_candidates(tasks, rules)
        .groupBy(*DAY_KEY)
        .agg(
            F.min("in_time").alias("first_in"),
            F.max("out_time").alias("last_out"),
            array(*published_punches).alias("sent"),
        )
        .select("*", inline_outer("sent"))
        .where(
            punch_time.isNotNull()
            & ~punch_time.eqNullSafe(col("first_in"))
            & ~punch_time.eqNullSafe(col("last_out"))
        )
        .groupBy(*DAY_KEY, "punch_time")
        .agg(F.min("run").alias("first_run"))
    )


def refetch_yield(stored_tasks: DataFrame, first_day: date | None = None) -> DataFrame:
    """Count loaded rows, new versions and changed days per fetch slot (days after the work day, quarter hour).

    Compaction discards the load times of duplicates, so compacted days raise `ValueError`. Pass a `first_day` after
    them.
    """
    tasks = stored_tasks.where(in_date_range(col("punch_date"), first_day, None))
    if "copies" in tasks.columns and (
        last_compacted_day := tasks.where("copies > 1")
        .agg(F.max("punch_date"))
        .first()[0]
    ):
        raise ValueError(
            f"tasks up to {last_compacted_day} are compacted, so their loads can no longer be counted"
        )
    loaded_at = col("created_at")
    slot_key = ["day_offset", "quarter"]
    slot_columns = [
        datediff(loaded_at.cast("date"), "punch_date").alias("day_offset"),
        floor(minute_of_day(loaded_at) / 15).alias("quarter"),
    ]
    load_counts = tasks.groupBy(*slot_columns).agg(count("*").alias("loaded_rows"))
    first_seen = tasks.groupBy(*VERSION_KEY).agg(
        F.min("created_at").alias("created_at")
    )
    new_version_counts = first_seen.groupBy(*slot_columns).agg(
        count("*").alias("new_versions"),
        count_distinct(*USER_DAY_KEY).alias("changed_days"),
    )
    return (
        load_counts.join(new_version_counts, slot_key, "left")
        .fillna(0)
        .selectExpr(
            "day_offset",
            "format_string('%02d:%02d', quarter DIV 4, quarter % 4 * 15) AS slot",
            "loaded_rows",
            "new_versions",
            "changed_days",
        )
    )


def activity_revisions(tasks: DataFrame) -> DataFrame:
    """Return each change to an activity's end time between loads, labelled `closed`, `corrected` or `reopened`."""
    tasks_with_id = tasks.where("transaction_id != 0")
    loads = tasks_with_id.groupBy(*_ACTIVITY_KEY, "created_at").agg(
        F.max("out_time").alias("out_time")
    )
    old_out = col("previous.out_time")
    new_out = col("out_time")
    revision = (
        when(old_out.isNull(), "closed")
        .when(new_out.isNull(), "reopened")
        .otherwise("corrected")
    )
    return (
        with_lag_lead(loads, _ACTIVITY_KEY, "created_at", ties=[], carry=["out_time"])
        .where(col("previous").isNotNull() & ~old_out.eqNullSafe(new_out))
        .select(
            *_ACTIVITY_KEY,
            col("created_at").alias("changed_at"),
            old_out.alias("old_out_time"),
            new_out.alias("new_out_time"),
            revision.alias("revision"),
        )
    )


def withdrawn_activities(
    tasks: DataFrame, timeline_payloads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return activities whose id no longer appears, under any day type, in the latest response for their day.

    Both loaded and pending responses are considered, including those with an empty activity list; error responses
    without a list are ignored. Tasks are append-only, so withdrawn activities still affect the day's times. `widens_in`
    and `widens_out` flag those that give their day an earlier first-in or later last-out than the remaining ones do.
    """
    responses = stage(
        decode_timelines(timeline_payloads).where("activities IS NOT NULL")
    ).rows
    response_tasks = flatten_timelines(responses)
    activities = stage(
        derive_punch_candidates(
            tasks.select(*response_tasks.columns).unionByName(response_tasks), rules
        )
        .groupBy(*DAY_KEY, "transaction_id")
        .agg(F.max("updated_at"), F.min("in_time"), F.max("out_time"))
        .toDF(*DAY_KEY, "transaction_id", "fetched_at", "in_time", "out_time")
    ).rows
    fetches = activities.select(*USER_DAY_KEY, "fetched_at").unionByName(
        responses.select(*USER_DAY_KEY, "fetched_at")
    )
    latest_loads = stage(
        fetches.groupBy(*USER_DAY_KEY).agg(F.max("fetched_at").alias("last_load"))
    ).rows
    last_seen_times = stage(
        activities.groupBy(*_ACTIVITY_KEY).agg(F.max("fetched_at").alias("last_seen"))
    ).rows
    enriched = lookup_join(
        lookup_join(activities, last_seen_times, _ACTIVITY_KEY),
        latest_loads,
        USER_DAY_KEY,
    )
    remaining_pairs = widest_pairs(enriched.where("last_seen = last_load")).toDF(
        *DAY_KEY, "first_in", "last_out"
    )
    withdrawn = enriched.where("last_seen < last_load AND transaction_id != 0")
    return lookup_join(withdrawn, remaining_pairs, DAY_KEY, "left").selectExpr(
        *DAY_KEY,
        "transaction_id",
        "last_seen",
        "last_load",
        "coalesce(in_time < first_in, in_time IS NOT NULL) AS widens_in",
        "coalesce(out_time > last_out, out_time IS NOT NULL) AS widens_out",
    )


def visit_summary(tasks: DataFrame) -> DataFrame:
    """Aggregate visit counts and durations per user and day, using the latest version of each visit."""
    activity_type = ascii_lower(col("activity_type"))
    visits = tasks.where(
        (col("transaction_id") != 0)
        & ~activity_type.startswith("day start")
        & ~activity_type.startswith("day end")
    )
    latest_visits = visits.groupBy(*_ACTIVITY_KEY).agg(
        F.max(struct("created_at", "out_time", "in_time")).alias("latest")
    )
    start = col("latest.in_time")
    end = col("latest.out_time")
    return (
        latest_visits.withColumn(
            "seconds", when(end >= start, floor_seconds(end - start))
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            count("*").alias("visits"),
            count("seconds").alias("timed_visits"),
            zeroifnull(F.sum("seconds")).alias("visit_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
    )


def route_distance(
    tasks: DataFrame, top_speed_kmh: float = 150, jitter_km: float = 1
) -> DataFrame:
    """Sum each user's daily distance between stops and count legs that exceed both `jitter_km` and `top_speed_kmh`."""
    stop_columns = ["in_time", "latitude", "longitude"]
    stops = (
        tasks.where(col("in_time").isNotNull() & has_gps_fix())
        .select(*USER_DAY_KEY, *stop_columns)
        .distinct()
    )
    legs = with_lag_lead(
        stops, USER_DAY_KEY, "in_time", ties=stop_columns[1:], carry=stop_columns
    ).withColumns(
        {
            "km": haversine_km(col("previous"), struct("latitude", "longitude")),
            "hours": fractional_seconds(col("in_time") - col("previous.in_time")).cast(
                "double"
            )
            / 3600,
        }
    )
    exceeds_top_speed = (col("km") > jitter_km) & (
        col("km") > top_speed_kmh * col("hours")
    )
    return legs.groupBy(*USER_DAY_KEY).agg(
        count("*").alias("stops"),
        zeroifnull(F.sum("km")).alias("distance_km"),
        count_if(exceeds_top_speed).alias("impossible_legs"),
    )


def visit_areas(
    tasks: DataFrame, cells_per_degree: int = 100, min_user_days: int = 3
) -> DataFrame:
    """Return grid cells with at least `min_user_days` user-days, clustered into areas of adjacent cells."""
    cell_key = ["cell_y", "cell_x"]
    cell_indexes = (
        floor(col(coordinate).cast("double") * cells_per_degree).cast("int").alias(name)
        for name, coordinate in zip(cell_key, ("latitude", "longitude"))
    )
    cells = (
        tasks.where(has_gps_fix())
        .groupBy(*cell_indexes)
        .agg(count_distinct(*USER_DAY_KEY).alias("user_days"))
    )
    dense_cells = stage(cells.where(col("user_days") >= min_user_days)).rows

    neighbour_offsets = expr("stack(4, 0, 1, 1, -1, 1, 0, 1, 1)").alias("down", "right")
    neighbours = dense_cells.select(
        *cell_key, _cell_to_tile().alias("a"), neighbour_offsets
    ).selectExpr("a", "cell_y + down AS cell_y", "cell_x + right AS cell_x")
    edges = neighbours.join(dense_cells, cell_key, "left_semi").select(
        "a", _cell_to_tile().alias("b")
    )
    members = with_components(dense_cells, _cell_to_tile(), edges)
    areas = members.groupBy("component").agg(
        F.min(struct(*cell_key)).alias("corner"), count("*").alias("area_cells")
    )
    return lookup_join(members, areas, ["component"]).selectExpr(
        *cell_key,
        "user_days",
        "corner.cell_y AS area_y",
        "corner.cell_x AS area_x",
        "area_cells",
    )


def _cell_to_tile() -> Column:
    """Return the id of a cell's 2x2 tile. All cells in a tile are adjacent, so only tiles need to be connected."""
    return shiftleft(shiftright("cell_y", 1).cast("long"), 32) + shiftright("cell_x", 1)
