"""Reports on the sales organisation's regions, reporting lines and teams, derived from the roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    element_at,
    grouping,
    when,
    zeroifnull,
)

from shiftledger.operators.graphs import paths_to_root, subtree_sums
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.roster import get_latest_entries
from shiftledger.sources.staging import stage


def _count_work_days(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("user_erp_id").agg(
        count_distinct("punch_date").alias("work_days")
    )


def _build_manager_edges(roster: DataFrame) -> DataFrame:
    """Return user (`node`) to manager (`parent`) edges. `parent` is null unless the manager is another roster user."""
    users = get_latest_entries(roster, ["manager_erp_id"])
    roster_ids = roster.where("user_erp_id != ''").selectExpr(
        "user_erp_id AS manager_erp_id", "true AS is_rostered"
    )
    has_valid_manager = col("is_rostered") & (
        col("manager_erp_id") != col("user_erp_id")
    )
    return lookup_join(users, roster_ids.distinct(), ["manager_erp_id"], "left").select(
        col("user_erp_id").alias("node"),
        when(has_valid_manager, col("manager_erp_id")).alias("parent"),
    )


def field_coverage(roster: DataFrame, tasks: DataFrame) -> DataFrame:
    """Roll up field users, working users and work days by HQ town, by region and overall (`*`)."""
    location_columns = ["region_erp_id", "hq"]
    users = get_latest_entries(roster.where("is_field_user"), location_columns).join(
        _count_work_days(tasks), "user_erp_id", "left"
    )
    grain = (
        when(grouping("region_erp_id") == 1, "all")
        .when(grouping("hq") == 1, "region")
        .otherwise("hq")
    )
    return (
        users.rollup(*location_columns)
        .agg(
            grain.alias("grain"),
            count("*").alias("field_users"),
            count("work_days").alias("working_users"),
            zeroifnull(F.sum("work_days")).alias("work_days"),
        )
        .fillna("*", location_columns)
        .select("grain", *location_columns, "field_users", "working_users", "work_days")
    )


def reporting_chains(roster: DataFrame) -> DataFrame:
    """Return each user's management chain if it is `rooted`; otherwise label the user `in_cycle` or `below_cycle`."""
    chain_status = (
        when(col("path").isNotNull(), "rooted")
        .when(col("on_cycle"), "in_cycle")
        .otherwise("below_cycle")
    )
    return paths_to_root(_build_manager_edges(roster)).select(
        col("node").alias("user_erp_id"),
        chain_status.alias("standing"),
        element_at("path", -1).alias("top_erp_id"),
        (array_size("path") - 1).alias("steps_to_top"),
        col("path").alias("chain"),
    )


def team_activity(roster: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each user's direct report count and own work days, plus their whole team's headcount and work days."""
    own_days = _count_work_days(tasks).selectExpr(
        "user_erp_id AS node", "work_days AS own_days"
    )
    users = stage(
        _build_manager_edges(roster)
        .join(own_days, "node", "left")
        .fillna({"own_days": 0})
    ).rows
    team_totals = subtree_sums(
        users.selectExpr("*", "1L AS team_size", "own_days AS team_days"),
        ["team_size", "team_days"],
    )
    direct_report_counts = users.groupBy(col("parent").alias("node")).agg(
        count("*").alias("direct_reports")
    )
    return (
        users.join(team_totals, "node")
        .join(direct_report_counts, "node", "left")
        .fillna({"direct_reports": 0})
        .selectExpr(
            "node AS user_erp_id",
            "direct_reports",
            "team_size",
            "own_days",
            "team_days",
        )
    )
