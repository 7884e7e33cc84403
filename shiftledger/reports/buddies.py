"""Detect buddy punching: badges repeatedly punched together, which suggests one person is clocking for two.

Punches are bucketed per terminal into short time cells, so a badge is only compared with badges in the same or an
adjacent cell. Cells can still be skewed, for example when a terminal's clock is stuck. Because a pair must co-occur
on many days, candidate generation can skip each badge's most skewed days: every qualifying pair still appears on
the remaining days. The few candidate pairs are then counted exactly over all of their days. Hot cells that cannot
be skipped are salted into groups, so that each pair of groups is compared in a separate task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shiftledger.functions.clock import DAY, interval_since_origin, time_bucket
from shiftledger.operators.joins import lookup_join
from shiftledger.operators.punches import terminal_punches
from shiftledger.operators.sizing import get_shuffle_partitions
from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.sources.staging import stage

_CELL_KEY = ["device_id", "cell"]
_PAIR_COLUMNS = ["empid", "days", "partner", "partner_days"]
# A qualifying pair still co-occurs on at least this many non-skipped days, which rarely happens by chance.
_MIN_CONFIRMED_DAYS = 3
_BADGES_PER_GROUP = 256


def buddy_pairs(
    device_logs: DataFrame,
    within: timedelta = timedelta(seconds=10),
    min_days: int = 5,
    crowd: int = 32,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return pairs of employees who repeatedly punch on the same terminal at most `within` apart.

    A pair must co-occur on at least `min_days` days and on at least half of each employee's punch days. A
    co-occurrence counts towards the date of the earlier punch. `crowd` is the badge count above which a cell is
    treated as hot and skipped where possible; it only affects performance.
    """
    if DAY % _get_cell_duration(within):
        raise ValueError(
            "within must divide half a day, so that no cell spans midnight"
        )

    def get_required_days(days: Column) -> Column:
        return greatest(lit(min_days), ceil(days / 2))

    visits = stage(_aggregate_visits(terminal_punches(device_logs, rules), within)).rows
    cell_counts = visits.groupBy(*_CELL_KEY).agg(count("*").alias("crowd"))
    hot_cells = stage(
        cell_counts.where(col("crowd") > min(crowd, _BADGES_PER_GROUP)),
        largest=F.max("crowd"),
    )
    employee_stats = _aggregate_employee_stats(
        visits,
        hot_cells.rows,
        spare=get_required_days(col("days")) - min(_MIN_CONFIRMED_DAYS, min_days),
    )
    # A punch just after midnight can match on the previous day, so each punch day yields at most two shared days.
    visits = lookup_join(
        visits, stage(employee_stats.where(2 * col("days") >= min_days)).rows, ["empid"]
    )
    probes = _explode_probes(visits, within)
    partners = _to_partner_visits(visits)
    required_days = get_required_days(greatest("days", "partner_days"))

    pruned_probes = probes.where(~array_contains("skipped", col("day"))).withColumn(
        "unseen", size("skipped")
    )
    partner_side, join_keys = partners, _CELL_KEY
    if (hot_cells.measures["largest"] or 0) > _BADGES_PER_GROUP:
        pruned_probes = _salt_visits(
            pruned_probes, hot_cells.rows, own="empid", other="partner"
        )
        partner_side = _salt_visits(
            partners, hot_cells.rows, own="partner", other="empid"
        )
        join_keys = [*_CELL_KEY, "empid_group", "partner_group"]
    candidate_pairs = stage(
        _find_co_occurrences(pruned_probes, partner_side, within, join_keys)
        .where(2 * least("days", "partner_days") >= required_days)
        .groupBy("empid", "partner", (required_days - col("unseen")).alias("least"))
        .count()
        .where("count >= least")
        .select("empid", "partner")
    ).rows

    candidate_probes = lookup_join(probes, candidate_pairs, ["empid"])
    candidate_partners = lookup_join(
        partners, candidate_pairs.select("partner").distinct(), ["partner"], "left_semi"
    )
    pair_members = struct("empid", "days"), expr(
        "struct(partner AS empid, partner_days AS days)"
    )
    return (
        _find_co_occurrences(
            candidate_probes, candidate_partners, within, [*_CELL_KEY, "partner"]
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count_distinct("day").alias("shared_days"))
        .where(col("shared_days") >= required_days)
        .select(
            least(*pair_members).alias("a"),
            greatest(*pair_members).alias("b"),
            "shared_days",
        )
        .selectExpr(
            "a.empid AS empid_a",
            "b.empid AS empid_b",
            "shared_days",
            "a.days AS days_a",
            "b.days AS days_b",
        )
    )


def _get_cell_duration(within: timedelta) -> timedelta:
    """Return the longest cell duration for which only a badge's first and last punch need to be compared.

    Any time between those two punches is at most `within` away from one of them.
    """
    return 2 * within


def _cell_to_day(cell: Column, within: timedelta) -> Column:
    return floor(cell / (DAY // _get_cell_duration(within)))


def _aggregate_visits(punches: DataFrame, within: timedelta) -> DataFrame:
    """Aggregate punches to one row per terminal, cell and employee, with the `first` and `last` punch time."""
    punch_time = col("log_date")
    return (
        punches.groupBy(
            "device_id",
            time_bucket(punch_time, _get_cell_duration(within)).alias("cell"),
            "empid",
        )
        .agg(
            interval_since_origin(F.min(punch_time)).alias("first"),
            interval_since_origin(F.max(punch_time)).alias("last"),
        )
        .withColumn("day", _cell_to_day(col("cell"), within))
    )


def _aggregate_employee_stats(
    visits: DataFrame, hot_cells: DataFrame, spare: Column
) -> DataFrame:
    """Count each employee's `days` and `cells`, and list up to `spare` of their most skewed days in `skipped`."""
    skewed_day = when(col("crowd").isNotNull(), struct("crowd", "day"))
    return (
        lookup_join(
            visits.select(*_CELL_KEY, "empid", "day"), hot_cells, _CELL_KEY, "left"
        )
        .groupBy("empid", "day")
        .agg(count("*").alias("cells"), F.sum("crowd").alias("crowd"))
        .groupBy("empid")
        .agg(
            count("*").alias("days"),
            F.sum("cells").alias("cells"),
            collect_list(skewed_day).alias("crowded"),
        )
        .withColumn(
            "skipped", F.slice(sort_array("crowded", asc=False)["day"], 1, spare)
        )
        .drop("crowded")
    )


def _explode_probes(visits: DataFrame, within: timedelta) -> DataFrame:
    """Explode each visit into one row per cell it could match in, with the `day` that match would count towards."""
    cell, target = col("cell"), col("target")
    midpoint = lit(_get_cell_duration(within)) * cell + within
    target_cells = sequence(
        cell - (col("first") < midpoint).cast("long"),
        cell + (col("last") >= midpoint).cast("long"),
    )
    return (
        visits.withColumn("target", explode(target_cells))
        .withColumns({"day": _cell_to_day(least(cell, target), within), "cell": target})
        .drop("target")
    )


def _to_partner_visits(visits: DataFrame) -> DataFrame:
    partner_columns = (
        col(name).alias(f"partner_{name}")
        for name in ("first", "last", "days", "cells")
    )
    return visits.select(*_CELL_KEY, col("empid").alias("partner"), *partner_columns)


def _salt_visits(
    visits: DataFrame, hot_cells: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each visit into one of its cell's salt groups and replicate it for every group on the other join side."""
    num_groups = ceil(coalesce("crowd", lit(1)) / _BADGES_PER_GROUP)
    salted = (
        lookup_join(visits, hot_cells, _CELL_KEY, "left")
        .withColumn(f"{own}_group", pmod(xxhash64(own), num_groups))
        .withColumn(f"{other}_group", explode(sequence(lit(0), num_groups - 1)))
    )
    # The join is expensive despite its small inputs, so AQE must not coalesce partitions or broadcast either side.
    join_keys = [*_CELL_KEY, "empid_group", "partner_group"]
    return (
        salted.drop("crowd")
        .repartition(get_shuffle_partitions(visits), *join_keys)
        .hint("merge")
    )


def _find_co_occurrences(
    probes: DataFrame, partners: DataFrame, within: timedelta, join_keys: list[str]
) -> DataFrame:
    """Join probes to partner visits at most `within` apart. Each pair is probed only from its less active badge."""
    is_partner_busier = expr(
        "cells < partner_cells OR (cells = partner_cells AND empid < partner)"
    )
    is_within_tolerance = (col("partner_first") - col("last") <= within) & (
        col("first") - col("partner_last") <= within
    )
    return probes.join(partners, join_keys).where(
        is_partner_busier & is_within_tolerance
    )
