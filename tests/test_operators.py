"""Test the distributed operators against plain Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shiftledger.operators.debounce import debounce
from shiftledger.operators.graphs import paths_to_root, subtree_sums, with_components
from shiftledger.operators.joins import anti_join, lookup_join
from shiftledger.operators.ordering import (
    with_surrogate_ids,
    with_lag_lead,
    with_row_numbers,
)
from shiftledger.operators.ranges import (
    count_points_in_spans,
    find_flagged_runs,
    merge_spans,
)
from shiftledger.operators.replication import get_first_page, find_new_or_changed
from shiftledger.reports.buddies import buddy_pairs
from shiftledger.schemas import DEVICE_LOGS, PUNCH_LOG
from tests.support import parse_ts, row_multiset, collect_task_events, make_df

START = parse_ts("2024-03-09 23:00")
FAST_SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, database=None)
keys = st.sampled_from("ab")
timestamp_strategy = st.integers(0, 60).map(
    lambda steps: START + steps * timedelta(minutes=5)
)


def make_df_from_ddl(spark, ddl, rows):
    schema = DataType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, without_broadcast, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id % 7 AS value"
    )
    lookup_df = spark.range(400).selectExpr("nullif(id DIV 2, 5) AS key", "id AS label")
    assert row_multiset(lookup_join(df, lookup_df, ["key"], how)) == row_multiset(
        df.join(lookup_df, ["key"], how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, without_broadcast, without_coalescing
):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS value")
    joined_df = lookup_join(df, spark.range(30_000).selectExpr("id AS key"), ["key"])
    assert (
        max(row_multiset(joined_df.select(spark_partition_id())).values()) < 30_000 / 4
    )


def test_lookup_rows_are_replicated_in_proportion_to_key_frequency(
    spark, without_broadcast
):
    df = spark.range(1000).selectExpr("id % 10 AS key")
    lookup_df = spark.range(10).selectExpr("id AS key")
    tasks = collect_task_events(spark, lookup_join(df, lookup_df, ["key"]).collect)
    shuffled_rows = sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in tasks
    )
    assert shuffled_rows == 1000 + 10 * 4


@FAST_SETTINGS
@given(
    st.sets(st.tuples(keys, timestamp_strategy)),
    st.lists(st.tuples(st.none() | keys, st.none() | timestamp_strategy)),
)
def test_anti_join_matches_set_difference(spark, incoming, existing):
    existing += list(incoming)[::2]
    incoming_df, existing_df = (
        make_df_from_ddl(spark, "key string, time timestamp_ntz", rows)
        for rows in (incoming, existing)
    )
    assert row_multiset(
        anti_join(incoming_df, existing_df, ["key", "time"])
    ) == Counter(incoming - set(existing))


def test_change_detection_uses_null_safe_equality(spark):
    badge_pairs = [(None, None), (None, ""), ("", None), ("a", "a"), ("a", "A")]
    incoming_df, existing_df = (
        make_df(
            spark,
            PUNCH_LOG,
            [
                dict(shard_month="2024-03", frt_log_id=n, user_id=b)
                for n, b in enumerate(side)
            ],
        )
        for side in zip(*badge_pairs)
    )
    assert row_multiset(
        find_new_or_changed(incoming_df, existing_df), "frt_log_id"
    ) == {1: 1, 2: 1, 4: 1}
    assert find_new_or_changed(incoming_df, existing_df.limit(0)).count() == 5


def test_surrogate_ids_are_unique_compact_and_independent_of_partitioning(spark):
    first, second = (
        row_multiset(
            with_surrogate_ids(
                spark.range(0, 50_000, numPartitions=num_partitions),
                "fresh",
                2**40,
                ["id"],
            )
        )
        for num_partitions in (1, 7)
    )
    ids = {surrogate_id for _, surrogate_id in first}
    assert first == second and len(ids) == 50_000
    assert 2**40 < min(ids) and max(ids) < 2**40 + 65_000


def test_row_numbers_are_consecutive_across_partitions(spark, without_coalescing):
    numbered_df = with_row_numbers(
        spark.range(5000).selectExpr("4999 - id AS value"), "position", ["value"]
    )
    assert row_multiset(numbered_df) == Counter(
        (value, value + 1) for value in range(5000)
    )


def test_keyset_pagination_covers_entire_backlog(spark):
    ids = sorted(random.Random(0).sample(range(2**24), 50))
    backlog_df = make_df_from_ddl(spark, "frt_log_id bigint", zip(ids))
    high_water_mark = -1
    seen_ids = []
    while page := sorted(
        row_multiset(
            get_first_page(
                backlog_df.where(col("frt_log_id") > high_water_mark), size=20
            )
        )
    ):
        assert [position for position, _ in page] == list(
            range(1, min(20, 50 - len(seen_ids)) + 1)
        )
        seen_ids += [source_id for _, source_id in page]
        high_water_mark = seen_ids[-1]
    assert seen_ids == ids


@FAST_SETTINGS
@given(st.sets(st.tuples(keys, timestamp_strategy, st.integers(0, 3)), min_size=40))
def test_lag_lead_crosses_bucket_boundaries(spark, rows):
    expected = Counter()
    for _, group in itertools.groupby(sorted(rows), lambda row: row[0]):
        padded = [(None,) * 3, *group, (None,) * 3]
        expected.update(
            (*row, *prev_row[1:], *next_row[1:])
            for prev_row, row, next_row in zip(padded, padded[1:], padded[2:])
        )
    df = make_df_from_ddl(spark, "key string, time timestamp_ntz, tie int", rows)
    result_df = with_lag_lead(df, ["key"], "time", ties=["tie"], carry=["time", "tie"])
    columns = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("previous", "next")
        for name in ("time", "tie")
    ]
    assert row_multiset(result_df.selectExpr(*df.columns, *columns)) == expected


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(minutes=20)], ids=str)
@FAST_SETTINGS
@given(
    st.lists(
        st.tuples(keys, timestamp_strategy, st.sampled_from([0, 1, 5, 40])), min_size=15
    )
)
def test_merge_spans_matches_sequential_merge(spark, gap, span_specs):
    spans = sorted(
        (key, start, start + timedelta(minutes=length), 1)
        for key, start, length in span_specs
    )
    merged = []
    for key, start, end, count in spans:
        if merged and merged[-1][0] == key and start - merged[-1][2] <= gap:
            _, start, prev_end, prev_count = merged.pop()
            end = max(end, prev_end)
            count = count + prev_count
        merged.append((key, start, end, count))
    df = make_df_from_ddl(
        spark, "key string, start timestamp_ntz, end timestamp_ntz, n bigint", spans
    )
    assert row_multiset(
        merge_spans(df, ["key"], "start", "end", gap, sums=("n",))
    ) == Counter(merged)


@FAST_SETTINGS
@given(
    st.sets(st.tuples(keys, timestamp_strategy, timestamp_strategy), min_size=20),
    st.lists(st.tuples(keys, timestamp_strategy), min_size=20),
)
def test_count_points_in_spans_matches_brute_force(spark, spans, points):
    points_by_span = {
        span: [
            time for key, time in points if key == span[0] and span[1] < time < span[2]
        ]
        for span in spans
    }
    spans_df = make_df_from_ddl(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", spans
    )
    points_df = make_df_from_ddl(spark, "key string, time timestamp_ntz", points)
    result_df = count_points_in_spans(
        spans_df, "start", "end", points_df, "time", "key"
    )
    assert row_multiset(result_df) == Counter(
        (*span, len(matches), min(matches))
        for span, matches in points_by_span.items()
        if matches
    )


def test_flagged_runs_merge_across_buckets_of_every_width(spark):
    rng = random.Random(0)
    rows = []
    expected = Counter()
    for key, flag_probability in enumerate([0, 0.3, 0.5, 0.9, 0.97, 1]):
        steps = rng.choices(
            [1, 2**19, 2**21, 2**40, 2**43], weights=[8, 8, 2, 2, 1], k=300
        )
        flagged = [
            (position, rng.random() < flag_probability)
            for position in itertools.accumulate(steps, initial=-(2**45))
        ]
        rows += [(key, *row) for row in flagged]
        for run in (
            list(run)
            for flag, run in itertools.groupby(flagged, lambda row: row[1])
            if flag
        ):
            expected[key, run[0][0], run[-1][0], len(run), run[-1] == flagged[-1]] += 1
    assert (
        row_multiset(
            find_flagged_runs(
                make_df_from_ddl(spark, "key int, id bigint, flag boolean", rows),
                "key",
                "id",
                "flag",
            )
        )
        == expected
    )


def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, without_broadcast
):
    edges = [(node, node + 1) for node in range(299)] + [
        (300, node) for node in range(300, 600)
    ]
    labelled_df = with_components(
        spark.range(603),
        col("id"),
        make_df_from_ddl(spark, "a bigint, b bigint", edges),
    )
    nodes_by_component = defaultdict(set)
    for node, component in row_multiset(labelled_df, "id", "component"):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(300)),
        set(range(300, 600)),
        {600},
        {601},
        {602},
    ]


@pytest.fixture(scope="module")
def parents() -> dict:
    """Return a node-to-parent mapping.

    The graph has a 40-node chain, a 37-node cycle with a 20-node tail, a 2-node cycle,
    an isolated node, and 100 further nodes attached at random.
    """
    rng = random.Random(0)
    parent_by_node = {node: node - 1 if node else None for node in range(40)}
    parent_by_node |= {40 + step: 40 + (step + 1) % 37 for step in range(37)} | {
        node: node - 1 for node in range(77, 97)
    }
    return (
        parent_by_node
        | {97: 98, 98: 97, 99: None}
        | {node: rng.randrange(node) for node in range(100, 200)}
    )


def traverse_ancestors(parents, node) -> tuple[list, int | None]:
    visited = []
    while node is not None and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, node


def test_paths_to_root_reaches_root_or_detects_cycle(spark, parents):
    traversals = {node: traverse_ancestors(parents, node) for node in parents}
    expected = Counter(
        (node, tuple(path) if end is None else None, end == node)
        for node, (path, end) in traversals.items()
    )
    assert (
        row_multiset(
            paths_to_root(
                make_df_from_ddl(spark, "node bigint, parent bigint", parents.items())
            )
        )
        == expected
    )


def test_subtree_sums_count_each_node_once(spark, parents):
    sums = Counter()
    for node in parents:
        sums.update(dict.fromkeys(traverse_ancestors(parents, node)[0], node + 1))
    weighted_df = make_df_from_ddl(
        spark, "node bigint, parent bigint", parents.items()
    ).selectExpr("*", "node + 1 AS weight")
    assert row_multiset(subtree_sums(weighted_df, ["weight"])) == Counter(sums.items())


def test_subtree_sums_assign_cycle_total_to_every_cycle_node(spark):
    cycle_df = spark.range(50).selectExpr(
        "id AS node", "(id + 1) % 50 AS parent", "1L AS weight"
    )
    assert row_multiset(subtree_sums(cycle_df, ["weight"]), "weight") == {50: 50}


def make_punch_rows(seconds_by_badge: dict) -> list[dict]:
    punches = (
        (badge, START + timedelta(seconds=offset))
        for badge, offsets in seconds_by_badge.items()
        for offset in offsets
    )
    return [
        dict(
            shard_month="2024-03",
            device_log_id=index,
            device_id=1,
            user_id=badge,
            log_date=time,
        )
        for index, (badge, time) in enumerate(punches)
    ]


def test_dropped_taps_do_not_extend_debounce_window(spark):
    debounced_df = debounce(
        make_df(spark, DEVICE_LOGS, make_punch_rows({"50001": [0, 40, 80, 80, 140]}))
    )
    assert row_multiset(debounced_df, "device_log_id", "dropped_taps") == {
        (0, 1): 1,
        (2, 1): 1,
        (4, 0): 1,
    }


def test_continuous_taps_are_debounced_across_buckets(spark):
    rng = random.Random(0)
    gaps_by_badge = {
        "steady": [7],
        "slow": [59],
        "exact": [60],
        "dense": [0, 0.25, 1, 20],
        "bursts": [1, 30, 45, 61, 7000],
    }
    rows = make_punch_rows(
        {
            badge: itertools.accumulate(rng.choices(gaps, k=5000))
            for badge, gaps in gaps_by_badge.items()
        }
    )
    dropped_counts, last_accepted = {}, {}
    for tap in rows:
        last = last_accepted.get(tap["user_id"])
        if last and tap["log_date"] - last["log_date"] < timedelta(minutes=1):
            dropped_counts[last["device_log_id"]] += 1
        else:
            last_accepted[tap["user_id"]], dropped_counts[tap["device_log_id"]] = tap, 0
    assert row_multiset(
        debounce(make_df(spark, DEVICE_LOGS, rows)), "device_log_id", "dropped_taps"
    ) == Counter(dropped_counts.items())


def get_max_task_share(tasks: list[dict], get_row_count, at_least: int) -> float:
    """Return the largest fraction of a stage's rows handled by one task, ignoring stages under `at_least` rows."""
    row_counts_by_stage = defaultdict(list)
    for task in tasks:
        row_counts_by_stage[task["Stage ID"]].append(get_row_count(task))
    return max(
        max(counts) / sum(counts)
        for counts in row_counts_by_stage.values()
        if sum(counts) >= at_least
    )


def test_debounce_spreads_hot_key_across_tasks(spark, without_coalescing):
    def get_shuffle_records_read(task):
        return task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]

    log_date_expr = (
        "TIMESTAMP_NTZ '2024-03-04' + INTERVAL '0.100001' SECOND * id AS log_date"
    )
    df = spark.range(72_000).selectExpr(
        "'m' AS shard_month", "id AS device_log_id", "1 AS device_id", log_date_expr
    )
    tasks = collect_task_events(
        spark, lambda: debounce(df.withColumn("user_id", lit("70000"))).collect()
    )
    assert get_max_task_share(tasks, get_shuffle_records_read, at_least=30_000) <= 0.5


def test_buddy_pairs_spreads_skewed_bucket_across_tasks(spark):
    def get_output_row_count(task):
        counters = (
            metric
            for metric in task["Task Info"]["Accumulables"]
            if metric["Name"] == "number of output rows"
        )
        return max((int(metric["Update"]) for metric in counters), default=0)

    skewed_df = make_df(
        spark,
        DEVICE_LOGS,
        make_punch_rows({f"5{badge:04d}": [0] for badge in range(2000)}),
    )
    results = []
    tasks = collect_task_events(
        spark, lambda: results.append(buddy_pairs(skewed_df, min_days=1))
    )
    assert get_max_task_share(tasks, get_output_row_count, at_least=1_000_000) < 0.3
    assert results[0].count() == 2000 * 1999 // 2


@pytest.mark.parametrize("crowd, badges_per_group", [(1, 256), (3, 2), (1000, 256)])
def test_buddy_pairs_are_independent_of_day_pruning(
    spark, monkeypatch, crowd, badges_per_group
):
    monkeypatch.setattr(
        "shiftledger.reports.buddies._BADGES_PER_GROUP", badges_per_group
    )
    rng = random.Random(0)
    # All punches are near midnight, so co-occurrences cross both time bucket and date boundaries.
    days_by_badge = {
        f"5{badge:04d}": rng.sample(range(14), rng.randint(2, 14))
        for badge in range(25)
    }
    seconds_by_badge = {
        badge: [day * 86400 + 3600 + rng.randint(-14, 14) for day in days * 2]
        for badge, days in days_by_badge.items()
    }
    rows = make_punch_rows(seconds_by_badge)
    punch_days = defaultdict(set)
    days_by_pair = defaultdict(set)
    for left, right in itertools.product(rows, rows):
        punch_days[left["user_id"]].add(left["log_date"].date())
        if left["user_id"] < right["user_id"] and abs(
            left["log_date"] - right["log_date"]
        ) <= timedelta(seconds=10):
            days_by_pair[left["user_id"], right["user_id"]].add(
                min(left["log_date"], right["log_date"]).date()
            )
    counts = [
        (a, b, len(shared_days), len(punch_days[a]), len(punch_days[b]))
        for (a, b), shared_days in days_by_pair.items()
    ]
    expected = [pair for pair in counts if pair[2] >= max(5, pair[3] / 2, pair[4] / 2)]
    assert 10 < len(expected) < len(counts)
    assert row_multiset(
        buddy_pairs(make_df(spark, DEVICE_LOGS, rows), crowd=crowd)
    ) == Counter(expected)
