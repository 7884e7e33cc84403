"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Every iteration is staged to shared storage, which truncates lineage and preserves progress if an executor is lost.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shiftledger.operators.joins import lookup_join
from shiftledger.operators.sizing import fits_broadcast
from shiftledger.sources.staging import stage


def with_components(df: DataFrame, node: Column, edges: DataFrame) -> DataFrame:
    """Add `component`, the connected component of each row's `node` in `edges`, which has columns `a` and `b`.

    Each iteration merges every node into the lowest-hashed node among itself and its neighbours, contracting
    the graph. Hashing avoids slow convergence on long chains of consecutive ids.
    """
    labelled = df.withColumn("component", node)
    remaining_edges = stage(_deduplicate_edges(edges))
    while remaining_edges.count:
        leaders = _select_leaders(remaining_edges.rows)
        labelled = _relabel(labelled, "component", leaders)
        if not fits_broadcast(leaders):
            labelled = stage(labelled).rows
        remaining_edges = stage(
            _deduplicate_edges(
                _relabel(_relabel(remaining_edges.rows, "a", leaders), "b", leaders)
            )
        )
    return stage(labelled).rows


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(endpoint).alias("hash"), col(endpoint).alias("id"))
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _relabel(df: DataFrame, col_name: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, leaders.withColumnRenamed("node", col_name), [col_name], "left"
    )
    return joined.withColumn(col_name, coalesce("leader", col_name)).drop("leader")


def paths_to_root(parents: DataFrame) -> DataFrame:
    """Follow `parent` links from every `node`. Each parent must be null or another node.

    Returns the `path` from the node to its root, which is null if the node leads into a cycle, and `on_cycle`.
    """

    def extend_paths(paths: DataFrame) -> DataFrame:
        return _double_paths(paths, path=concat("path", "ahead.path"))

    paths = _traverse_until_converged(
        parents.selectExpr("node", "parent AS reached", "array(node) AS path"),
        extend_paths,
    )
    return _with_cycle_flag(paths).select(
        "node", when(col("reached").isNull(), col("path")).alias("path"), "on_cycle"
    )


def subtree_sums(parents: DataFrame, value_cols: list[str]) -> DataFrame:
    """Sum each of `value_cols` over every `node` and all of its descendants, as defined by the `parent` links.

    Sums propagate upwards by pointer jumping, which avoids materialising all node-ancestor pairs. Every node
    that leads into a cycle is counted once in the sum of each node on that cycle.
    """

    def extend_paths(paths: DataFrame) -> DataFrame:
        incoming_sums = paths.groupBy(col("reached").alias("node")).agg(
            struct(*(F.sum(name).alias(name) for name in value_cols)).alias("arriving")
        )
        min_node = least("smallest", "ahead.smallest")
        doubled = _double_paths(
            paths, smallest=min_node, unsettled=min_node != col("smallest")
        )
        sums = {
            name: col(name) + zeroifnull(col("arriving")[name]) for name in value_cols
        }
        return (
            doubled.join(incoming_sums, "node", "left")
            .withColumns(sums)
            .drop("arriving")
        )

    initial_paths = parents.select(
        "node",
        col("parent").alias("reached"),
        col("node").alias("smallest"),
        lit(True).alias("unsettled"),
        struct(*value_cols).alias("own"),
        *value_cols,
    )
    paths = _traverse_until_converged(
        initial_paths, extend_paths, unsettled="unsettled"
    )

    # A cycle is identified by its smallest node, which has propagated to every node on the cycle by now.
    cycle_lookup = paths.where("reached IS NOT NULL").selectExpr(
        "node AS reached", "smallest AS cycle"
    )
    cycle_values = lookup_join(
        paths.where("reached IS NOT NULL").select("reached", "own"),
        cycle_lookup,
        ["reached"],
    )
    cycle_sums = cycle_values.groupBy("cycle").agg(
        struct(*(F.sum(col("own")[name]).alias(name) for name in value_cols)).alias(
            "sums"
        )
    )
    flagged = _with_cycle_flag(paths)
    cycle_nodes = flagged.where("on_cycle").selectExpr("node", "smallest AS cycle")
    cycle_node_sums = lookup_join(
        cycle_nodes, stage(cycle_sums).rows, ["cycle"]
    ).select("node", "sums.*")
    return (
        flagged.where("NOT on_cycle")
        .select("node", *value_cols)
        .unionByName(cycle_node_sums)
    )


def _double_paths(paths: DataFrame, **updates: Column) -> DataFrame:
    """Extend each unfinished path with the path starting at its `reached` node, exposed to `updates` as `ahead`."""
    next_paths = paths.select(col("node").alias("reached"), struct("*").alias("ahead"))
    extended = lookup_join(paths.where("reached IS NOT NULL"), next_paths, ["reached"])
    extended = extended.withColumns({**updates, "reached": col("ahead.reached")}).drop(
        "ahead"
    )
    return paths.where("reached IS NULL").unionByName(extended)


def _traverse_until_converged(
    paths: DataFrame,
    extend_paths: Callable[[DataFrame], DataFrame],
    unsettled: str = "false",
) -> DataFrame:
    """Extend paths until each has ended at a root or entered a cycle, and no unfinished path matches `unsettled`.

    The set of reached nodes shrinks with every iteration until it contains exactly the nodes on cycles.
    """
    prev_num_reached = None
    while True:
        paths = stage(paths).rows
        unfinished = paths.where("reached IS NOT NULL")
        num_reached, num_unsettled = unfinished.agg(
            count_distinct("reached"), count_if(expr(unsettled))
        ).first()
        if num_reached in (0, prev_num_reached) and not num_unsettled:
            return paths
        paths = extend_paths(paths)
        prev_num_reached = num_reached


def _with_cycle_flag(paths: DataFrame) -> DataFrame:
    cycle_nodes = (
        paths.selectExpr("reached AS node", "true AS on_cycle").dropna().distinct()
    )
    return paths.join(cycle_nodes, "node", "left").fillna({"on_cycle": False})
