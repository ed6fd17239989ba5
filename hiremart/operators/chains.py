"""Graph traversal to any depth, where every `node` has at most one `parent`.

Both operators use pointer jumping with a stride that grows geometrically, so a chain of a million
edges takes about twenty passes. They keep one row per node and never materialise the transitive closure.
Every pass is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.operators.lookups import distinct_keys, aggregate_per_key
from hiremart.operators.rows import union_by_name
from hiremart.session import checkpoint_to_shared_dir

# Each pass of `resolve_roots` multiplies the distance covered by `JUMPS_PER_PASS + 1`.
JUMPS_PER_PASS = 2


def resolve_roots(links: DataFrame) -> DataFrame:
    """Add each node's `root`, the first ID on its path with no outgoing edge, and the number of `hops` to it.

    Both are null if the node is on a cycle or its path leads into one.
    """
    pending_df = links.withColumns(
        {"root": F.col("parent"), "hops": F.lit(1).cast("long"), "ended": F.lit(False)}
    )
    resolved_dfs: list[DataFrame] = []
    previous_count, pending_count = None, -1
    # The pending path nearest to its root always resolves in the next pass. If none does, all lead into cycles.
    while pending_count not in (0, previous_count):
        pointers_df = union_by_name([pending_df, *resolved_dfs]).selectExpr(
            "node AS root",
            "root AS next_root",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        for _ in range(JUMPS_PER_PASS):
            pending_df = pending_df.join(pointers_df, "root", "left").selectExpr(
                *links.columns,
                "coalesce(next_root, root) AS root",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        checkpointed_df = checkpoint_to_shared_dir(pending_df)
        resolved_dfs.append(checkpointed_df.where("ended"))
        pending_df = checkpointed_df.where("NOT ended")
        previous_count = pending_count
        pending_count = pending_df.count()
    return union_by_name([*resolved_dfs, pending_df.select(*links.columns)]).drop(
        "ended"
    )


def aggregate_subtrees(nodes_df: DataFrame) -> DataFrame:
    """Compute the `size`, `depth` and `total` of `amount` for the subtree under each `node`.

    A subtree includes the node itself. Each descendant counts once, even in a cycle, and
    `depth` is the longest of the descendants' shortest paths to the node.
    """
    nodes_df = checkpoint_to_shared_dir(nodes_df.select("node", "parent", "amount"))
    # Each row covers the descendants fewer than `stride` edges away; `above` is the ancestor `stride` edges up.
    state_df = _init_node_totals(nodes_df, F.col("parent").alias("above"))
    stride = 1
    previous_count, ancestor_count = None, -1
    # The set of referenced ancestors shrinks until it is empty or contains exactly the nodes on cycles.
    while ancestor_count not in (0, previous_count):
        pointers_df = state_df.selectExpr("node AS via", "above")
        advanced_df = (
            state_df.withColumnRenamed("above", "via")
            .join(pointers_df, "via", "left")
            .drop("via")
        )
        state_df = checkpoint_to_shared_dir(
            _merge_node_totals(
                [advanced_df, _propagate_to_ancestor(state_df, "above", stride)],
                F.max("above").alias("above"),
            )
        )
        stride *= 2
        previous_count = ancestor_count
        ancestor_count = state_df.agg(F.count_distinct("above")).first()[0]

    totals_df = nodes_df.join(state_df.drop("above"), "node")
    if ancestor_count:
        cycle_nodes_df = distinct_keys(state_df.selectExpr("above AS node"), ["node"])
        trees_df = totals_df.join(cycle_nodes_df, "node", "left_anti")
        totals_df = trees_df.unionByName(
            _aggregate_cycles(
                nodes_df.join(cycle_nodes_df, "node", "left_semi"), trees_df
            )
        )
    return totals_df


def _init_node_totals(nodes_df: DataFrame, *extra_columns: Column) -> DataFrame:
    size = F.lit(1).cast("long")
    depth = F.lit(0).cast("long")
    return nodes_df.select(
        "node",
        size.alias("size"),
        depth.alias("depth"),
        F.col("amount").alias("total"),
        *extra_columns,
    )


def _propagate_to_ancestor(df: DataFrame, ancestor: str, links: int) -> DataFrame:
    return df.where(F.isnotnull(ancestor)).selectExpr(
        f"{ancestor} AS node", "size", f"depth + {links} AS depth", "total"
    )


def _merge_node_totals(dfs: list[DataFrame], *extra_aggregates: Column) -> DataFrame:
    aggregates = (
        F.sum("size").alias("size"),
        F.max("depth").alias("depth"),
        F.sum("total").alias("total"),
    )
    return union_by_name(dfs).groupBy("node").agg(*aggregates, *extra_aggregates)


def _aggregate_cycles(cycle_nodes_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Compute each cycle node's totals over its entire cycle and all trees attached to that cycle."""
    subtree_totals_df = _merge_node_totals(
        [
            _init_node_totals(cycle_nodes_df),
            _propagate_to_ancestor(trees_df, "parent", 1),
        ]
    )
    members_df = _with_cycle_position(cycle_nodes_df).join(subtree_totals_df, "node")
    cycle_totals_df = aggregate_per_key(
        members_df,
        ["leader"],
        F.count("*").alias("length"),
        F.sum("size").alias("size"),
        F.sum("total").alias("total"),
    )
    members_df = checkpoint_to_shared_dir(
        members_df.drop("size", "total").join(cycle_totals_df, "leader")
    )
    # The path from a tree to the node `back` positions behind it covers almost the whole cycle. Beyond the
    # tree's own depth the cycle alone gives a longer path, so the explode yields no more rows than there are nodes.
    depths_df = (
        members_df.withColumn(
            "back", F.expr("explode(sequence(1L, least(depth + 1, length)))")
        )
        .groupBy("leader", F.expr("(steps + back) % length AS steps"))
        .agg(F.expr("max(depth + length - back) AS depth"))
    )
    return (
        members_df.drop("depth")
        .join(depths_df, ["leader", "steps"])
        .select(*trees_df.columns)
    )


def _with_cycle_position(cycle_nodes_df: DataFrame) -> DataFrame:
    """Add each cycle's minimum node as its `leader`, and the number of `steps` from each node to that leader."""
    state_df = cycle_nodes_df.withColumns(
        {
            "ahead": F.col("parent"),
            "leader": F.col("node"),
            "steps": F.lit(0).cast("long"),
        }
    )
    stride = 1
    while True:
        pointers_df = state_df.selectExpr(
            "node AS ahead",
            "ahead AS further",
            "leader AS rival",
            "steps AS rival_steps",
        )
        state_df = checkpoint_to_shared_dir(
            state_df.join(pointers_df, "ahead").selectExpr(
                *cycle_nodes_df.columns,
                "further AS ahead",
                "least(leader, rival) AS leader",
                f"IF(rival < leader, rival_steps + {stride}, steps) AS steps",
                "rival < leader AS changed",
            )
        )
        stride *= 2
        if state_df.where("changed").isEmpty():
            return state_df.drop("ahead", "changed")
