"""Resolve the root of each node in parent-child chains of any depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, struct, when

from cotejo.operators.relational import union_all
from cotejo.storage import materialize


def find_roots(links_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow each ``node``'s parent ``link`` to its root within the same ``scope``.

    ``links_df`` has one row per node. Returns ``scope``, ``node``, ``root``, ``depth`` and ``dangling``,
    which indicates whether the root links to a missing node. The last three are null for
    nodes that lead into a cycle.

    Uses pointer jumping: each iteration replaces a node's known ancestor with that ancestor's ancestor, so a
    chain of length n takes log n iterations. Resolved nodes are removed from the working set. If an iteration
    resolves no nodes, all remaining nodes lead into cycles. Each iteration is materialized to shared storage,
    which truncates lineage and limits recomputation after an executor loss to one iteration.
    """
    join_keys = [*scope, "ancestor"]
    nodes_df = materialize(links_df, "links")
    parents_df = nodes_df.select(
        *scope, col("node").alias("link"), lit(True).alias("has_parent")
    )
    is_root = isnull("has_parent")
    state_df = nodes_df.join(parents_df, [*scope, "link"], "left").select(
        *scope,
        "node",
        when(is_root, col("node")).otherwise(col("link")).alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        when(is_root, isnotnull("link")).alias("dangling"),
    )

    is_resolved = isnotnull("dangling")
    resolved_dfs = []
    while True:
        state_df = materialize(state_df, "chains")
        resolved_dfs.append(state_df.filter(is_resolved))
        n_resolved, n_unresolved = state_df.agg(
            count_if(is_resolved), count_if(~is_resolved)
        ).first()
        if not (n_resolved and n_unresolved):
            break
        ancestors_df = union_all([*resolved_dfs[:-1], state_df]).select(
            *scope,
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "dangling").alias("next"),
        )
        state_df = (
            state_df.filter(~is_resolved)
            .join(ancestors_df, join_keys)
            .select(
                *scope,
                "node",
                "next.ancestor",
                (col("depth") + col("next.depth")).alias("depth"),
                "next.dangling",
            )
        )

    roots_df = union_all(resolved_dfs).select(
        *scope, "node", col("ancestor").alias("root"), "depth", "dangling"
    )
    return union_all([roots_df, state_df.filter(~is_resolved).select(*scope, "node")])
