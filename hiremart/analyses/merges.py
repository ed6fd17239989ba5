"""Transitive resolution of candidate merges, for chains where one hop does not reach the surviving record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hiremart.operators.chains import resolve_roots


def merge_chain_closure(merges: DataFrame) -> DataFrame:
    """Return each merged record's final survivor and hop count. Both are null if the chain reaches a cycle."""
    edges = merges.selectExpr("new_candidate_id AS node", "old_candidate_id AS parent")
    return resolve_roots(edges).selectExpr(
        "node AS new_candidate_id",
        "parent AS old_candidate_id",
        "root AS final_candidate_id",
        "int(hops) AS hops",
        "hops IS NULL AS in_loop",
        "hops <=> 1 AS one_hop_is_enough",
    )
