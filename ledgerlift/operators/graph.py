"""Groups of accounts linked through shared transactions.

Accounts are nodes; two accounts are linked when a transaction has lines on
both. Each transaction is first turned into a star (every account of the
transaction linked to the transaction's smallest account), which describes
the same components without emitting all pairs of a large transaction.

Components are then found with the alternating large-star / small-star
rounds of Kiveris et al. ("Connected Components in MapReduce and Beyond",
SoCC 2014): each round is a ``groupBy`` and a join over the edge list, the
edge list shrinks towards one star per component rooted at its smallest
account, and convergence takes O(log^2 n) rounds. Every round's edges are
written to the shared folder, which cuts the lineage so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.membership import materialize


def _edges_from_transactions(journal: DataFrame) -> tuple[DataFrame, DataFrame]:
    posted = (
        journal.where(F.col("transaction_id").isNotNull() & F.col("account_number").isNotNull())
        .select("transaction_id", F.col("account_number").alias("v"))
        .distinct()
    )
    roots = posted.groupBy("transaction_id").agg(F.min("v").alias("root"))
    edges = (
        posted.join(roots, "transaction_id")
        .where(F.col("v") != F.col("root"))
        .select(F.col("v").alias("u"), F.col("root").alias("v"))
        .distinct()
    )
    nodes = posted.select(F.col("v").alias("node")).distinct()
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(mins, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(mins, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        mins.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node of its component) for an undirected edge list ``u``, ``v``."""
    current = materialize(edges.select("u", "v"), "cc-edges")
    changed = True
    while changed:
        nxt = materialize(_small_star(_large_star(current)), "cc-edges")
        # Both lists hold distinct edges.
        changed = not (nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty())
        current = nxt
    # At convergence each component is a star around its smallest node.
    both = current.select("u", "v").unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
    label = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.join(label, nodes["node"] == label["u"], "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def account_link_components(journal: DataFrame) -> DataFrame:
    """Per account: the smallest account of its component and the component's size."""
    nodes, edges = _edges_from_transactions(journal)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("account_number"), "component", "component_size"
    )
