"""Connected components of a distributed edge list.

Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014)
until the edge list stays the same. A step is an aggregation, which combines
before its shuffle, and a join against one row per node, so the edges of a
hub node can be split between tasks. Each round is written to the shared
folder and the round before it is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import Stage


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them."""
    if larger_only:
        pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = pairs.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Tells whether a round changed anything: the number of edges and two sums of their hashes."""
    row = edges.agg(
        F.count(F.lit(1)),
        F.bit_xor(F.xxhash64("a", "b")),
        F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 31))),
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of the edges ``a``, ``b``.

    ``component`` is the smallest node that links reach. Nodes may be numbers
    or strings. Edges with a null end are ignored; loops and repeated edges
    change nothing. No edges give no rows.
    """
    stage = Stage(edges.sparkSession, "components")
    given = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct()
    current = stage.write(given)
    state = _state(current)
    while state[0]:
        following = stage.write(_towards_smallest(_towards_smallest(current, True), False))
        after = _state(following)
        stage.drop(current)
        current = following
        if after == state:
            break
        state = after
    # Every component is now a star around its smallest node.
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
