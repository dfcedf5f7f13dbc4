"""Connected groups of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystone.llm.storage import BROADCAST_ROWS
from keystone.session import reliable_checkpoint

ROWS_PER_TASK = 500_000


def connected_groups(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node on an edge that is not its own root; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its smallest lower neighbour
    first to the nodes above it, then to the nodes below it. The number of rounds grows with
    the logarithm of the longest path, and only minima are gathered per node, so a node with
    very many edges stays cheap. Each round is kept in the shared folder.

    Edges with a NULL end and edges from a node to itself link nothing. No edges: no rows.
    """
    pairs = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"),
                          (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("_whole"))
                  .where("_whole and node != root").select("node", "root").distinct())
    pairs = reliable_checkpoint(pairs)
    before, state = None, _state(pairs)
    while state != before and state[0]:
        # Small tables go to every executor and into few tasks; both follow the size measured last.
        small = F.broadcast if state[0] <= BROADCAST_ROWS else lambda df: df
        tasks = max(8, state[0] // ROWS_PER_TASK)
        above = pairs.alias("p").join(small(_lowest(pairs)).alias("l"), F.col("p.root") == F.col("l.node"), "left")
        above = above.select("p.node", F.coalesce("l.low", "p.root").alias("root"))
        lowest = _lowest(above)
        below = above.join(small(lowest), "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = reliable_checkpoint(below.union(lowest).distinct().coalesce(tasks))
        before, state = state, _state(pairs)
    return pairs


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each node's smallest lower neighbour."""
    return pairs.groupBy("node").agg(F.min("root").alias("low"))


def _state(pairs: DataFrame) -> tuple:
    """Number of pairs, and digests that are equal for equal sets of pairs."""
    mixed = F.xxhash64("node", "root")
    return tuple(pairs.agg(F.count("*"), F.coalesce(F.bit_xor(mixed), F.lit(0)),
                           F.coalesce(F.sum(F.shiftrightunsigned(mixed, 20)), F.lit(0))).first())
