"""Graph walks over catalog edges, as iterated DataFrame joins.

Every walk is a loop of join + aggregate rounds; the number of rounds
follows the graph's diameter or path length (logarithmically for
components), never its size.  Each round's result is written as a table in
the shared work folder, which keeps lineage short and means a lost
executor only recomputes the current round; the stop test then scans that
materialised result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeplan.session import stage


def _cut(df: DataFrame) -> DataFrame:
    return stage(df, "graph")


def undirected(edges: DataFrame, group: Sequence[str], a: str = "a", b: str = "b") -> DataFrame:
    """Both directions of every edge, self-loops and duplicates removed."""
    fwd = edges.select(*group, F.col(a).alias("src"), F.col(b).alias("dst"))
    back = edges.select(*group, F.col(b).alias("src"), F.col(a).alias("dst"))
    return fwd.unionByName(back).filter(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame, group: list[str]) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(*group, F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy(*group, "src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.filter(F.col("dst") > F.col("src"))
        .join(low, on=[*group, "src"])
        .select(*group, F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, group: list[str]) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    both = edges.unionByName(edges.select(*group, F.col("dst").alias("src"), F.col("src").alias("dst")))
    smaller = both.filter(F.col("dst") < F.col("src"))
    low = smaller.groupBy(*group, "src").agg(F.min("dst").alias("m"))
    spokes = smaller.join(low, on=[*group, "src"]).select(*group, F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = low.select(*group, "src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).filter(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame, group: list[str]) -> tuple:
    """Count and combined hash of an edge set, to tell whether a round changed it."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64(*group, "src", "dst")), F.sum(F.hash(*group, "src", "dst"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Label every node with the smallest node name reachable from it (within its group).

    ``nodes`` has ``group + [node]``; ``edges`` has ``group + [src, dst]``.
    Alternating large-star and small-star steps (Kiveris et al., 2014)
    contract each component into a star around its smallest node in a
    logarithmic number of rounds, where label propagation needs as many
    rounds as the component's diameter.  Each round is written once to the
    shared work folder; the loop stops when a round leaves the edge set
    unchanged.
    """
    group = list(group)
    current = _cut(edges.select(*group, "src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    before, after = None, _fingerprint(current, group)
    while before != after:
        current = _cut(_small_star(_large_star(current, group), group))
        before, after = after, _fingerprint(current, group)
    # In the final star every non-root node points at its root.
    roots = current.groupBy(*group, F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    return (
        nodes.select(*group, "node")
        .distinct()
        .join(roots, on=[*group, "node"], how="left")
        .select(*group, "node", F.coalesce(F.col("label"), F.col("node")).alias("label"))
    )


def _expand(frontier: DataFrame, edges: DataFrame, reached: DataFrame, group: list[str], step: int) -> DataFrame:
    key = [*group, "source", "node"]
    return (
        frontier.join(edges.withColumnRenamed("src", "node"), on=[*group, "node"])
        .select(*group, "source", F.col("dst").alias("node"))
        .distinct()
        .join(reached.select(*key), on=key, how="left_anti")
        .withColumn("dist", F.lit(step))
    )


def _walk(start: DataFrame, edges: DataFrame, group: list[str], first_step: int, levels_per_step: int) -> DataFrame:
    """Breadth-first levels, ``levels_per_step`` of them planned together and written once."""
    reached = start
    frontier = start
    step = first_step
    while True:
        batch_reached = reached
        levels = []
        for _ in range(levels_per_step):
            nxt = _expand(frontier, edges, batch_reached, group, step)
            levels.append(nxt)
            batch_reached = batch_reached.unionByName(nxt)
            frontier = nxt
            step += 1
        new = levels[0]
        for lv in levels[1:]:
            new = new.unionByName(lv)
        new = _cut(new)
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        frontier = new.filter(F.col("dist") == step - 1)
        if frontier.isEmpty():
            break
    return reached


def shortest_paths(
    seeds: DataFrame, edges: DataFrame, group: Sequence[str], levels_per_step: int = 3
) -> DataFrame:
    """Fewest hops from every seed ``source`` to every node it reaches.

    ``seeds`` has ``group + [source, node]`` at distance 0; ``edges`` has
    ``group + [src, dst]``.  Breadth-first: each level extends the newest
    frontier by one edge and keeps pairs not reached before.
    """
    group = list(group)
    edges = _cut(edges)
    start = _cut(seeds.select(*group, "source", "node").distinct().withColumn("dist", F.lit(0)))
    return _walk(start, edges, group, 1, levels_per_step)


def reach_from_edges(edges: DataFrame, group: Sequence[str], levels_per_step: int = 3) -> DataFrame:
    """All (source, node, dist) joined by a directed path of length >= 1, with its shortest length.

    A node reaching itself through a cycle is listed with the cycle length.
    """
    group = list(group)
    edges = _cut(edges)
    start = _cut(
        edges.select(*group, F.col("src").alias("source"), F.col("dst").alias("node")).distinct().withColumn("dist", F.lit(1))
    )
    return _walk(start, edges, group, 2, levels_per_step)
