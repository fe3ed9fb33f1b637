"""Iterative graph algorithms on a membership (bipartite) graph.

A graph in which two nodes are linked when they belong to the same group
(people credited on the same film row) is kept as its membership table
``(group, node, weight)`` instead of as edges. Both algorithms below work on
that table directly, so a large group costs as many rows as it has members,
never members squared. Each iteration is a few joins and aggregations; the
state is saved under the shared checkpoint folder every iteration (see
:class:`Scratch`) so lineage stays short and a lost executor only costs the
current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.operators.scratch import Scratch


def components_of_edges(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: the smallest node id reachable.

    ``edges`` has columns ``a`` and ``b``; edges with a NULL end are ignored.
    Returns ``node`` and ``component``. Each round points every node at its
    smallest neighbour, follows the pointers to their end by doubling, and
    keeps only the edges between different ends, so that rounds and doublings
    grow with the logarithm of the longest path. It runs until no edge is left.
    """
    scratch = Scratch(edges.sparkSession, "components")
    edges = scratch.save(edges.where("a is not null and b is not null").select("a", "b").distinct(), "edges")
    found = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = scratch.save(both.groupBy("a").agg(F.min("b").alias("b"))
                            .select(F.col("a").alias("node"), F.least("a", "b").alias("end")), "ends", rolling=True)
        while True:
            onward = ends.select(F.col("node").alias("end"), F.col("end").alias("onward"))
            jumped = scratch.save(ends.join(onward, "end").select("node", F.col("onward").alias("end"),
                                                                  (F.col("onward") != F.col("end")).alias("moved")), "ends", rolling=True)
            moved = not jumped.where("moved").isEmpty()
            ends = jumped.select("node", "end")
            if not moved:
                break
        if found is None:
            found = ends.select("node", F.col("end").alias("component"))
        else:
            step = ends.select(F.col("node").alias("component"), "end")
            found = found.join(step, "component", "left").select("node", F.coalesce("end", "component").alias("component"))
        found = scratch.save(found, "found")
        start, target = (ends.select(F.col("node").alias(side), F.col("end").alias(f"{side}_end")) for side in "ab")
        edges = scratch.save(edges.join(start, "a").join(target, "b").where("a_end <> b_end")
                             .select(F.col("a_end").alias("a"), F.col("b_end").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return found
        scratch.release(keep_last=1)


def connected_components(members: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id reachable through shared groups.

    ``members`` has columns ``group`` and ``node``. Returns ``node``,
    ``component`` and ``size`` (nodes in the component). Nodes of a group are
    linked through its smallest node, never as pairs.
    """
    first = members.groupBy("group").agg(F.min("node").alias("a"))
    labels = components_of_edges(members.join(first, "group").select("a", F.col("node").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def pagerank_by_membership(members: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                           max_iterations: int = 500, check_every: int = 5) -> DataFrame:
    """PageRank over the undirected graph where w(a, b) = total weight of groups holding a and b.

    ``members`` has ``group``, ``node`` and ``weight`` (how many times the
    group occurs; each node at most once per group). With ``k`` the size of a
    group, a node's total link weight is W(p) = sum of weight * (k - 1) over
    its groups, and the rank flowing into p is
    sum over groups g of p: weight_g * (S_g - r(p) / W(p)), where
    S_g = sum over nodes q of g of r(q) / W(q).

    Nodes without links spread their rank evenly, like the teleport term, so
    the ranks are proportional to the solution of x = (1 - d) / n + d * inflow(x)
    and are obtained by iterating that and normalising to sum 1 (no per-round
    total of dangling rank is needed). Every iteration is saved; every
    ``check_every`` iterations the loop stops if the L1 change of the last
    one is below ``tolerance``. Returns ``node`` and ``rank``.
    """
    scratch = Scratch(members.sparkSession, "pagerank")
    members = members.select("group", "node", "weight")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("k"))
    members = scratch.save(members.join(sizes, "group"), "members")
    nodes = scratch.save(members.groupBy("node").agg(F.sum(F.col("weight") * (F.col("k") - 1)).alias("W")), "nodes")
    n = nodes.count()
    base = (1.0 - damping) / n
    ranks = nodes.select("node", "W", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("_prev"))

    def step(current: DataFrame) -> DataFrame:
        share = F.when(F.col("W") > 0, F.col("rank") / F.col("W")).otherwise(F.lit(0.0))
        per_node = current.select("node", share.alias("share"))
        group_sum = members.join(per_node, "node").groupBy("group").agg(F.sum("share").alias("S"))
        inflow = (
            members.join(group_sum, "group").join(per_node, "node")
            .groupBy("node").agg(F.sum(F.col("weight") * (F.col("S") - F.col("share"))).alias("inflow"))
        )
        return current.select("node", "W", F.col("rank").alias("_prev")).join(inflow, "node", "left").select(
            "node", "W", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"), "_prev")

    for iteration in range(1, max_iterations + 1):
        ranks = scratch.save(step(ranks), "ranks", rolling=True)
        scratch.release(keep_last=2)
        if iteration % check_every == 0:
            delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_prev")))).first()[0]
            if delta is None or delta < tolerance:
                break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")
    total = ranks.agg(F.sum("rank").alias("t")).scalar()
    return ranks.select("node", (F.col("rank") / total).alias("rank"))
