"""Ridge regression on group memberships, solved by conjugate gradients on Spark.

Every group has a measured value, explained as a common base plus the effects
of its members. The membership table is all there is of the equations: a step
sums the members' values per group and the groups' sums per member, so its
cost is a few joins of that table however many nodes there are, and no vector
is ever held in one place. The base is eliminated beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.operators.scratch import Scratch


def member_effects(members: DataFrame, values: DataFrame, tolerance: float = 1e-8, max_steps: int = 2000) -> DataFrame:
    """Effect of every member on the value of its groups: ``node, groups, effect``.

    ``members`` has ``group`` and ``node``, each pair once; ``values`` has
    ``group`` and ``value``, each group once, also groups without members.
    Effects b and a base a minimise the sum over groups of
    (value - a - sum of b over its members)^2 plus the sum of all b^2. They are
    unique, and each is returned with an error of at most ``tolerance``: no
    eigenvalue of the equations is below 1, so that the length of the residual
    bounds the error. Members of unknown groups and NULL nodes are ignored.
    """
    scratch = Scratch(members.sparkSession, "member-effects")
    members = scratch.save(members.where("node is not null").join(values, "group").select("group", "node", "value"), "members")
    n, mean = values.agg(F.count("value"), F.avg("value")).first()
    state = members.groupBy("node").agg(F.count(F.lit(1)).alias("groups"), F.sum(F.col("value") - F.lit(mean)).alias("residual"))
    if not n:
        return state.select("node", "groups", F.lit(0.0).alias("effect"))
    links = members.select("group", "node")
    # Dividing by the equations' diagonal makes frequent members converge as fast as rare ones.
    weight = F.col("groups") + 1
    state = scratch.save(state.select("node", "groups", F.lit(0.0).alias("effect"), "residual", (F.col("residual") / weight).alias("step")), "state", rolling=True)
    length, level = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("groups") * F.col("step"))).first()
    for _ in range(max_steps):
        if not length or length <= tolerance**2:
            return state.select("node", "groups", "effect")
        per_group = links.join(state.select("node", "step"), "node").groupBy("group").agg(F.sum("step").alias("total"))
        per_node = links.join(per_group, "group").groupBy("node").agg(F.sum("total").alias("total"))
        image = F.col("total") + F.col("step") - F.lit(level / n) * F.col("groups")
        state = scratch.save(state.join(per_node, "node").withColumn("image", image).drop("total"), "state", rolling=True)
        s = state.agg(
            F.sum(F.col("step") * F.col("image")).alias("curve"), F.sum(F.col("residual") ** 2 / weight).alias("rr"),
            F.sum(F.col("residual") * F.col("image") / weight).alias("ri"), F.sum(F.col("image") ** 2 / weight).alias("ii")).first()
        far = s["rr"] / s["curve"]
        turn = max(s["rr"] - 2 * far * s["ri"] + far**2 * s["ii"], 0) / s["rr"]
        residual = F.col("residual") - F.lit(far) * F.col("image")
        state = state.select(
            "node", "groups", (F.col("effect") + F.lit(far) * F.col("step")).alias("effect"), residual.alias("residual"),
            (residual / weight + F.lit(turn) * F.col("step")).alias("step"))
        length, level = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("groups") * F.col("step"))).first()
        scratch.release(keep_last=2)
    raise RuntimeError(f"no solution within {max_steps} steps")
