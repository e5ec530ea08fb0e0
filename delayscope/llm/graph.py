"""Connected components of a link table, by hooking and contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.operators.ordered import materialise


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Each round hooks every node to its smallest neighbour below it, follows
    the hooks to their roots and replaces the links by links between roots.
    Rounds grow with the logarithm of the longest chain of links. Each round
    is checkpointed, so a lost executor costs one round at most. A node linked
    only to itself is a component; repeated links and links with a null are ignored.
    """
    def oriented(df: DataFrame, x, y) -> DataFrame:
        return materialise(df.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                             .filter("a <> b").distinct())

    def followed(hooks: DataFrame) -> DataFrame:
        """Hooks of twice the length; `more` marks those that may not have reached their root."""
        up = hooks.select(F.col("a").alias("root"), F.col("root").alias("higher"))
        return materialise(hooks.join(up, "root", "left").select(
            "a", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("more")))

    rounds = []
    linked = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = oriented(linked, F.col(a), F.col(b))
    while not edges.isEmpty():
        hooks = followed(edges.groupBy("a").agg(F.min("b").alias("root")))
        while not hooks.filter("more").isEmpty():
            hooks = followed(hooks.select("a", "root"))
        rounds.append(hooks.select(F.col("a").alias("node"), F.col("root").alias("component")))
        above = hooks.select("a", F.col("root").alias("ra"))
        below = hooks.select(F.col("a").alias("b"), F.col("root").alias("rb"))
        edges = oriented(edges.join(above, "a", "left").join(below, "b", "left"),
                         F.coalesce("ra", "a"), F.coalesce("rb", "b"))
    # The roots of a round are nodes of the next one.
    labels = rounds.pop() if rounds else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while rounds:
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        labels = labels.unionByName(rounds.pop().join(up, "component", "left").select(
            "node", F.coalesce("higher", "component").alias("component")))
    roots = labels.select("component").unionByName(linked.filter(F.col(a) == F.col(b)).select(F.col(a).alias("component")))
    named = labels.unionByName(roots.select(F.col("component").alias("node"), "component"))
    return materialise(named.groupBy("node").agg(F.min("component").alias("component")))
