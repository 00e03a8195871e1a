"""Connected components of a large, sparse graph as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.frames import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` with a link to its component's `root`, given links as columns `a` and `b`.

    In every round each node moves to the neighbour (or itself) with the most links, or of
    those the first in a random order drawn anew; links within one place then vanish. Stars
    take one round, and even long chains shrink by a constant share a round. All tables are
    staged in the shared folder; none is collected.
    """
    links = stage(links.where("a <> b").distinct(), "components")
    found, rounds = None, 0
    while found is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rounds += 1
        ranks = both.groupBy(F.col("a").alias("node")).agg((-F.count("*")).alias("fewest")).select(
            "node", F.struct("fewest", F.xxhash64("node", F.lit(rounds)).alias("drawn"), "node").alias("rank"))
        ranks = stage(ranks, "components")
        near = both.join(ranks.select(F.col("node").alias("b"), "rank"), "b").select("a", "rank")
        own = ranks.select(F.col("node").alias("a"), "rank")
        move = stage(near.union(own).groupBy(F.col("a").alias("node")).agg(F.min("rank")["node"].alias("root")), "components")
        links = stage(relabel(links, move).where("a <> b").distinct(), "components")
        found = move if found is None else then(found, move)
    return stage(found, "components")


def relabel(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The links with each end replaced by its root, where it has one."""
    to = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"to_{c}"))
    moved = links.join(to("a"), "a", "left").join(to("b"), "b", "left")
    a, b = F.coalesce("to_a", "a"), F.coalesce("to_b", "b")
    return moved.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def then(first: DataFrame, later: DataFrame) -> DataFrame:
    """Roots after a second map has moved some of the first one's roots, and new nodes."""
    step = later.select(F.col("node").alias("root"), F.col("root").alias("next"))
    moved = first.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return moved.union(later.join(first.select("node"), "node", "left_anti"))
