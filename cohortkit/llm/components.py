"""Connected components of links between numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import stored


def follow_parents(parents: DataFrame) -> DataFrame:
    """The root of every node of a forest given as (node, parent) with one row per node.

    Roots are their own parents. Each pass doubles the distance that a node sees.
    """
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        jumped = stored(parents.join(above, "parent").select("node", F.col("next").alias("parent"),
                                                                  (F.col("next") != F.col("parent")).alias("moved")))
        moved = not jumped.where("moved").isEmpty()
        parents = jumped.select("node", "parent")
        if not moved:
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that it is connected with.

    In every pass each node joins its smallest neighbour below it, and links between joined nodes
    become links between their roots, until none is left. Links of a node with itself are ignored.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    left = stored(ordered)
    roots = stored(left.select(F.explode(F.array("a", "b")).alias("node")).distinct().select(
        "node", F.col("node").alias("root")))
    while not left.isEmpty():
        nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        joined = left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        forest = follow_parents(stored(nodes.join(joined, "node", "left").select(
            "node", F.coalesce("parent", "node").alias("parent"))))
        renamed = forest.select(F.col("node").alias("root"), "parent")
        roots = stored(roots.join(renamed, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")))
        left = move_links(left, forest)
    return roots


def join_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after ``links`` (a, b) have connected more nodes, which may be new.

    Only links between the groups are followed, so this costs less than to connect all nodes again.
    """
    between = links
    for end in ("a", "b"):
        between = between.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    merged = connected_components(between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    new = merged.join(roots, "node", "left_anti").select("node", F.col("node").alias("root"))
    renamed = merged.select(F.col("node").alias("root"), F.col("root").alias("least"))
    return stored(roots.unionByName(new).join(renamed, "root", "left").select("node", F.coalesce("least", "root").alias("root")))


def move_links(links: DataFrame, forest: DataFrame) -> DataFrame:
    """Links (a, b) between the roots that ``forest`` (node, parent) gives their ends; each once, none within a root."""
    a = forest.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
    b = forest.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
    ends = links.join(a, "a").join(b, "b")
    return stored(ends.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                       .where("a < b").distinct())
