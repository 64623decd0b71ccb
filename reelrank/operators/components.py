"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.storage import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``edges`` (a, b: long) to one row per node that has an edge: node, component.

    ``component`` is the smallest node reachable. In each round every node joins the
    neighbour (or itself) that comes first in a random order of that round, and edges move
    to the joined nodes, until none is left. The order makes the node count shrink by a
    constant factor on average, also along chains. No edge, node or component leaves the
    executors; each round's tables are stored, so a lost executor costs one round.
    Loops (a = b), repeated and reversed edges are allowed; an empty input gives no rows.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return (df.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .distinct())

    left = stored(tidy(edges), f"{name}-edges")
    joined: list[DataFrame] = []
    while not left.isEmpty():
        turn = F.lit(len(joined))

        def first(column: str):
            return F.struct(F.xxhash64(turn, F.col(column)).alias("order"), F.col(column).alias("node"))

        both = left.select("a", "b").union(left.select("b", "a"))
        best = (both.groupBy(F.col("a").alias("node")).agg(F.min(first("b")).alias("best"))
                .select("node", F.least(first("node"), "best")["node"].alias("to")))
        best = stored(best, f"{name}-joined")
        left = stored(tidy(
            left.join(best.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a")
            .join(best.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))), f"{name}-edges")
        joined.append(best)
    if not joined:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined[0]
    for step in joined[1:]:
        roots = (roots.join(step.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left")
                 .select("node", F.coalesce("next", "to").alias("to")))
    if len(joined) > 1:
        roots = stored(roots, f"{name}-roots")
    smallest = stored(roots.groupBy("to").agg(F.min("node").alias("component")), f"{name}-names")
    return roots.join(smallest, "to").select("node", "component")
