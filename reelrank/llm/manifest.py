"""A Merkle tree over the rows of a data set, with a proof for every row.

Rows are leaves; each source has a tree of its own, and the sources' roots are the leaves of
the tree that gives the data set's root. A node is the digest of up to 16 nodes below it. Who
knows the root can check any single row with the row's proof, without the rest of the data.

A leaf's place in its source, written in base 16, says where it hangs. The lowest digits are
grouped away one after the other, which nests 16 children in their parent, up to blocks of
``16**DIGITS`` leaves; the blocks are then the leaves of the next round. On the way back every
block meets the path above it and is unfolded into its leaves, each with the siblings on its
way to the root. No group ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import rank_within
from reelrank.sources.storage import stored

#: Base-16 digits of a place that are grouped away in one block.
DIGITS = 2
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) over the values, each as text after its size in bytes and a colon, null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["hash"]), "")


def _nested(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, hash, item) as blocks: tree, block, hash, many, children.

    ``many`` says whether the tree has other nodes beside the children's parent or several
    children, so that the parent is a digest of its own and not just its only child.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    place = F.col("place")
    rows = nodes.select("tree", F.shiftright(place, 4 * DIGITS).alias("block"),
                        *[F.shiftright(place, 4 * i).bitwiseAND(15).alias(d) for i, d in enumerate(digits)],
                        "hash", "item").repartition("tree", "block")
    inner = ["hash", "item"]
    for i, digit in enumerate(digits):
        above = ["block", *digits[i + 1:]]
        many = F.size("children") > 1
        for part in above:
            many = many | (F.col(part) > 0)
        rows = (rows.groupBy("tree", *above).agg(F.array_sort(F.collect_list(F.struct(digit, *inner))).alias("children"))
                .withColumn("many", many)
                .withColumn("hash", F.when(F.col("many"), F.sha2(_joined(F.col("children")), 256))
                            .otherwise(F.col("children")[0]["hash"])))
        inner = ["hash", "many", "children"]
    return rows.select("tree", "block", *inner)


def _grown(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The stored blocks of each round, up to the one in which every tree is a single block."""
    rounds: list[DataFrame] = []
    while not rounds or not rounds[-1].filter("block > 0").isEmpty():
        if rounds:
            nodes = rounds[-1].select("tree", F.col("block").alias("place"), "hash", F.struct("block").alias("item"))
        rounds.append(stored(_nested(nodes), f"{name}-blocks"))
    return rounds


def _unfolded(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes that ``rounds`` began with: tree, hash, item, path, crown.

    ``tops`` has one row per tree: the path above it and a crown that all its nodes get.
    """
    met = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        # A block and the path above it come together in one group of two rows.
        nest = F.struct("many", "children")
        rows = (blocks.select("tree", "block", nest.alias("nest"))
                .unionByName(met.select("tree", "block", "path", "crown"), allowMissingColumns=True)
                .groupBy("tree", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("nest", "path", "crown")])
                .select("tree", "crown", "path", "nest.*"))
        for level in range(DIGITS):
            children, many, path = F.col("children"), F.col("many"), F.col("path")

            def placed(child: Column, i: Column) -> Column:
                sides = F.struct(_joined(F.slice(children, F.lit(1), i)).alias("left"),
                                 _joined(F.slice(children, i + 2, F.lit(16))).alias("right"))
                return F.struct(child.alias("node"), F.when(many, F.concat(F.array(sides), path)).otherwise(path)
                                .alias("path"))

            rows = (rows.select("tree", "crown", F.explode(F.transform(children, placed)).alias("found"))
                    .select("tree", "crown", "found.path", "found.node.*"))
        met = rows
        if blocks is not rounds[0]:
            met = rows.select("tree", "item.block", "path", "crown")
    return met


def prove_rows(rows: DataFrame, digest_column: str = "leaf", id_column: str = "doc_id", source_column: str = "source",
               carried: Sequence[str] = ()) -> DataFrame:
    """The tree over the digests of ``rows`` and each row's way to the root.

    In every source the leaves stand in order of the id (null first), then of the digest; the
    sources stand in order of their names, null first. Returns one row per row: the id, the
    digest, ``subroot`` (of the source), ``root``, ``path`` (siblings to the left and right, level by
    level, as joined digests) and the columns named in ``carried``. Repeated rows are leaves of
    their own. Other columns are ignored. An empty table has no root and gives no rows.
    """
    named = {f"carried{i}": rows[c] for i, c in enumerate(carried)}
    leaves = stored(rows.select(rows[source_column].cast("string").alias("tree"), rows[id_column].alias("id"),
                                rows[digest_column].alias("hash"), *[c.alias(n) for n, c in named.items()]), "leaves")
    order = [F.col("id").asc_nulls_first(), "hash"]
    placed = rank_within(leaves, ["tree"], order, rank_col="place", rank_type="long")
    rounds = _grown(placed.select("tree", (F.col("place") - 1).alias("place"), "hash", F.struct("id", *named).alias("item")),
                    "source")

    subroots = rounds[-1].select(F.col("tree").alias("source"), "hash")
    ordered = rank_within(subroots, [], [F.col("source").asc_nulls_first()], rank_col="place", rank_type="long")
    upper = _grown(ordered.select(F.lit(None).cast("string").alias("tree"), (F.col("place") - 1).alias("place"), "hash",
                                  F.struct("source").alias("item")), "root")
    top = upper[-1].select("tree", F.array().cast(_PATH).alias("path"), F.struct(F.col("hash").alias("root")).alias("crown"))
    tops = _unfolded(upper, top).select(F.col("item.source").alias("tree"), "path",
                                        F.struct(F.col("hash").alias("subroot"), "crown.root").alias("crown"))
    return _unfolded(rounds, tops).select(
        F.col("item.id").alias(id_column), F.col("hash").alias(digest_column), "crown.subroot", "crown.root", "path",
        *[F.col(f"item.{n}").alias(c) for n, c in zip(named, carried)])


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; any change to the row gives another one."""
    return F.reduce(path, leaf, lambda digest, side: F.sha2(F.concat(side["left"], digest, side["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), ""), 256)
