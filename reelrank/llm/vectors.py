"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one. A hash function projects them on a random normal
direction, adds a random shift and cuts the line into cells ``CELL`` wide; close vectors
often fall in the same cell. A table's bucket is the combination of several such cells.
Within a bucket the cosines of all pairs are computed exactly. The number of functions per
table grows with the logarithm of the number of vectors, so that buckets stay small, and
the number of tables follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.minhash import first_reachable
from reelrank.llm.tables import whole_groups
from reelrank.llm.words import mix
from reelrank.operators.components import connected_components
from reelrank.sources.storage import stored

CELL = 2.0
#: Unrelated vectors that a bucket holds on average.
BUCKET = 16
#: Larger buckets are compared in blocks of about so many vectors.
BLOCK = 1000


def same_cell_chance(distance: float) -> float:
    """Chance that two vectors at this distance share the cell of one hash function."""
    r = CELL / distance
    normal = 0.5 * (1 + math.erf(-r / math.sqrt(2)))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Hash functions per table and number of tables for so many vectors."""
    near, far = same_cell_chance(math.sqrt(max(2 - 2 * min_cosine, 1e-9))), same_cell_chance(math.sqrt(2))
    functions = max(1, math.ceil(math.log(max(vectors / BUCKET, 1)) / -math.log(far)))
    return functions, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near**functions)))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _buckets(functions: int, tables: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["vector"].str.len()
            for size in np.unique(sizes):
                part = frame[sizes == size].reset_index(drop=True)
                random = np.random.default_rng([int(size), 17])
                lines = random.standard_normal((int(size), functions * tables))
                shifts = random.uniform(0, CELL, functions * tables)
                factors = random.integers(1, 1 << 63, functions, dtype=np.uint64) | np.uint64(1)
                cells = np.floor((_unit(np.stack(part["vector"]).astype(np.float64)) @ lines + shifts) / CELL)
                cells = cells.astype(np.int64).view(np.uint64).reshape(len(part), tables, functions)
                keys = mix((cells * factors).sum(axis=2, dtype=np.uint64) + np.uint64(size))
                keys = mix(keys + np.arange(tables, dtype=np.uint64))
                part["buckets"] = list(keys.view(np.int64))
                yield part
    return run


def _links(min_cosine: float):
    def compare(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Copies that each vector links with, and the first row reachable by links."""
        unit = _unit(np.stack(part["vector"]).astype(np.float64))
        keys = np.stack(part["buckets"])
        own, copies = part["own"].to_numpy(), part["copies"].to_numpy()
        near = unit @ unit.T >= min_cosine
        np.fill_diagonal(near, False)
        if part["blocks"].iloc[0] > 1 and part["cross"].iloc[0]:
            near &= own[:, None] != own[None, :]
        first, second = np.nonzero(near)
        # A pair that shares several tables counts in the first of them only.
        table = part["table"].iloc[0]
        for low in range(0, len(first), 1 << 18):
            a, b = first[low:low + (1 << 18)], second[low:low + (1 << 18)]
            seen = (keys[a, :table] == keys[b, :table]).any(axis=1)
            near[a[seen], b[seen]] = False
        return near @ copies, first_reachable(near)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "group"):
            group, ids = frame["group"].to_numpy(), frame["id"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]))
            found = []
            for low, high in zip(cuts[:-1], cuts[1:]):
                if high - low > 1:
                    linked, root = compare(frame.iloc[low:high])
                    has = np.flatnonzero(linked)
                    found.append((ids[low + has], linked[has], ids[low + root[has]]))
            if found:
                yield pd.DataFrame({"id": np.concatenate([f[0] for f in found]),
                                    "linked": np.concatenate([f[1] for f in found]),
                                    "root": np.concatenate([f[2] for f in found])})
    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.99,
                           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether it is that id). A pair at exactly ``min_cosine`` is found with a chance
    of ``recall``, closer pairs more surely; no pair below is linked. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do vectors of
    different lengths. Other columns are ignored.
    """
    rows = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector_column].alias("vector"))
    same = ["copy_a", "copy_b"]
    hashed = rows.select("id", "vector", *[F.when(usable(F.col("vector")), F.xxhash64(F.lit(i), "vector")).alias(name)
                                           for i, name in enumerate(same)])
    classes = stored(hashed.filter("copy_a is not null").groupBy(same)
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
                     "vector-classes")
    functions, tables = table_sizes(classes.count(), min_cosine, recall)
    filed = stored(classes.select("id", "copies", "vector").mapInPandas(
        _buckets(functions, tables),
        f"id long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, buckets array<long>"),
        "vector-buckets")
    large = stored(filed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
                   .filter(F.col("count") > 1)
                   .select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks")), "shared-buckets")
    placed = (filed.select("*", F.posexplode("buckets").alias("table", "bucket")).join(large, "bucket")
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("cross", F.col("own") != F.col("other"))
              .withColumn("group", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(placed.select("group", "id", "copies", "vector", "buckets", "table", "own", "blocks", "cross")
                   .repartition(partitions, "group").sortWithinPartitions("group", "id")
                   .mapInPandas(_links(min_cosine), "id long, linked long, root long"), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), "vectors")
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    named = stored(classes.select("id", "copies", *same).join(counts, "id", "left")
                   .join(components.withColumnRenamed("node", "id"), "id", "left")
                   .select(*same, (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "id").alias("component")), "named-vectors")
    component = F.coalesce("component", "id")
    return (hashed.drop("vector").join(named, same, "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
