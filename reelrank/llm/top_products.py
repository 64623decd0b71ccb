"""Exact top-k search by inner product over integer vectors.

Queries are taken in batches of bounded size. Each task multiplies a batch with its own
candidates tile by tile and keeps a short list per query; the lists are then merged in a
tree, first within groups of tasks, then over all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the tasks at a time; with the vectors' length it bounds the broadcast.
QUERY_BATCH = 16_384
#: Queries and candidates per matrix product.
_TILE = 1024
#: Marks a query's own row.
_SELF = np.iinfo(np.int64).min
#: Lists that the first merging step takes together.
_FAN_IN = 32


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, ids and scores of each row's k highest scores; ties go to the smaller id."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
        row, column = np.nonzero(scores >= least)
    else:
        row, column = (x.ravel() for x in np.indices(scores.shape))
    found = scores[row, column]
    order = np.lexsort((ids[column], -found, row))
    row, column, found = row[order], column[order], found[order]
    first = np.searchsorted(row, np.arange(scores.shape[0]))
    keep = np.arange(len(row)) - first[row] < k
    return row[keep], ids[column[keep]], found[keep]


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point where every sum fits its 53 bits."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if bound < 2.0**53:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return queries @ candidates.T


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                 vector_column: str = "vector") -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner product.

    ``vectors`` holds ids and ``array<long>`` vectors; rows whose vector is null, empty or
    holds nulls take no part. Only vectors of equal length are compared, and a row is never
    a candidate for a query with its own id. Scores must fit 64 bits. Returns ``query_id``,
    ``rank`` (from 1), the candidate's id and ``score``.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector_column].alias("vector"),
                           is_query.alias("asks"))
            .filter((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())))
    queries = rows.filter("asks").select("id", "vector")
    batches = max(1, -(-queries.count() // QUERY_BATCH))
    schema = "query_id long, vec_id long, score long, task int"

    def lists(batch: int) -> DataFrame:
        asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch).toPandas()
        tiles = [(int(n), part["id"].to_numpy()[at:at + _TILE],
                  np.stack(part["vector"].iloc[at:at + _TILE]).astype(np.int64))
                 for n, part in asked.groupby(asked["vector"].str.len()) for at in range(0, len(part), _TILE)]
        shared = spark.sparkContext.broadcast(tiles)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
            task = -1
            for frame in frames:
                if frame.empty:
                    continue
                task = int(frame["task"].iloc[0])
                sizes = frame["vector"].str.len()
                for tile, (size, asking, matrix) in enumerate(shared.value):
                    part = frame[sizes == size]
                    for at in range(0, len(part), _TILE):
                        ids = part["id"].iloc[at:at + _TILE].to_numpy()
                        scores = _products(matrix, np.stack(part["vector"].iloc[at:at + _TILE]).astype(np.int64))
                        scores[asking[:, None] == ids[None, :]] = _SELF
                        best[tile] = _merged(best.get(tile), best_of(scores, ids, k), k)
            for tile, (row, ids, scores) in best.items():
                real = scores > _SELF
                yield pd.DataFrame({"query_id": shared.value[tile][1][row[real]], "vec_id": ids[real],
                                    "score": scores[real], "task": task})

        return rows.select("id", "vector", F.spark_partition_id().alias("task")).mapInPandas(run, schema)

    found = reduce(DataFrame.unionAll, [lists(batch) for batch in range(batches)])
    order = [F.desc("score"), F.asc("vec_id")]
    group = (F.col("task") / _FAN_IN).cast("int")
    part = Window.partitionBy("query_id", group).orderBy(*order)
    merged = found.withColumn("place", F.row_number().over(part)).filter(F.col("place") <= k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (merged.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))


def _merged(old, new, k: int):
    """Two sets of per-query lists as one."""
    if old is None:
        return new
    row, ids, scores = (np.concatenate(x) for x in zip(old, new))
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], ids[keep], scores[keep]


def fixed_point(vector: Column, factor: int = 1024) -> Column:
    """Each component x as floor(factor * x); null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))
