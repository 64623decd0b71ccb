"""Refreshes that rewrite only what changed, and marts that survive failed checks and writes."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows
from reelrank import schemas
from reelrank.sources.storage import PartitionedTable

MOVIES = [(1, "One (2001)", "Drama"), (2, "Two (2002)", "Comedy|50% Off=x"), (3, "Three (2003)", "Comedy"),
          (4, "Four (2004)", "2001")]
RATINGS = [(7, 1, 3.0, 5), (7, 2, 4.0, 5), (8, 3, 2.0, 5), (8, 4, 1.5, 5)]
HEADER = "userId,movieId,rating,timestamp"


def delivered(spark, name: str, *lines: str):
    rows = [(name, i, line) for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def means(stored) -> dict:
    return {(r["movie_id"], r["genre"]): float(r["rating"]) for r in stored.read().collect()}


def test_partitions_of_an_empty_table(spark, scratch_dir):
    table = PartitionedTable(spark, os.path.join(scratch_dir, "t"), "genre", "genre string, n int")
    assert table.read().collect() == [] and not table.exists()
    table.publish(spark.createDataFrame([], "genre string, n int"))
    table.publish(spark.createDataFrame([("a/b", 1), ("é", 2)], "genre string, n int"), ["a/b"])
    table.publish(spark.createDataFrame([("é", 3)], "genre string, n int"), ["é", "a/b"])
    assert_same_rows([tuple(r) for r in table.read().select("genre", "n").collect()], [("é", 3)])
