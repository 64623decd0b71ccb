"""Read the mart from a relational database in parallel slices.

Spark's JDBC source splits a numeric column's range into ``num_partitions``
slices and issues one ``WHERE lo <= col < hi`` query per slice, so the rows are
fetched by many tasks at once. The bounds come from one small aggregate query
that runs inside the database. Only the columns the ranking needs are selected,
and Spark pushes simple filters (the year range) into each slice's query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.mart import MART_COLUMNS, rank_mart


def read_jdbc_sliced(spark: SparkSession, url: str, table: str, column: str = "id",
                     num_partitions: int = 64, properties: dict | None = None,
                     fetch_size: int = 10000) -> DataFrame:
    """``table`` read in ``num_partitions`` slices of ``column``'s value range."""
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
                           properties=props)


def read_mart_jdbc(spark: SparkSession, url: str, table: str = "movie_mart", n: int = 3,
                   genres: str = "", year_from: int = 0, year_to: int = 0, title: str = "",
                   num_partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """The per-genre ranking over a mart table kept in a database (columns id,
    movie_id, title, year, genre, rating), fetched in parallel slices of ``id``."""
    mart = read_jdbc_sliced(spark, url, table, "id", num_partitions, properties)
    return rank_mart(spark, mart.select(*MART_COLUMNS), n, genres, year_from, year_to, title)
