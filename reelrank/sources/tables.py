"""Readers for the catalogue, ratings and raw line tables.

The tables live as Parquet under a data folder, one file or folder per table
(``<folder>/movies.parquet`` and so on). Reading with the declared schema keeps
every column nullable and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base catalogue: movie_id, title, genres."""
    return read_table(spark, data_dir, "movies", schemas.MOVIES)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base ratings: user_id, movie_id, rating, rated_at."""
    return read_table(spark, data_dir, "ratings", schemas.RATINGS)


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the later catalogue files: file_name, line_no, line."""
    return read_table(spark, data_dir, "movie_lines", schemas.RAW_LINES)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the later rating files: file_name, line_no, line."""
    return read_table(spark, data_dir, "rating_lines", schemas.RAW_LINES)
