"""Declared schemas of the sources and stored tables.

Every input column is nullable: the raw files carry NULLs in any column, and a
declared schema (rather than inference) binds the CSV columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("genres", T.StringType(), True),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.LongType(), True),
])

RAW_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Header lines of the delivered CSV files, as written by the catalogue and rating exports.
MOVIES_CSV_HEADER = "movieId,title,genres"
RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp"

# The placeholder the catalogue uses when a movie has no genre.
NO_GENRE = "(no genres listed)"

# Mart limits: titles up to 255 and genres up to 30 characters (code points).
MART_TITLE_MAX = 255
MART_GENRE_MAX = 30

LANDING_MOVIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("genres", T.StringType(), True),
])

LANDING_RATINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("rating", T.DecimalType(6, 4), True),
    T.StructField("rated_at", T.LongType(), True),
])

MART = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("genre", T.StringType(), False),
    T.StructField("rating", T.DecimalType(6, 4), False),
])

RANKED = "genre STRING, rank INT, movie_id BIGINT, title STRING, year INT, rating DOUBLE"
