"""File jobs: convert, inspect and export, over the catalogue and rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.plans.ranking import top_movies
from reelrank.session import fresh_work_path
from reelrank.sources import files
from reelrank.sources.tables import table_path

TABLES = ["movies", "ratings", "movie_lines", "rating_lines"]


def parquet_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as CSV and return it parsed back by a standard CSV reader.

    Padding, tabs, commas, quotes and non-ASCII text survive; NULL is an empty field.
    """
    out = out_dir or fresh_work_path(spark, "movies-csv")
    files.parquet_to_csv(spark, table_path(data_dir, "movies"), out)
    # A quoted title may hold a line break.
    return files.read_csv(spark, out, schemas.MOVIES, options={"multiLine": "true"})


def file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored column names, types and nullability of the four tables (footers only)."""
    return files.file_columns(spark, [table_path(data_dir, t) for t in TABLES])


def export_top_movies_csv(spark: SparkSession, data_dir: str, n: int = 3, out_path: str | None = None,
                          **filters) -> DataFrame:
    """Rank, then write the result as one UTF-8 CSV file with CR LF line ends.

    Returns the written lines (line_no from 1; line 1 is the header).
    """
    ranked = top_movies(spark, data_dir, n, **filters)
    text_cols = ["genre", "title", "year", "rating"]
    lines = files.csv_lines(ranked, text_cols, [F.col("genre").asc(), F.col("rank").asc()])
    path = out_path or fresh_work_path(spark, "top-movies-csv") + ".csv"
    files.write_single_text(lines, path, "\r\n")
    return lines.select(F.col("line_no").cast("int").alias("line_no"), "line")
