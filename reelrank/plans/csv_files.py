"""Jobs that start from the two CSV source files: land them, rank them into a new CSV, and
run the ranking as SQL over named stages.

The catalogue is read with quoted line breaks, so each of its files is one task; the
ratings have no text and are split freely.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions.text import GENRE_SEPARATOR, TITLE_YEAR_PATTERN
from reelrank.operators.filters import RankFilters
from reelrank.operators.ranking import check_limit, movie_order, rank_within
from reelrank.plans import mart
from reelrank.plans.ranking import rank_movies
from reelrank.session import fresh_work_path, materialize
from reelrank.sources import files

# Landing keeps empty text apart from NULL: only an unquoted empty field is NULL. The
# reader tells them apart when its NULL mark is a text that no field holds.
KEEP_EMPTY_TEXT = {"nullValue": "\u0000"}


@dataclass(frozen=True)
class SourceFormat:
    """How the source files are written; an empty field is NULL."""

    sep: str = ","
    encoding: str = "UTF-8"
    genre_separator: str = GENRE_SEPARATOR


@dataclass(frozen=True)
class OutputFormat:
    """How the ranking is written."""

    sep: str = ","
    encoding: str = "UTF-8"
    header: tuple[str, str, str, str] = ("genre", "title", "year", "rating")
    decimals: int = 2


def read_movies_csv(spark: SparkSession, path: str, source: SourceFormat = SourceFormat(),
                    options: dict | None = None) -> DataFrame:
    return files.read_csv(spark, path, schemas.MOVIES, source.sep, source.encoding,
                          options={"multiLine": "true", **(options or {})})


def read_ratings_csv(spark: SparkSession, path: str, source: SourceFormat = SourceFormat()) -> DataFrame:
    return files.read_csv(spark, path, schemas.RATINGS, source.sep, source.encoding)


def land_movies_csv(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Replace the landed catalogue with the rows of a CSV file: id, movie_id, title, genres."""
    root = warehouse or fresh_work_path(spark, "warehouse")
    movies = read_movies_csv(spark, path, options=KEEP_EMPTY_TEXT)
    return mart.land(mart.landing_movies(movies), posixpath.join(root, "lnd_movie"))


def land_ratings_csv(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Replace the landed ratings with the rows of a CSV file, ratings in fixed point."""
    root = warehouse or fresh_work_path(spark, "warehouse")
    return mart.land(mart.landing_ratings(read_ratings_csv(spark, path)), posixpath.join(root, "lnd_rating"))


def rank_csv_files(spark: SparkSession, movies_path: str, ratings_path: str, out_path: str | None = None,
                   n: int = 0, filters: RankFilters | None = None, source: SourceFormat = SourceFormat(),
                   output: OutputFormat = OutputFormat()) -> DataFrame:
    """Rank the movies of two CSV files per genre (``n`` each, 0 = all) and write the result as CSV.

    The result is a new folder of files in order of genre and rank, each with the header.
    Returns the written rows, read back.
    """
    ranked = rank_movies(read_movies_csv(spark, movies_path, source), read_ratings_csv(spark, ratings_path, source),
                         n, filters, output_decimals=output.decimals, genre_separator=source.genre_separator)
    path = out_path or fresh_work_path(spark, "ranking-csv")
    (ranked.orderBy("genre", "rank").select("genre", "title", "year", "rating").toDF(*output.header)
     .write.mode("errorifexists")
     .options(**{**files.CSV_WRITE_OPTIONS, "sep": output.sep, "encoding": output.encoding}).csv(path))
    return files.read_csv(spark, path, "genre string, title string, year int, rating double",
                          output.sep, output.encoding, options={"multiLine": "true"})


# What the report and the stages need of the ratings, per movie id and for those without one.
RATING_TOTALS = """
    SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM lnd_ratings GROUP BY movie_id"""

# The ranking's stages between the two landed sources and the limit, each a view under its name.
STAGE_STATEMENTS = {
    "aggregated_avg_ratings": """
        SELECT movie_id, mean_rating FROM {totals} WHERE movie_id IS NOT NULL AND mean_rating IS NOT NULL""",
    "normalized_movies": """
        SELECT movie_id, title, explode(split(genres, '[|]', -1)) AS genre FROM lnd_movies""",
    "cleaned_movies": """
        SELECT * FROM (
          SELECT movie_id, trim(BOTH ' ' FROM regexp_extract(title, :title_year, 1)) AS title,
                 try_cast(nullif(regexp_extract(title, :title_year, 2), '') AS INT) AS year,
                 trim(BOTH ' ' FROM genre) AS genre
          FROM normalized_movies)
        WHERE year IS NOT NULL AND title <> '' AND genre NOT IN ('', :no_genre)""",
    "filtered_movies": """
        SELECT * FROM cleaned_movies
        WHERE (:year_from = 0 OR year >= :year_from) AND (:year_to = 0 OR year <= :year_to)
          AND (:genres = '' OR genre RLIKE :genres) AND (:title = '' OR title RLIKE :title)""",
    "enriched_movies": """
        SELECT f.*, a.mean_rating FROM filtered_movies f JOIN aggregated_avg_ratings a ON f.movie_id = a.movie_id""",
}


def ranking_stages(spark: SparkSession, movies_path: str, ratings_path: str, n: int = 1,
                   genres: str = "Action|Comedy|Horror|Children|Animation", year_from: int = 1989,
                   year_to: int = 1999, title: str = "") -> DataFrame:
    """Run the ranking over two CSV files stage by stage and report what each stage keeps.

    Every stage stays behind as a temporary view for later SQL: lnd_ratings, lnd_movies,
    those of ``STAGE_STATEMENTS`` and top_n_movies. Returns stage, rows and distinct movies.
    Filters that are 0 or '' are off. The ratings are read once: their totals, one row per movie,
    are stored for the later stages and the report.
    """
    read_ratings_csv(spark, ratings_path).createOrReplaceTempView("lnd_ratings")
    read_movies_csv(spark, movies_path).createOrReplaceTempView("lnd_movies")
    args = {"title_year": TITLE_YEAR_PATTERN, "no_genre": schemas.NO_GENRE, "genres": genres or "",
            "title": title or "", "year_from": int(year_from or 0), "year_to": int(year_to or 0)}
    totals = materialize(spark.sql(RATING_TOTALS))
    for name, statement in STAGE_STATEMENTS.items():
        (spark.sql(statement, args={k: v for k, v in args.items() if f":{k}" in statement}, totals=totals)
         .createOrReplaceTempView(name))
    (rank_within(spark.table("enriched_movies"), ["genre"], movie_order("mean_rating"), check_limit(n))
     .createOrReplaceTempView("top_n_movies"))
    ratings = totals.agg(F.coalesce(F.sum("ratings"), F.lit(0)).alias("rows"), F.count("movie_id").alias("movies"))
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("movie_id").alias("movies"))
              .select(F.lit(name).alias("stage"), "rows", "movies")
              for name in ("lnd_movies", *STAGE_STATEMENTS, "top_n_movies")]
    return reduce(DataFrame.unionAll, counts, ratings.select(F.lit("lnd_ratings").alias("stage"), "rows", "movies"))
