"""Catalogue entries of the same film, found through their titles and alternative titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.operators.aggregate import rating_totals
from reelrank.operators.catalog import usable_movies
from reelrank.operators.components import connected_components
from reelrank.sources.storage import stored
from reelrank.sources.tables import read_movies, read_ratings

# An alternative title inside a title, as in "Seven (a.k.a. Se7en)"; group 1 is that title.
ALTERNATIVE_TITLE = r"(?i)\(a\.k\.a\. ([^)]*)\)"


def name_key(name: Column) -> Column:
    """A title for comparison: case-folded, single spaces, 'matrix, the' as 'the matrix'."""
    spaced = text.trim_spaces(F.regexp_replace(text.normalize_fold(name), " {2,}", " "))
    return F.regexp_replace(spaced, r"(?s)^(.*), the\z", "the $1")


def film_names(movies: DataFrame) -> DataFrame:
    """Every name of each movie (movie_id, title, year): movie_id, year, name. Empty names are left out."""
    title = F.col("title")
    names = F.concat(F.array(F.regexp_replace(title, ALTERNATIVE_TITLE, "")),
                     F.regexp_extract_all(title, F.lit(ALTERNATIVE_TITLE), F.lit(1)))
    return (movies.select("movie_id", "year", F.explode(names).alias("name"))
            .select("movie_id", "year", name_key(F.col("name")).alias("name"))
            .where(F.col("name") != ""))


def merge_same_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie with a usable title: its film, and the ratings pooled over the film's movies.

    Movies of one year that share a name are one film, also through a chain of movies.
    Every movie is linked to the smallest movie id with the same name, not to all of them,
    so a name that many movies share costs one link each. Ratings are summed per movie
    before they meet the catalogue. Columns: movie_id, film_id (the film's smallest
    movie_id), film_movies, film_ratings, film_mean (NULL without ratings).
    """
    movies = usable_movies(read_movies(spark, data_dir), genres=False)
    names = stored(film_names(movies), "film-names")
    first = names.groupBy("year", "name").agg(F.min("movie_id").alias("b"))
    links = names.join(first, ["year", "name"]).select(F.col("movie_id").alias("a"), "b")
    films = connected_components(links, "films").withColumnRenamed("node", "movie_id")
    members = stored(movies.select("movie_id").join(films, "movie_id", "left")
                     .select("movie_id", F.coalesce("component", "movie_id").alias("film_id")), "film-members")
    pooled = (members.join(rating_totals(read_ratings(spark, data_dir)), "movie_id", "left")
              .groupBy("film_id")
              .agg(F.count(F.lit(1)).alias("film_movies"),
                   F.coalesce(F.sum("rating_count"), F.lit(0)).alias("film_ratings"),
                   F.sum("rating_sum").alias("total"))
              .withColumn("film_mean", F.try_divide("total", "film_ratings")))
    return members.join(pooled, "film_id").select("movie_id", "film_id", "film_movies", "film_ratings", "film_mean")
