"""What later deliveries change: the versions of each catalogue entry and the rows of the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import aggregate
from reelrank.plans import mart
from reelrank.plans.delivery import current_catalog, current_ratings
from reelrank.session import fresh_work_path
from reelrank.sources import lines as L
from reelrank.sources.storage import VersionedTable
from reelrank.sources.tables import read_movie_lines, read_movies, read_rating_lines, read_ratings


def catalog_versions(movies: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Every version of each movie's title and genres with the days it was valid.

    The base row is valid from the start (NULL). Each delivery day then offers its last line
    of a movie, which starts a version if it differs from what was valid before. Empty text
    counts as NULL.
    """
    def known(column: str):
        return F.when(F.col(column) != "", F.col(column)).alias(column)

    day = F.date_from_unix_date(F.floor(L.delivery_day_start(F.col("file_name"), "catalog_") / 86400).cast("int"))
    last_line = F.max(F.struct("file_name", "line_no", known("title"), known("genres"))).alias("last")
    delivered = (parsed_lines.groupBy("movie_id", day.alias("valid_from")).agg(last_line)
                 .select("movie_id", "last.title", "last.genres", "valid_from"))
    base = movies.select("movie_id", known("title"), known("genres"), F.lit(None).cast("date").alias("valid_from"))
    # A movie has at most one candidate a day. One that starts no version equals the version
    # before it, so comparing neighbours is enough.
    in_time = Window.partitionBy("movie_id").orderBy(F.col("valid_from").asc_nulls_first())
    text = F.struct("title", "genres")
    return (base.unionByName(delivered).withColumn("_before", F.lag(text).over(in_time))
            .where(F.col("_before").isNull() | ~text.eqNullSafe(F.col("_before")))
            .select("movie_id", F.row_number().over(in_time).alias("version"), "title", "genres", "valid_from",
                    F.lead("valid_from").over(in_time).alias("valid_to")))


def catalog_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the catalogue's versions after all delivered files under ``root``; returns the table.

    The history follows from the files alone, so a rerun stores the same versions.
    """
    table = VersionedTable(spark, root or fresh_work_path(spark, "catalog-history"))
    table.publish(catalog_versions(read_movies(spark, data_dir), L.parse_movie_lines(read_movie_lines(spark, data_dir))))
    return table.read()


def mart_rows(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows a mart build writes, without ids and with a repeated genre of a movie once."""
    totals = aggregate.decimal_totals(mart.landing_ratings(ratings))
    kept, _ = mart.split_quarantine(mart.candidate_rows(movies, totals))
    return kept.select("movie_id", "genre", "title", "year", "rating").dropDuplicates(["movie_id", "genre"])


def mart_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows (movie_id, genre) that were added, removed or changed between two states of the mart."""
    values = ["title", "year", "rating"]
    before = old.select("movie_id", "genre", *[F.col(c).alias(f"old_{c}") for c in values])
    change = (F.when(F.col("old_title").isNull(), "added").when(F.col("title").isNull(), "removed")
              .when(F.struct(*values) != F.struct(*[f"old_{c}" for c in values]), "changed"))
    return (new.join(before, ["movie_id", "genre"], "full").withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("movie_id", "genre", "change", *values, *[f"old_{c}" for c in values]))


def mart_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store what the delivered catalogue and rating files change in the mart; returns the table."""
    movies, ratings = read_movies(spark, data_dir), read_ratings(spark, data_dir)
    new = mart_rows(current_catalog(spark, data_dir), current_ratings(ratings, read_rating_lines(spark, data_dir)))
    table = VersionedTable(spark, root or fresh_work_path(spark, "mart-changes"))
    table.publish(mart_differences(mart_rows(movies, ratings), new))
    return table.read()
