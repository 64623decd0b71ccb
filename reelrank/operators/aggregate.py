"""Per-movie rating totals and means.

Totals are kept as (count, sum) pairs: they merge by addition, so Spark computes
them with a partial aggregation on each map task before the shuffle (a movie that
holds a tenth of all ratings shuffles one partial row per task, not its rows), and
incremental jobs can add the totals of new files to stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import numeric


def rating_totals(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """One row per non-NULL key: rating_count (non-NULL ratings), rating_sum, mean_rating.

    Every row counts (repeats, re-ratings, off-grid values). mean_rating is NULL
    when a key has only NULL ratings.
    """
    return (ratings.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("rating").alias("rating_count"),
                 F.sum("rating").alias("rating_sum"))
            .select(key, "rating_count", "rating_sum",
                    F.try_divide("rating_sum", "rating_count").alias("mean_rating")))


def rated_means(ratings: DataFrame) -> DataFrame:
    """movie_id, mean_rating and rating_count for movies with at least one non-NULL rating."""
    return rating_totals(ratings).where(F.col("rating_count") > 0)


def decimal_totals(ratings: DataFrame, scale: int = 4) -> DataFrame:
    """Per movie: rating_count and rating_units, the exact sum of ratings in 10^-scale units."""
    return (ratings.where(F.col("movie_id").isNotNull())
            .select("movie_id", numeric.to_units("rating", scale).alias("units"))
            .groupBy("movie_id")
            .agg(F.count("units").alias("rating_count"), F.sum("units").alias("rating_units")))


def merge_decimal_totals(*totals: DataFrame) -> DataFrame:
    union = totals[0].select("movie_id", "rating_count", "rating_units")
    for t in totals[1:]:
        union = union.unionByName(t.select("movie_id", "rating_count", "rating_units"))
    return (union.groupBy("movie_id")
            .agg(F.sum("rating_count").alias("rating_count"),
                 F.sum("rating_units").alias("rating_units")))


def decimal_means(totals: DataFrame, scale: int = 4) -> DataFrame:
    """movie_id, rating_count, mean_rating DECIMAL(6,4) for movies with a rating."""
    return (totals.where(F.col("rating_count") > 0)
            .select("movie_id", "rating_count",
                    numeric.exact_mean_decimal("rating_units", "rating_count", scale)
                    .alias("mean_rating")))
