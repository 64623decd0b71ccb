"""Charts, bursts, markets and search suggestions: which movies draw ratings, when and where."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import trim_spaces
from reelrank.operators import aggregate, catalog
from reelrank.operators.ranking import rank_within
from reelrank.plans.reports import FUTURE_EPOCH
from reelrank.schemas import MART_TITLE_MAX
from reelrank.sources.tables import read_movies, read_ratings, read_table


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a movie, a value and a plausible time."""
    return ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
                         & (F.col("rated_at") >= 0) & (F.col("rated_at") < FUTURE_EPOCH))


def rating_bursts(spark: SparkSession, data_dir: str, min_ratings: int = 5, factor: float = 3) -> DataFrame:
    """Movies and UTC days with at least ``min_ratings`` ratings and ``factor`` times the usual number.

    Usual is the daily mean of the 28 days before. A row delivered twice counts once.
    ``mean_without`` is the movie's mean over all other days. Ratings are summed up per movie
    and day first, so a movie's window holds days and not ratings.
    """
    # Of equal rows, which share a rank, only the first has its row number as rank.
    own = Window.partitionBy("movie_id", "day", "user_id").orderBy("rated_at", "rating")
    once = (dated_ratings(read_ratings(spark, data_dir)).withColumn("day", F.floor(F.col("rated_at") / 86400))
            .withColumns({"number": F.row_number().over(own), "rank": F.rank().over(own)}).where("number = rank"))
    daily = (once.groupBy("movie_id", "day")
             .agg(F.count("*").alias("ratings"), F.sum("rating").alias("sum"),
                  F.count_if((F.col("number") == 1) & F.col("user_id").isNotNull()).alias("users")))
    movie = Window.partitionBy("movie_id")
    earlier = F.sum("ratings").over(movie.orderBy("day").rangeBetween(-28, -1))
    others = F.sum("ratings").over(movie) - F.col("ratings")
    return (daily.withColumns({"usual": F.coalesce(earlier, F.lit(0)) / 28.0,
                               "mean_without": F.try_divide(F.sum("sum").over(movie) - F.col("sum"), others)})
            .where((F.col("ratings") >= min_ratings) & (F.col("ratings") >= F.lit(factor) * F.col("usual")))
            .select("movie_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "ratings", "users", "usual",
                    (F.col("sum") / F.col("ratings")).alias("mean_rating"), "mean_without"))


RATING_BURSTS_SQL = """
WITH daily AS (
  SELECT movie_id, CAST(rated_at // 86400 AS INTEGER) AS day, count(*) AS ratings, count(DISTINCT user_id) AS users,
         sum(rating) AS total
  FROM (SELECT DISTINCT * FROM ratings)
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at >= 0 AND rated_at < 4102444800
  GROUP BY ALL
),
compared AS (
  SELECT d.*, coalesce((SELECT sum(e.ratings) FROM daily e
                        WHERE e.movie_id = d.movie_id AND e.day BETWEEN d.day - 28 AND d.day - 1), 0) / 28.0 AS usual
  FROM daily d
),
movies_total AS (SELECT movie_id, sum(ratings) AS n, sum(total) AS s FROM daily GROUP BY movie_id)
SELECT movie_id, DATE '1970-01-01' + day AS day, ratings, users, usual, total / ratings AS mean_rating,
       CASE WHEN n > ratings THEN (s - total) / (n - ratings) END AS mean_without
FROM compared JOIN movies_total USING (movie_id) WHERE ratings >= 5 AND ratings >= 3 * usual
"""


# Ratings per task where charts are counted.
CHART_ROWS = 1_000_000


def genre_chart_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each genre's monthly chart: the ``n`` movies (0 = all) with the most ratings in the month.

    Besides the place of the month before, it tells for how many months in a row a movie has been on
    the chart and its best place so far. Ratings are dealt by movie and month into tasks of about
    ``CHART_ROWS``, so more ratings mean more tasks and not larger ones.
    """
    ratings = read_ratings(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(ratings.count() / CHART_ROWS))
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    monthly = (dated_ratings(ratings).select("movie_id", (F.year(day) * 12 + F.month(day)).alias("number"), "rating")
               .repartition(tasks, "movie_id", "number").groupBy("movie_id", "number")
               .agg(F.count("*").alias("ratings"), (F.sum("rating") / F.count("*")).alias("mean"))
               # The join keeps these tasks, also where the catalogue is too large to be broadcast.
               .repartition(tasks, "movie_id"))
    genres = catalog.movie_distinct_genre_rows(read_movies(spark, data_dir), need_title=False)
    charts = rank_within(monthly.join(genres, "movie_id"), ["number", "genre"],
                         [F.desc("ratings"), F.desc("mean"), "movie_id"], n)
    month = F.date_format(F.make_date(F.floor((F.col("number") - 1) / 12).cast("int"), (F.col("number") - 1) % 12 + 1, F.lit(1)),
                          "yyyy-MM").alias("month")
    in_time = Window.partitionBy("genre", "movie_id").orderBy("number")
    stay = Window.partitionBy("genre", "movie_id", "stay").orderBy("number")
    return (charts.withColumn("stay", F.col("number") - F.row_number().over(in_time))
            .select(month, "genre", "rank", "movie_id", "ratings", F.lag("rank").over(stay).alias("previous_rank"),
                    F.row_number().over(stay).alias("months_on_chart"), F.min("rank").over(in_time).alias("best_rank")))


_CATALOGUE_GENRES_SQL = """
genres AS (
  SELECT DISTINCT movie_id, trim(token, ' ') AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS token FROM movies)
  WHERE trim(token, ' ') NOT IN ('', '(no genres listed)')
)"""

MONTHLY_CHARTS_SQL = f"""
WITH {_CATALOGUE_GENRES_SQL},
monthly AS (
  SELECT movie_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS month, count(*) AS ratings, avg(rating) AS mean
  FROM ratings WHERE rating IS NOT NULL AND rated_at >= 0 AND rated_at < 4102444800 GROUP BY ALL
),
charts AS (
  SELECT month, genre, movie_id, ratings,
         row_number() OVER (PARTITION BY month, genre ORDER BY ratings DESC, mean DESC, movie_id) AS place
  FROM monthly JOIN genres USING (movie_id) QUALIFY place <= 10
)
SELECT strftime(c.month, '%Y-%m') AS month, c.genre, c.place AS rank, c.movie_id, c.ratings, p.place AS previous_rank,
       date_diff('month', (SELECT max(s.month) FROM charts s WHERE s.genre = c.genre AND s.movie_id = c.movie_id
                             AND s.month <= c.month AND NOT EXISTS (
                               SELECT 1 FROM charts b WHERE b.genre = s.genre AND b.movie_id = s.movie_id
                                 AND b.month = s.month - INTERVAL 1 MONTH)), c.month) + 1 AS months_on_chart,
       min(c.place) OVER (PARTITION BY c.genre, c.movie_id ORDER BY c.month) AS best_rank
FROM charts c LEFT JOIN charts p
  ON p.genre = c.genre AND p.movie_id = c.movie_id AND p.month = c.month - INTERVAL 1 MONTH
"""


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue size and ratings by release country, language and genre, with all subtotals.

    NULL in one of the three columns stands for any value. A movie counts once in each row whose
    genre it has and for which one of its releases has both country and language; rows with
    neither need no release.
    """
    country, language = trim_spaces(F.upper("country")), trim_spaces(F.lower("language"))
    codes = read_table(spark, data_dir, "releases").select(
        "movie_id", F.when(country != "", country).alias("country"), F.when(language != "", language).alias("language"))
    any_code = F.lit(None).cast("string")

    def pair(first, second):
        return F.struct(first.alias("country"), second.alias("language"))

    places = codes.select("movie_id", F.explode(F.array(
        pair(F.col("country"), F.col("language")), pair(F.col("country"), any_code), pair(any_code, F.col("language"))))
        .alias("place")).select("movie_id", "place.*").where("country IS NOT NULL OR language IS NOT NULL").distinct()
    movies = read_movies(spark, data_dir)
    totals = aggregate.rating_totals(read_ratings(spark, data_dir)).select("movie_id", "rating_count", "rating_sum")
    everywhere = movies.select("movie_id", any_code.alias("country"), any_code.alias("language"))
    genres = (catalog.movie_distinct_genre_rows(movies, need_title=False)
              .unionByName(movies.select("movie_id", any_code.alias("genre"))))
    covered = (genres.join(totals, "movie_id", "left")
               .join(everywhere.unionByName(places.join(movies, "movie_id", "left_semi")), "movie_id"))
    return (covered.groupBy("country", "language", "genre")
            .agg(F.count("*").alias("movies"), F.count_if(F.col("rating_count") > 0).alias("rated_movies"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).alias("ratings"), F.sum("rating_sum").alias("sum"))
            .withColumn("mean_rating", F.try_divide("sum", "ratings")).drop("sum"))


MARKETS_SQL = f"""
WITH {_CATALOGUE_GENRES_SQL},
codes AS (
  SELECT DISTINCT movie_id, nullif(upper(trim(country, ' ')), '') AS country, nullif(lower(trim(language, ' ')), '') AS language
  FROM releases
),
places AS (
  SELECT movie_id, NULL AS country, NULL AS language FROM movies
  UNION SELECT movie_id, country, language FROM codes WHERE country IS NOT NULL AND language IS NOT NULL
  UNION SELECT movie_id, country, NULL FROM codes WHERE country IS NOT NULL
  UNION SELECT movie_id, NULL, language FROM codes WHERE language IS NOT NULL
),
kinds AS (SELECT movie_id, genre FROM genres UNION ALL SELECT movie_id, NULL FROM movies),
totals AS (SELECT movie_id, count(rating) AS n, sum(rating) AS s FROM ratings GROUP BY movie_id)
SELECT country, language, genre, count(*) AS movies, count(*) FILTER (n > 0) AS rated_movies,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings, sum(s) / nullif(sum(n), 0) AS mean_rating
FROM places JOIN kinds USING (movie_id) LEFT JOIN totals USING (movie_id) GROUP BY ALL
"""


def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def title_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every beginning of a title, the ``k`` most-rated movies whose titles start with it.

    Titles are compared in lower case and composed Unicode form; shown as they are. Titles over
    the mart's length are left out. Every task keeps only its own best ``k`` per beginning, so
    a common first letter stays small.
    """
    composed = F.pandas_udf(_composed, "string")
    totals = aggregate.rating_totals(read_ratings(spark, data_dir)).select("movie_id", "rating_count")
    titles = (catalog.usable_movies(read_movies(spark, data_dir), genres=False)
              .where(F.length("title") <= MART_TITLE_MAX).join(totals, "movie_id", "left")
              .withColumns({"text": composed(F.lower("title")), "n": F.coalesce("rating_count", F.lit(0))}))
    typed = titles.select("movie_id", "title", "year", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("text")), lambda i: F.substring(F.col("text"), F.lit(1), i))).alias("typed"))
    return (rank_within(typed, ["typed"], [F.desc("n"), "title", "movie_id"], k)
            .select("typed", "rank", "movie_id", "title", "year"))


TITLE_BEGINNINGS_SQL = r"""
WITH titles AS (
  SELECT movie_id, trim(regexp_extract(title, '(?s)^(.*) +\(([0-9]{4})\) *$', 1), ' ') AS name,
         CAST(nullif(regexp_extract(title, '(?s)^(.*) +\(([0-9]{4})\) *$', 2), '') AS INTEGER) AS year
  FROM movies
),
known AS (
  SELECT t.*, nfc_normalize(lower(name)) AS text, (SELECT count(rating) FROM ratings r WHERE r.movie_id = t.movie_id) AS n
  FROM titles t WHERE year IS NOT NULL AND name <> '' AND length(name) <= 255
),
typed AS (SELECT *, unnest(range(1, length(text) + 1)) AS size FROM known)
SELECT substring(text, 1, size) AS typed, row_number() OVER (
         PARTITION BY substring(text, 1, size) ORDER BY n DESC, name, movie_id) AS rank, movie_id, name AS title, year
FROM typed QUALIFY rank <= 5
"""
