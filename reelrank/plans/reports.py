"""Summaries and data-quality reports over the catalogue and ratings.

Ratings are always reduced per movie (or per movie and value) before they meet
the catalogue, so the big side of every join is pre-aggregated and a movie holding
a large share of the ratings only contributes one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.operators import aggregate, catalog, dedup
from reelrank.schemas import MART_GENRE_MAX, MART_TITLE_MAX, NO_GENRE
from reelrank.sources.tables import read_movies, read_ratings

# Ratings after this instant (2100-01-01 UTC, epoch seconds) are treated as impossible.
FUTURE_EPOCH = 4102444800

# The rating grid: half stars from 0.5 to 5.0.
RATING_GRID = [x / 2 for x in range(1, 11)]


def _defect_counts(df: DataFrame, checks: list[tuple[str, Column]], label: str, value: str) -> DataFrame:
    """One aggregation pass computing every check, returned as one row per check."""
    aggs = [F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long").alias(name)
            for name, cond in checks]
    return _unpivot(df.agg(*aggs), [name for name, _ in checks], label, value)


def _unpivot(row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(label), F.col(n).cast("long").alias(value)) for n in names
    ])).alias("_c")).select(f"_c.{label}", f"_c.{value}")


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre of a kept movie: movies, rated_movies, ratings, mean_rating, mean_of_means."""
    totals = aggregate.rating_totals(read_ratings(spark, data_dir))
    rows = (catalog.movie_distinct_genre_rows(read_movies(spark, data_dir))
            .join(totals, "movie_id", "left"))
    return (rows.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.count(F.when(F.col("rating_count") > 0, 1)).alias("rated_movies"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).cast("long").alias("ratings"),
                 F.sum("rating_sum").alias("_sum"),
                 F.avg(F.when(F.col("rating_count") > 0, F.col("mean_rating"))).alias("mean_of_means"))
            .select("genre", "movies", "rated_movies", "ratings",
                    F.try_divide("_sum", "ratings").alias("mean_rating"), "mean_of_means"))


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and release year: movies, ratings (non-NULL), mean_rating."""
    totals = aggregate.rating_totals(read_ratings(spark, data_dir))
    rows = (catalog.movie_distinct_genre_rows(read_movies(spark, data_dir))
            .join(totals, "movie_id", "left"))
    return (rows.groupBy("genre", "year")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).cast("long").alias("ratings"),
                 F.sum("rating_sum").alias("_sum"))
            .select("genre", "year", "movies", "ratings",
                    F.try_divide("_sum", "ratings").alias("mean_rating")))


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (movie_id, rating value), both non-NULL; off-grid values get their own rows."""
    r = read_ratings(spark, data_dir)
    return (r.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
            .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rows")))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating_rows, ratings, distinct movies, mean_rating, first/last rated_at."""
    r = read_ratings(spark, data_dir).where(F.col("user_id").isNotNull())
    # Reduce to one row per (user, movie) first; the distinct movie count is then a
    # plain count, and a heavy user's rows are merged by partial aggregation.
    per_movie = (r.groupBy("user_id", "movie_id")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("n"),
                      F.sum("rating").alias("s"), F.min("rated_at").alias("lo"),
                      F.max("rated_at").alias("hi")))
    return (per_movie.groupBy("user_id")
            .agg(F.sum("rows").alias("rating_rows"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ratings"),
                 F.count("movie_id").alias("movies"),
                 F.sum("s").alias("_s"),
                 F.min("lo").alias("first_rated_at"), F.max("hi").alias("last_rated_at"))
            .select("user_id", "rating_rows", "ratings", "movies",
                    F.try_divide("_s", "ratings").alias("mean_rating"),
                    "first_rated_at", "last_rated_at"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: number and mean of the user's ratings of movies with that genre.

    Ratings meet the genres as they are: users rarely rate a movie twice, so grouping by
    user and movie first would shuffle nearly every rating for nothing.
    """
    r = read_ratings(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
    genres = catalog.movie_distinct_genre_rows(read_movies(spark, data_dir), need_title=False)
    return (r.join(genres, "movie_id")
            .groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_s"))
            .select("user_id", "genre", "ratings", (F.col("_s") / F.col("ratings")).alias("mean_rating")))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unordered pair of distinct genres listed on the same movie: the number of movies."""
    movies = read_movies(spark, data_dir)
    g = F.array_sort(text.distinct_genres("genres"))
    pairs = F.flatten(F.transform(
        g, lambda a, i: F.transform(F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
                                    lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (movies.select(F.explode(pairs).alias("p"))
            .groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("movies")))


def utc_month(seconds: str):
    """YYYY-MM in UTC of epoch seconds, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month (YYYY-MM) of rated_at in [0, 2100): rows, ratings, mean_rating, users."""
    r = read_ratings(spark, data_dir).where(
        (F.col("rated_at") >= 0) & (F.col("rated_at") < FUTURE_EPOCH))
    month = utc_month("rated_at")
    per_user = (r.groupBy(month.alias("month"), "user_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("n"),
                     F.sum("rating").alias("s")))
    return (per_user.groupBy("month")
            .agg(F.sum("rows").alias("rows"), F.sum("n").alias("ratings"),
                 F.sum("s").alias("_s"), F.count("user_id").alias("users"))
            .select("month", "rows", "ratings", F.try_divide("_s", "ratings").alias("mean_rating"),
                    "users"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of users' first rating (cohort) and number of months since: how many still rate.

    Only rows with a user and a rated_at in [0, 2100) count; months are UTC. A user's
    months are gathered in one value, which the calendar bounds.
    """
    r = read_ratings(spark, data_dir).where(
        F.col("user_id").isNotNull() & (F.col("rated_at") >= 0) & (F.col("rated_at") < FUTURE_EPOCH))
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    months = (r.groupBy("user_id").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months"))
              .select(F.array_min("months").alias("first"), F.explode("months").alias("month")))
    active = (months.groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every user of a cohort rates in its first month.
    cohort_users = F.max("active_users").over(Window.partitionBy("first"))
    return (active.withColumn("cohort_users", cohort_users)
            .select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
                    "months_since", "active_users", "cohort_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and UTC month of rated_at in [0, 2100) with ratings: the month's
    count and mean, and the running count and mean of all ratings up to and
    including that month, to spot films whose reception drifts.

    Ratings are reduced to (movie, month) totals first, so the running sums are a
    window over one movie's months only, however many ratings the movie has.
    """
    r = read_ratings(spark, data_dir).where(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
        & (F.col("rated_at") >= 0) & (F.col("rated_at") < FUTURE_EPOCH))
    month = utc_month("rated_at")
    monthly = (r.groupBy("movie_id", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_s")))
    upto = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("running_ratings", F.sum("ratings").over(upto))
            .withColumn("_rs", F.sum("_s").over(upto))
            .select("movie_id", "month", "ratings", (F.col("_s") / F.col("ratings")).alias("mean_rating"),
                    "running_ratings", (F.col("_rs") / F.col("running_ratings")).alias("running_mean")))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie with ratings: count, min, max, exact median, sample standard deviation.

    Computed from the per-movie histogram of rating values, so a movie with a
    huge number of ratings is never gathered in one place: the median is found
    from cumulative counts over its few distinct values.
    """
    r = read_ratings(spark, data_dir).where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    hist = r.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy("movie_id").orderBy("rating")
    whole = Window.partitionBy("movie_id")
    h = (hist.withColumn("upto", F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("n", F.sum("c").over(whole))
         .withColumn("mean", F.sum(F.col("c") * F.col("rating")).over(whole) / F.col("n")))
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    return (h.groupBy("movie_id")
            .agg(F.first("n").alias("ratings"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"),
                 F.min(F.when(F.col("upto") >= lo_pos, F.col("rating"))).alias("_lo"),
                 F.min(F.when(F.col("upto") >= hi_pos, F.col("rating"))).alias("_hi"),
                 F.sum(F.col("c") * (F.col("rating") - F.col("mean")) ** 2).alias("_m2"))
            .select("movie_id", "ratings", "min_rating", "max_rating",
                    ((F.col("_lo") + F.col("_hi")) / 2).alias("median_rating"),
                    F.when(F.col("ratings") > 1, F.sqrt(F.col("_m2") / (F.col("ratings") - 1)))
                    .alias("stddev_rating")))


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id of ratings that the catalogue lacks: rows, NULL ratings, first/last rated_at."""
    per_id = (read_ratings(spark, data_dir).where(F.col("movie_id").isNotNull())
              .groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("rating_rows"),
                   F.count(F.when(F.col("rating").isNull(), 1)).alias("null_ratings"),
                   F.min("rated_at").alias("first_rated_at"),
                   F.max("rated_at").alias("last_rated_at")))
    known = read_movies(spark, data_dir).select("movie_id")
    return per_id.join(known, "movie_id", "left_anti")


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows without any non-NULL rating, with their count of (NULL) rating rows."""
    per_id = (read_ratings(spark, data_dir).where(F.col("movie_id").isNotNull())
              .groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated")))
    return (read_movies(spark, data_dir).join(per_id, "movie_id", "left")
            .where(F.coalesce(F.col("rated"), F.lit(0)) == 0)
            .select("movie_id", "title", "genres",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rating_rows")))


def duplicate_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows delivered more than once (NULLs equal), with the number of copies."""
    return dedup.repeated_rows(read_ratings(spark, data_dir), dedup.RATING_COLUMNS, "copies")


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie, with the number of versions."""
    return dedup.latest_user_ratings(read_ratings(spark, data_dir))


def genre_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trimmed genre token: movies having it and total occurrences."""
    tokens = catalog.genre_tokens(read_movies(spark, data_dir))
    return (tokens.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("k"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("movies"), F.sum("k").alias("occurrences")))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw ratings, one row per check (zeros included)."""
    r = read_ratings(spark, data_dir)
    grid = F.col("rating").isin(*RATING_GRID)
    simple = _defect_counts(r, [
        ("null_user_id", F.col("user_id").isNull()),
        ("null_movie_id", F.col("movie_id").isNull()),
        ("null_rating", F.col("rating").isNull()),
        ("null_rated_at", F.col("rated_at").isNull()),
        ("off_grid_rating", F.col("rating").isNotNull() & ~grid),
        ("negative_rated_at", F.col("rated_at") < 0),
        ("future_rated_at", F.col("rated_at") >= FUTURE_EPOCH),
        ("total_rows", F.lit(True)),
    ], "check", "rows")
    per_id = (r.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("k")))
    unknown = (per_id.join(read_movies(spark, data_dir).select("movie_id"), "movie_id", "left_anti")
               .agg(F.coalesce(F.sum("k"), F.lit(0)).alias("unknown_movie")))
    repeats = (r.groupBy(*dedup.RATING_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
               .agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).alias("repeated_row")))
    return (simple.unionByName(_unpivot(unknown, ["unknown_movie"], "check", "rows"))
            .unionByName(_unpivot(repeats, ["repeated_row"], "check", "rows")))


def movies_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw catalogue, one row per check (zeros included)."""
    m = read_movies(spark, data_dir)
    trimmed = F.transform(text.genre_pieces("genres"), text.trim_spaces)
    usable = F.filter(trimmed, lambda g: (g != "") & (g != NO_GENRE))
    nonblank = F.filter(trimmed, lambda g: g != "")
    name = text.title_name("title")
    return _defect_counts(m, [
        ("null_title", F.col("title").isNull()),
        ("no_year", F.col("title").isNull() | text.title_year("title").isNull()
         | F.coalesce(name == "", F.lit(True))),
        ("title_over_255", F.length("title") > MART_TITLE_MAX),
        ("null_genres", F.col("genres").isNull()),
        ("placeholder_only", text.trim_spaces("genres") == NO_GENRE),
        ("no_usable_genre", usable.isNull() | (F.size(usable) == 0)),
        ("blank_token", F.exists(trimmed, lambda g: g == "")),
        ("repeated_token", F.size(F.array_distinct(nonblank)) < F.size(nonblank)),
        ("genre_over_30", F.exists(trimmed, lambda g: F.length(g) > MART_GENRE_MAX)),
        ("total_movies", F.lit(True)),
    ], "check", "movies")


def repeated_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of movie ids sharing a normalised title and year (likely the same film).

    title_key is the cleaned title in Unicode NFC, case-folded, with runs of spaces
    collapsed. The ids are gathered per key; keys are near-unique, so the lists
    stay small (a key shared by many ids is itself the finding).
    """
    usable = catalog.usable_movies(read_movies(spark, data_dir), genres=False)
    keyed = usable.select("movie_id", "year",
                          F.regexp_replace(text.normalize_fold(F.col("title")), " {2,}", " ")
                          .alias("title_key"))
    return (keyed.groupBy("title_key", "year")
            .agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
                 F.count(F.lit(1)).alias("movies"))
            .where(F.col("movies") >= 2))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "Column", "DataFrame", "SparkSession", "Window", "F", "T", "annotations"}]


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) for the reports, over views movies and ratings.

_KEPT_MOVIE_GENRES_SQL = r"""
clean_movies AS (
  SELECT movie_id,
         trim(regexp_extract(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z', 1), ' ') AS title,
         CAST(NULLIF(regexp_extract(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z', 2), '') AS INTEGER) AS year,
         genres
  FROM movies
),
kept AS (SELECT * FROM clean_movies WHERE year IS NOT NULL AND title <> ''),
movie_genres AS (
  SELECT DISTINCT k.movie_id, k.year, trim(g.genre, ' ') AS genre
  FROM kept k, unnest(string_split(k.genres, '|')) AS g(genre)
  WHERE trim(g.genre, ' ') <> '' AND trim(g.genre, ' ') <> '(no genres listed)'
),
totals AS (
  SELECT movie_id, count(rating) AS c, sum(rating) AS s FROM ratings
  WHERE movie_id IS NOT NULL GROUP BY movie_id
)
"""

# Genres of every catalogue movie, titles ignored.
_ANY_MOVIE_GENRES_SQL = """
any_genres AS (
  SELECT DISTINCT m.movie_id, trim(g.genre, ' ') AS genre
  FROM movies m, unnest(string_split(m.genres, '|')) AS g(genre)
  WHERE trim(g.genre, ' ') <> '' AND trim(g.genre, ' ') <> '(no genres listed)'
)
"""

GENRE_SUMMARY_SQL = f"""
WITH {_KEPT_MOVIE_GENRES_SQL}
SELECT genre, count(*) AS movies, count(CASE WHEN t.c > 0 THEN 1 END) AS rated_movies,
       coalesce(sum(t.c), 0) AS ratings, sum(t.s) / nullif(sum(t.c), 0) AS mean_rating,
       avg(CASE WHEN t.c > 0 THEN t.s / t.c END) AS mean_of_means
FROM movie_genres mg LEFT JOIN totals t USING (movie_id)
GROUP BY genre
"""

GENRE_YEAR_SUMMARY_SQL = f"""
WITH {_KEPT_MOVIE_GENRES_SQL}
SELECT genre, year, count(*) AS movies, coalesce(sum(t.c), 0) AS ratings,
       sum(t.s) / nullif(sum(t.c), 0) AS mean_rating
FROM movie_genres mg LEFT JOIN totals t USING (movie_id)
GROUP BY genre, year
"""

RATING_VALUE_COUNTS_SQL = """
SELECT movie_id, rating, count(*) AS rows FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id, rating
"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS rating_rows, count(rating) AS ratings, count(DISTINCT movie_id) AS movies,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_GENRE_PROFILE_SQL = f"""
WITH {_ANY_MOVIE_GENRES_SQL}
SELECT r.user_id, g.genre, count(*) AS ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN any_genres g USING (movie_id)
WHERE r.user_id IS NOT NULL AND r.rating IS NOT NULL
GROUP BY r.user_id, g.genre
"""

GENRE_PAIRS_SQL = f"""
WITH {_ANY_MOVIE_GENRES_SQL}
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM any_genres a JOIN any_genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""

USER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000)) AS month
  FROM ratings WHERE user_id IS NOT NULL AND rated_at >= 0 AND rated_at < 4102444800
),
cohorts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_users
"""

MONTHLY_RATINGS_SQL = """
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS rows,
       count(rating) AS ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS users
FROM ratings WHERE rated_at >= 0 AND rated_at < 4102444800
GROUP BY 1
"""

RATING_TREND_SQL = """
WITH monthly AS (
  SELECT movie_id, strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month,
         count(*) AS ratings, sum(rating) AS s
  FROM ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at >= 0 AND rated_at < 4102444800
  GROUP BY 1, 2)
SELECT movie_id, month, ratings, s / ratings AS mean_rating,
       sum(ratings) OVER w AS running_ratings, sum(s) OVER w / sum(ratings) OVER w AS running_mean
FROM monthly
WINDOW w AS (PARTITION BY movie_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RATING_SPREAD_SQL = """
SELECT movie_id, count(*) AS ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""

UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT r.movie_id, count(*) AS rating_rows, count(*) - count(r.rating) AS null_ratings,
       min(r.rated_at) AS first_rated_at, max(r.rated_at) AS last_rated_at
FROM ratings r WHERE r.movie_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY r.movie_id
"""

UNRATED_MOVIES_SQL = """
SELECT m.movie_id, m.title, m.genres,
       (SELECT count(*) FROM ratings r WHERE r.movie_id = m.movie_id) AS rating_rows
FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id AND r.rating IS NOT NULL)
"""

REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies FROM ratings
GROUP BY user_id, movie_id, rating, rated_at HAVING count(*) >= 2
"""

LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (coalesce(rated_at, -9223372036854775808), rated_at IS NOT NULL, rating)) AS rating,
       max(rated_at) AS rated_at, count(*) AS versions
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id, movie_id
"""

GENRE_TOKEN_USE_SQL = """
WITH tokens AS (
  SELECT m.movie_id, trim(g.genre, ' ') AS genre
  FROM movies m, unnest(string_split(m.genres, '|')) AS g(genre)
  WHERE trim(g.genre, ' ') <> ''
)
SELECT genre, count(DISTINCT movie_id) AS movies, count(*) AS occurrences FROM tokens GROUP BY genre
"""

RATINGS_DEFECTS_SQL = """
SELECT 'null_user_id' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS rows FROM ratings
UNION ALL SELECT 'null_movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM ratings
UNION ALL SELECT 'unknown_movie', count(*) FILTER (
    WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) FROM ratings
UNION ALL SELECT 'off_grid_rating', count(*) FILTER (
    WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM ratings
UNION ALL SELECT 'negative_rated_at', count(*) FILTER (WHERE rated_at < 0) FROM ratings
UNION ALL SELECT 'future_rated_at', count(*) FILTER (WHERE rated_at >= 4102444800) FROM ratings
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings)
    - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings))
UNION ALL SELECT 'total_rows', count(*) FROM ratings
"""

CATALOGUE_DEFECTS_SQL = r"""
WITH m AS (
  SELECT title, genres,
         list_transform(string_split(genres, '|'), lambda x: trim(x, ' ')) AS toks,
         CASE WHEN regexp_matches(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z')
              THEN trim(regexp_extract(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z', 1), ' ') END AS name
  FROM movies
), t AS (
  SELECT *, list_filter(toks, lambda x: x <> '') AS nonblank,
         list_filter(toks, lambda x: x <> '' AND x <> '(no genres listed)') AS usable FROM m
)
SELECT 'null_title' AS "check", count(*) FILTER (WHERE title IS NULL) AS movies FROM t
UNION ALL SELECT 'no_year', count(*) FILTER (WHERE name IS NULL OR name = '') FROM t
UNION ALL SELECT 'title_over_255', count(*) FILTER (WHERE length(title) > 255) FROM t
UNION ALL SELECT 'null_genres', count(*) FILTER (WHERE genres IS NULL) FROM t
UNION ALL SELECT 'placeholder_only', count(*) FILTER (WHERE trim(genres, ' ') = '(no genres listed)') FROM t
UNION ALL SELECT 'no_usable_genre', count(*) FILTER (WHERE usable IS NULL OR len(usable) = 0) FROM t
UNION ALL SELECT 'blank_token', count(*) FILTER (WHERE list_contains(toks, '')) FROM t
UNION ALL SELECT 'repeated_token', count(*) FILTER (WHERE len(list_distinct(nonblank)) < len(nonblank)) FROM t
UNION ALL SELECT 'genre_over_30', count(*) FILTER (WHERE len(list_filter(toks, lambda x: length(x) > 30)) > 0) FROM t
UNION ALL SELECT 'total_movies', count(*) FROM t
"""
