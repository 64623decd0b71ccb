"""The movie ranking jobs: best movies per genre and its variants.

Every job follows the same plan, written so that Catalyst gets the cheap order:

1. aggregate the ratings per movie first (partial aggregation before the shuffle;
   the result has one row per movie, far fewer than ratings),
2. clean the catalogue row by row (title/year split, genre tokens), apply the
   title and year filters before the genre explode and the genre filter after it,
3. join the two on movie_id (both sides are catalogue-sized),
4. rank per genre (``operators.ranking.rank_within``) and round for output.

Functions taking ``(spark, data_dir)`` read ``<data_dir>/movies.parquet`` and
``<data_dir>/ratings.parquet``; the others take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import round_half_up
from reelrank.functions.text import GENRE_SEPARATOR, trim_spaces
from reelrank.operators import aggregate, catalog
from reelrank.operators.dedup import latest_user_ratings as latest_ratings_of
from reelrank.operators.filters import RankFilters, apply_filters, genre_level, movie_level
from reelrank.operators.ranking import check_limit, movie_order, rank_within, ranked_list
from reelrank.sources.tables import read_movies, read_ratings, read_table

RANKED_COLUMNS = ["genre", "rank", "movie_id", "title", "year", "rating"]


def filtered_genre_rows(movies: DataFrame, filters: RankFilters | None = None,
                        genre_separator: str = GENRE_SEPARATOR) -> DataFrame:
    """Clean movie-genre rows that pass the filters: movie_id, title, year, genre."""
    f = filters or RankFilters()
    usable = apply_filters(catalog.usable_movies(movies, genre_separator=genre_separator), movie_level(f))
    rows = usable.select("movie_id", "title", "year", F.explode("genre_list").alias("genre"))
    return apply_filters(rows, genre_level(f))


def rank_movies(movies: DataFrame, ratings: DataFrame, n: int | None = 3,
                filters: RankFilters | None = None, rank_decimals: int | None = None,
                complete_rows_only: bool = False, output_decimals: int | None = 2,
                genre_separator: str = GENRE_SEPARATOR) -> DataFrame:
    """Best ``n`` movies per genre (0 = all) by mean rating.

    ``rank_decimals`` ranks on the mean rounded to that many places (near-ties then
    go to the newer movie); ``complete_rows_only`` drops rating rows with any NULL
    field before averaging. Columns: genre, rank, movie_id, title, year, rating.
    """
    if complete_rows_only:
        ratings = ratings.dropna(how="any")
    means = aggregate.rated_means(ratings).select("movie_id", "mean_rating")
    return rank_from_means(movies, means, n, filters, rank_decimals, output_decimals, genre_separator)


def rank_movies_from_totals(movies: DataFrame, totals: DataFrame, n: int | None = 3,
                            filters: RankFilters | None = None) -> DataFrame:
    """The ranking from stored per-movie totals (movie_id, rating_count, rating_sum)."""
    means = (totals.where(F.col("rating_count") > 0)
             .select("movie_id", (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating")))
    return rank_from_means(movies, means, n, filters)


def rank_from_means(movies: DataFrame, means: DataFrame, n: int | None = 3,
                    filters: RankFilters | None = None, rank_decimals: int | None = None,
                    output_decimals: int | None = 2, genre_separator: str = GENRE_SEPARATOR) -> DataFrame:
    """Join per-movie means (movie_id, mean_rating) to the clean catalogue and rank per genre."""
    n = check_limit(n)
    rows = filtered_genre_rows(movies, filters, genre_separator).join(means, "movie_id", "inner")
    score = "mean_rating"
    if rank_decimals is not None:
        rows = rows.withColumn("_score", round_half_up("mean_rating", rank_decimals))
        score = "_score"
    ranked = rank_within(rows, ["genre"], movie_order(score), n)
    rating = round_half_up("mean_rating", output_decimals) if output_decimals is not None \
        else F.col("mean_rating")
    return ranked.select("genre", "rank", "movie_id", "title", "year", rating.alias("rating"))


def top_movies(spark: SparkSession, data_dir: str, n: int = 3, genres: str = "",
               year_from: int = 0, year_to: int = 0, title: str = "") -> DataFrame:
    """Best-rated movies per genre from the raw catalogue and ratings.

    ``genres`` and ``title`` are case-sensitive regexes found anywhere ('' = off);
    ``year_from``/``year_to`` are inclusive (0 = off); ``n`` rows per genre (0 = all).
    Ordered by genre, then rank; rating is the mean rounded half up to 2 places.
    """
    f = RankFilters(genres=genres, year_from=year_from, year_to=year_to, title=title)
    return rank_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir), n, f) \
        .orderBy("genre", "rank")


# The flagship ranking as one SQL statement over the views ``movies`` and ``ratings``.
# Filter values are bound parameters (never pasted into the text), so patterns with
# quotes or apostrophes are safe. Character classes avoid backslashes in the SQL text.
TOP_MOVIES_STATEMENT = r"""
WITH means AS (
  SELECT movie_id, avg(rating) AS mean_rating
  FROM ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY movie_id
),
titled AS (
  SELECT movie_id, genres,
         regexp_extract(title, '(?s)^(.*?) +[(]([0-9]{4})[)] *(?!.)', 1) AS name,
         try_cast(nullif(regexp_extract(title, '(?s)^(.*?) +[(]([0-9]{4})[)] *(?!.)', 2), '') AS INT)
           AS year
  FROM movies
),
cleaned AS (
  SELECT movie_id, trim(BOTH ' ' FROM name) AS title, year, genres
  FROM titled
  WHERE year IS NOT NULL AND trim(BOTH ' ' FROM name) <> ''
    AND (:year_from = 0 OR year >= :year_from)
    AND (:year_to = 0 OR year <= :year_to)
),
genre_rows AS (
  SELECT c.movie_id, c.title, c.year, trim(BOTH ' ' FROM g) AS genre
  FROM cleaned c LATERAL VIEW explode(split(c.genres, '[|]', -1)) t AS g
),
kept AS (
  SELECT * FROM genre_rows
  WHERE genre <> '' AND genre <> '(no genres listed)'
    AND (:genres = '' OR genre RLIKE :genres)
    AND (:title = '' OR title RLIKE :title)
),
ranked AS (
  SELECT k.genre, k.movie_id, k.title, k.year, m.mean_rating,
         row_number() OVER (PARTITION BY k.genre
                            ORDER BY m.mean_rating DESC, k.year DESC, k.title ASC, k.movie_id ASC) AS rank
  FROM kept k JOIN means m ON k.movie_id = m.movie_id
)
SELECT genre, CAST(rank AS INT) AS rank, movie_id, title, year, round(mean_rating, 2) AS rating
FROM ranked
WHERE :n = 0 OR rank <= :n
"""


def top_movies_sql(spark: SparkSession, data_dir: str, n: int = 3, genres: str = "",
                   year_from: int = 0, year_to: int = 0, title: str = "") -> DataFrame:
    """The flagship ranking as one parameterised SQL statement over the views
    ``movies`` and ``ratings`` (registered here from ``data_dir``)."""
    n = check_limit(n)
    read_movies(spark, data_dir).createOrReplaceTempView("movies")
    read_ratings(spark, data_dir).createOrReplaceTempView("ratings")
    args = {"n": n, "genres": genres or "", "title": title or "",
            "year_from": int(year_from or 0), "year_to": int(year_to or 0)}
    return spark.sql(TOP_MOVIES_STATEMENT, args=args).orderBy("genre", "rank")


def top_movies_rounded(spark: SparkSession, data_dir: str, n: int = 3, genres: str = "",
                       year_from: int = 0, year_to: int = 0, title: str = "") -> DataFrame:
    """The row-loop reading of the ranking.

    Rating rows with any NULL field are dropped first; ``genres`` keeps genres that
    are substrings of its text; movies are ranked on the mean rounded to 2 places.
    """
    f = RankFilters(genres=genres, year_from=year_from, year_to=year_to, title=title,
                    genre_match="contained")
    return rank_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir), n, f,
                       rank_decimals=2, complete_rows_only=True).orderBy("genre", "rank")


def rank_movies_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated movie in every genre with its position, before any limit (mean unrounded)."""
    return (rank_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir), 0,
                        output_decimals=None)
            .withColumnRenamed("rating", "mean_rating"))


def genre_movie_lists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """One row per genre with its best ``n`` movies as an ordered list of
    (movie_id, title, year, rating).

    A list is one value, so ``n`` must be positive: gathering a whole genre into a
    single row would put an unbounded group into one task.
    """
    n = check_limit(n)
    if n == 0:
        raise ValueError("genre_movie_lists needs a positive n; use rank_movies_in_genre for all rows")
    ranked = rank_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir), n)
    return ranked_list(ranked, ["genre"], "rank", ["movie_id", "title", "year", "rating"], "movies")


def unpack_genre_lists(lists: DataFrame, n: int = 3) -> DataFrame:
    """The stored lists of ``genre_movie_lists`` as flat rows: the first ``n`` entries of each (0 = all)."""
    n = check_limit(n)
    entries = F.slice("movies", 1, n) if n else F.col("movies")
    return (lists.select("genre", F.posexplode(entries).alias("_place", "_movie"))
            .select("genre", (F.col("_place") + 1).cast("int").alias("position"), "_movie.*"))


def tied_rankings(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Places in each genre's top ``n`` (and the first place below it) that a tie
    on the mean decided: one row per ranked movie whose mean equals that of the
    movie directly above it, with that movie's id and the key that split them
    (year, title or movie_id), to review the tie-break rule.

    Only the best n + 1 movies per genre are ranked (a group limit before the
    shuffle), so the comparison with the row above is a window over n + 1 rows.
    """
    n = check_limit(n)
    if n == 0:
        raise ValueError("tied_rankings needs a positive n")
    ranked = rank_movies(read_movies(spark, data_dir), read_ratings(spark, data_dir), n + 1,
                         output_decimals=None)
    above = Window.partitionBy("genre").orderBy("rank")
    prev = {c: F.lag(c).over(above) for c in ("movie_id", "rating", "year", "title")}
    decided_by = (F.when(F.col("_year") != F.col("year"), "year")
                  .when(F.col("_title") != F.col("title"), "title")
                  .otherwise("movie_id"))
    return (ranked.select("*", *[e.alias(f"_{c}") for c, e in prev.items()])
            .where(F.col("rating") == F.col("_rating"))
            .select("genre", "rank", "movie_id", "title", "year", F.col("rating").alias("mean_rating"),
                    F.col("_movie_id").alias("above_movie_id"), decided_by.alias("decided_by")))


def top_movies_per_decade(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Best ``n`` movies per genre within each release decade (decade = year - year % 10)."""
    n = check_limit(n)
    means = aggregate.rated_means(read_ratings(spark, data_dir)).select("movie_id", "mean_rating")
    rows = (catalog.movie_genre_rows(read_movies(spark, data_dir))
            .withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))
            .join(means, "movie_id"))
    ranked = rank_within(rows, ["genre", "decade"], movie_order("mean_rating"), n)
    return (ranked.select("genre", "decade", "rank", "movie_id", "title", "year",
                          round_half_up("mean_rating", 2).alias("rating"))
            .orderBy("genre", "decade", "rank"))


def top_movies_by_market(spark: SparkSession, data_dir: str, n: int = 3, language: str = "") -> DataFrame:
    """Best ``n`` movies per genre (0 = all) in each country that released them.

    With ``language`` only releases in that language count. Codes compare without outer
    spaces and case; a country listed again for a movie counts once.
    """
    releases = read_table(spark, data_dir, "releases")
    if language.strip(" "):
        releases = releases.where(F.lower(trim_spaces("language")) == language.strip(" ").lower())
    markets = (releases.select("movie_id", F.upper(trim_spaces("country")).alias("country"))
               .where(F.col("country") != "").distinct())
    means = aggregate.rated_means(read_ratings(spark, data_dir)).select("movie_id", "mean_rating")
    rows = catalog.movie_genre_rows(read_movies(spark, data_dir)).join(means, "movie_id").join(markets, "movie_id")
    return (rank_within(rows, ["country", "genre"], movie_order("mean_rating"), n)
            .select("country", "genre", "rank", "movie_id", "title", "year",
                    round_half_up("mean_rating", 2).alias("rating")))


def most_rated_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 3, genres: str = "",
                                year_from: int = 0, year_to: int = 0, title: str = "") -> DataFrame:
    """Movies with the most non-NULL ratings per genre (ties: mean, year desc, title, movie_id)."""
    n = check_limit(n)
    f = RankFilters(genres=genres, year_from=year_from, year_to=year_to, title=title)
    totals = aggregate.rated_means(read_ratings(spark, data_dir))
    rows = filtered_genre_rows(read_movies(spark, data_dir), f).join(totals, "movie_id")
    order = [F.col("rating_count").desc()] + movie_order("mean_rating")
    ranked = rank_within(rows, ["genre"], order, n)
    return (ranked.select("genre", "rank", "movie_id", "title", "year", "rating_count", "mean_rating")
            .orderBy("genre", "rank"))


def genre_catalog(spark: SparkSession, data_dir: str, n: int = 0, genres: str = "",
                  year_from: int = 0, year_to: int = 0, title: str = "") -> DataFrame:
    """The first ``n`` titles per genre from the catalogue alone (unrated movies included).

    ``genres`` keeps genres that are substrings of its text; rank is by title, year, movie_id.
    """
    n = check_limit(n)
    f = RankFilters(genres=genres, year_from=year_from, year_to=year_to, title=title,
                    genre_match="contained")
    rows = filtered_genre_rows(read_movies(spark, data_dir), f)
    order = [F.col("title").asc(), F.col("year").asc(), F.col("movie_id").asc()]
    return (rank_within(rows, ["genre"], order, n)
            .select("genre", "rank", "movie_id", "title", "year")
            .orderBy("genre", "rank"))


def top_movies_latest_ratings(spark: SparkSession, data_dir: str, n: int = 3, genres: str = "",
                              year_from: int = 0, year_to: int = 0, title: str = "") -> DataFrame:
    """Best movies per genre when each user counts once per movie, with their latest rating."""
    f = RankFilters(genres=genres, year_from=year_from, year_to=year_to, title=title)
    latest = latest_ratings_of(read_ratings(spark, data_dir)).select("movie_id", "rating")
    return rank_movies(read_movies(spark, data_dir), latest, n, f).orderBy("genre", "rank")


def movie_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id in ratings: rating_count, rating_sum and mean_rating (NULL without ratings)."""
    return aggregate.rating_totals(read_ratings(spark, data_dir))


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised catalogue: movie_id, title, year, genre per clean genre token."""
    return catalog.movie_genre_rows(read_movies(spark, data_dir))


def parse_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue title split into name and year (NULL year when there is no suffix)."""
    return catalog.parse_titles(read_movies(spark, data_dir))


def explode_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw genre piece with its 1-based position; nothing trimmed or dropped."""
    return catalog.genre_pieces(read_movies(spark, data_dir))


def genres_as_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's clean genre list as an array."""
    return catalog.genres_as_array(read_movies(spark, data_dir))


def search_titles(spark: SparkSession, data_dir: str, pattern: str = "the",
                  ignore_case: bool = True) -> DataFrame:
    """Catalogue movies whose cleaned title matches ``pattern`` (ignoring case by default).

    Returns movie_id, cleaned title, year and genres as stored.
    """
    from reelrank.functions.text import ignore_case_pattern, title_or_whole, title_year

    movies = read_movies(spark, data_dir)
    regex = ignore_case_pattern(pattern) if ignore_case else pattern
    return (movies.select("movie_id", title_or_whole("title").alias("title"),
                          title_year("title").alias("year"), "genres")
            .where(F.col("title").rlike(regex)))


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """A quick look at up to ``rows`` unchanged catalogue rows, in no set order."""
    return read_movies(spark, data_dir).limit(rows)


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what the ranking jobs return with their
# default parameters, over views named movies and ratings. The tests run them
# next to the Spark jobs and compare the rows.

# Clean catalogue: name and year split off the title, one row per clean genre token.
CLEAN_GENRE_ROWS_SQL = r"""
clean_movies AS (
  SELECT movie_id,
         trim(regexp_extract(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z', 1), ' ') AS title,
         CAST(NULLIF(regexp_extract(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z', 2), '') AS INTEGER) AS year,
         genres
  FROM movies
),
kept_movies AS (SELECT * FROM clean_movies WHERE year IS NOT NULL AND title <> ''),
genre_rows AS (
  SELECT k.movie_id, k.title, k.year, trim(g.genre, ' ') AS genre
  FROM kept_movies k, unnest(string_split(k.genres, '|')) AS g(genre)
  WHERE trim(g.genre, ' ') <> '' AND trim(g.genre, ' ') <> '(no genres listed)'
)
"""

# Mean rating per movie with at least one non-NULL rating.
MOVIE_MEANS_SQL = r"""
means AS (
  SELECT movie_id, sum(rating) AS s, count(rating) AS c, avg(rating) AS mean_rating
  FROM ratings WHERE movie_id IS NOT NULL
  GROUP BY movie_id HAVING count(rating) > 0
)
"""


def half_up_sql(s: str, c: str, decimals: int = 2) -> str:
    """Exact half-up rounding of the rational s/c, in SQL."""
    k = 10 ** decimals
    return f"(sign({s}) * floor((abs({s}) * {2 * k} + {c}) / (2 * {c})) / {k})"


BEST_MOVIES_PER_GENRE_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL}, {MOVIE_MEANS_SQL},
ranked AS (
  SELECT g.genre, g.movie_id, g.title, g.year, m.s, m.c,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY m.mean_rating DESC, g.year DESC, g.title, g.movie_id) AS rank
  FROM genre_rows g JOIN means m USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, year,
       {half_up_sql('s', 'c')} AS rating
FROM ranked WHERE rank <= 3
"""

# Complete rating rows only, ranked on the two-place rounded mean.
BEST_MOVIES_ROUNDED_RANK_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL},
means AS (
  SELECT movie_id, sum(rating) AS s, count(rating) AS c
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
  GROUP BY movie_id
),
ranked AS (
  SELECT g.genre, g.movie_id, g.title, g.year, {half_up_sql('m.s', 'm.c')} AS rating,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY {half_up_sql('m.s', 'm.c')} DESC, g.year DESC, g.title, g.movie_id) AS rank
  FROM genre_rows g JOIN means m USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, year, rating
FROM ranked WHERE rank <= 3
"""

EVERY_MOVIE_RANK_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL}, {MOVIE_MEANS_SQL}
SELECT g.genre,
       CAST(row_number() OVER (PARTITION BY g.genre
            ORDER BY m.mean_rating DESC, g.year DESC, g.title, g.movie_id) AS INTEGER) AS rank,
       g.movie_id, g.title, g.year, m.mean_rating
FROM genre_rows g JOIN means m USING (movie_id)
"""

BEST_MOVIES_PER_DECADE_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL}, {MOVIE_MEANS_SQL},
ranked AS (
  SELECT g.genre, CAST(g.year - g.year % 10 AS INTEGER) AS decade, g.movie_id, g.title, g.year, m.s, m.c,
         row_number() OVER (PARTITION BY g.genre, g.year - g.year % 10
                            ORDER BY m.mean_rating DESC, g.year DESC, g.title, g.movie_id) AS rank
  FROM genre_rows g JOIN means m USING (movie_id)
)
SELECT genre, decade, CAST(rank AS INTEGER) AS rank, movie_id, title, year,
       {half_up_sql('s', 'c')} AS rating
FROM ranked WHERE rank <= 3
"""

MOST_RATED_PER_GENRE_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL}, {MOVIE_MEANS_SQL},
ranked AS (
  SELECT g.genre, g.movie_id, g.title, g.year, m.c AS rating_count, m.mean_rating,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY m.c DESC, m.mean_rating DESC, g.year DESC, g.title, g.movie_id) AS rank
  FROM genre_rows g JOIN means m USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, year, rating_count, mean_rating
FROM ranked WHERE rank <= 3
"""

CATALOG_BY_TITLE_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL}
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY title, year, movie_id) AS INTEGER) AS rank,
       movie_id, title, year
FROM genre_rows
"""

# The best three movies per country and genre, releases in any language.
BEST_MOVIES_PER_MARKET_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL}, {MOVIE_MEANS_SQL},
markets AS (
  SELECT DISTINCT movie_id, upper(trim(country, ' ')) AS country FROM releases WHERE trim(country, ' ') <> ''
),
ranked AS (
  SELECT k.country, g.genre, g.movie_id, g.title, g.year, m.s, m.c,
         row_number() OVER (PARTITION BY k.country, g.genre
                            ORDER BY m.mean_rating DESC, g.year DESC, g.title, g.movie_id) AS rank
  FROM genre_rows g JOIN means m USING (movie_id) JOIN markets k USING (movie_id)
)
SELECT country, genre, CAST(rank AS INTEGER) AS rank, movie_id, title, year, {half_up_sql('s', 'c')} AS rating
FROM ranked WHERE rank <= 3
"""

# Each user's latest rating per movie, then the ranking over those.
BEST_MOVIES_LATEST_RATINGS_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL},
latest AS (
  SELECT user_id, movie_id,
         arg_max(rating, (coalesce(rated_at, -9223372036854775808), rated_at IS NOT NULL, rating)) AS rating
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY user_id, movie_id
),
means AS (SELECT movie_id, sum(rating) AS s, count(rating) AS c, avg(rating) AS mean_rating
          FROM latest GROUP BY movie_id),
ranked AS (
  SELECT g.genre, g.movie_id, g.title, g.year, m.s, m.c,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY m.mean_rating DESC, g.year DESC, g.title, g.movie_id) AS rank
  FROM genre_rows g JOIN means m USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, year, {half_up_sql('s', 'c')} AS rating
FROM ranked WHERE rank <= 3
"""

# tied_rankings with its default n = 3: places 1 to 4 of every genre.
TIED_RANKINGS_SQL = f"""
SELECT genre, rank, movie_id, title, year, mean_rating, above_movie_id,
       CASE WHEN above_year <> year THEN 'year' WHEN above_title <> title THEN 'title'
            ELSE 'movie_id' END AS decided_by
FROM (
  SELECT *, lag(movie_id) OVER w AS above_movie_id, lag(mean_rating) OVER w AS above_mean,
         lag(year) OVER w AS above_year, lag(title) OVER w AS above_title
  FROM ({EVERY_MOVIE_RANK_SQL}) ranked
  WHERE rank <= 4
  WINDOW w AS (PARTITION BY genre ORDER BY rank))
WHERE mean_rating = above_mean
"""

MOVIE_MEANS_FROM_RATINGS_SQL = """
SELECT movie_id, count(rating) AS rating_count, sum(rating) AS rating_sum,
       sum(rating) / nullif(count(rating), 0) AS mean_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MOVIE_GENRE_ROWS_SQL = f"""
WITH {CLEAN_GENRE_ROWS_SQL}
SELECT movie_id, title, year, genre FROM genre_rows
"""

SPLIT_TITLES_SQL = r"""
SELECT movie_id,
       CASE WHEN regexp_matches(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z')
            THEN trim(regexp_extract(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z', 1), ' ')
            ELSE trim(title, ' ') END AS title,
       CAST(NULLIF(regexp_extract(title, '(?s)^(.*?) +\(([0-9]{4})\) *\z', 2), '') AS INTEGER) AS year
FROM movies
"""

RAW_GENRE_PIECES_SQL = """
SELECT movie_id,
       CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL
"""
