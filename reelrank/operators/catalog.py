"""Catalogue cleaning: split titles into name and year, turn genre lists into rows.

These are narrow transformations (no shuffle): each catalogue row is handled on
its own, so they scale with the number of scan tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import text


def parse_titles(movies: DataFrame) -> DataFrame:
    """One row per catalogue row: movie_id, title (name part, space-trimmed), year.

    Titles without a usable ``(dddd)`` suffix keep their whole (trimmed) text and a
    NULL year; NULL titles stay NULL.
    """
    return movies.select(
        "movie_id",
        text.title_or_whole("title").alias("title"),
        text.title_year("title").alias("year"),
    )


def usable_movies(movies: DataFrame, genres: bool = True,
                  genre_separator: str = text.GENRE_SEPARATOR) -> DataFrame:
    """Catalogue rows whose title yields a non-empty name and a year.

    Returns movie_id, title, year and, with ``genres``, the clean genre array.
    """
    cols = [
        "movie_id",
        text.title_name("title").alias("title"),
        text.title_year("title").alias("year"),
    ]
    if genres:
        cols.append(text.clean_genres("genres", genre_separator).alias("genre_list"))
    return (movies.select(*cols)
            .where(F.col("year").isNotNull() & (F.col("title") != "")))


def movie_genre_rows(movies: DataFrame) -> DataFrame:
    """The normalised catalogue: one row per usable movie and clean genre token.

    A repeated token repeats the row; movies with no token left vanish.
    """
    return (usable_movies(movies)
            .select("movie_id", "title", "year", F.explode("genre_list").alias("genre")))


def movie_distinct_genre_rows(movies: DataFrame, need_title: bool = True) -> DataFrame:
    """One row per movie and distinct clean genre (repeats collapsed).

    With ``need_title`` only movies with a usable title and year take part.
    """
    if need_title:
        base = usable_movies(movies).select(
            "movie_id", "title", "year", F.array_distinct("genre_list").alias("genre_list"))
    else:
        base = movies.select("movie_id", text.distinct_genres("genres").alias("genre_list"))
    return base.select(*[c for c in base.columns if c != "genre_list"],
                       F.explode("genre_list").alias("genre"))


def genre_pieces(movies: DataFrame) -> DataFrame:
    """One row per raw '|'-separated piece of non-NULL genre lists, untrimmed, with its position."""
    return movies.select(
        "movie_id", F.posexplode(text.genre_pieces("genres")).alias("pos", "genre")
    ).select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def genres_as_array(movies: DataFrame) -> DataFrame:
    """Each movie's clean genre list as ARRAY<STRING> (empty for NULL or blank lists)."""
    return movies.select("movie_id", text.clean_genres("genres").alias("genres"))


def genre_tokens(movies: DataFrame) -> DataFrame:
    """Every trimmed, non-empty token of non-NULL genre lists (placeholder and case variants kept)."""
    pieces = F.transform(text.genre_pieces("genres"), text.trim_spaces)
    return (movies.select("movie_id", F.explode(F.filter(pieces, lambda g: g != "")).alias("genre")))
