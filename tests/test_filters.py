"""Year, genre and title filters, alone and together, against plain Python."""

from __future__ import annotations

import re

import pytest

from helpers import assert_same_rows, data_dir, duck
from reelrank.plans import ranking

FILTERS = [
    {"year_from": 1995},
    {"year_to": 1990},
    {"year_from": 1990, "year_to": 1999},
    {"genres": "Comedy|Drama"},
    {"title": "^The "},
    {"title": "'"},
    {"genres": "Drama", "year_from": 1980, "year_to": 2005, "title": "[aeiou]n"},
]


@pytest.fixture(scope="module")
def ranked_rows():
    """All movies of each genre, best first."""
    rows = duck(data_dir("sf0.01")).execute(
        f"SELECT genre, movie_id, title, year FROM ({ranking.EVERY_MOVIE_RANK_SQL}) ORDER BY genre, rank").fetchall()
    assert len(rows) > 1000
    return rows


def best(rows, keep_genre, n=5, year_from=0, year_to=0, title="", flags=0, genres=""):
    out, places = [], {}
    for genre, movie_id, name, year in rows:
        if ((not year_from or year >= year_from) and (not year_to or year <= year_to)
                and re.search(title, name, flags) and keep_genre(genre)):
            places[genre] = places.get(genre, 0) + 1
            if places[genre] <= n:
                out.append((genre, places[genre], movie_id))
    return out


@pytest.mark.parametrize("filters", FILTERS, ids=str)
@pytest.mark.parametrize("job", [ranking.top_movies, ranking.top_movies_sql])
def test_filters_of_the_ranking(spark, ranked_rows, job, filters):
    pattern = filters.get("genres", "")
    expected = best(ranked_rows, lambda g: re.search(pattern, g), **filters)
    got = job(spark, data_dir("sf0.01"), 5, **filters).select("genre", "rank", "movie_id").collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("filters", FILTERS, ids=str)
def test_filters_of_the_catalogue_list(spark, filters):
    """Here a genre is kept if the parameter's text contains it."""
    rows = duck(data_dir("sf0.01")).execute(
        f"SELECT genre, movie_id, title, year FROM ({ranking.CATALOG_BY_TITLE_SQL}) ORDER BY genre, rank").fetchall()
    text = filters.get("genres", "")
    expected = best(rows, lambda g: not text or g in text, **filters)
    got = ranking.genre_catalog(spark, data_dir("sf0.01"), 5, **filters).select("genre", "rank", "movie_id").collect()
    assert_same_rows(got, expected)
