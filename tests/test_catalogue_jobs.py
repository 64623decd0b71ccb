"""Catalogue and delivery jobs against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from datetime import datetime

import pytest

from helpers import assert_same_rows, data_dir, duck
from reelrank.operators.ranking import rank_within
from reelrank.plans import  ranking, reports, trends
from reelrank.sources import lines as L

SCALES = ["sf0.001", "odd"]
TITLE_RE = re.compile(r"(.*?) +\(([0-9]{4})\) *", re.S)


def split_title(title):
    if title is None:
        return None
    m = TITLE_RE.fullmatch(title)
    if not m:
        return None
    name = m.group(1).strip(" ")
    return (name, int(m.group(2))) if name else None


def genre_tokens(genres):
    if genres is None:
        return []
    return [t.strip(" ") for t in genres.split("|")
            if t.strip(" ") and t.strip(" ") != "(no genres listed)"]


def movies(folder):
    return duck(folder).execute("SELECT movie_id, title, genres FROM movies").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_genres_as_array(spark, scale):
    folder = data_dir(scale)
    expected = [(m, genre_tokens(g)) for m, _, g in movies(folder)]
    assert_same_rows(ranking.genres_as_array(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("pattern", ["the", "é", "^a", "love|war"])
def test_search_titles_ignoring_case(spark, scale, pattern):
    folder = data_dir(scale)
    expected = []
    for m, title, genres in movies(folder):
        if title is None:
            continue
        split = split_title(title)
        name, year = split if split else (title.strip(" "), None)
        if re.search(pattern, name, re.IGNORECASE):
            expected.append((m, name, year, genres))
    assert_same_rows(ranking.search_titles(spark, folder, pattern).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_repeated_movie_titles(spark, scale):
    folder = data_dir(scale)
    groups = {}
    for m, title, _ in movies(folder):
        split = split_title(title)
        if not split:
            continue
        key = re.sub(" +", " ", unicodedata.normalize("NFC", split[0]).casefold())
        groups.setdefault((key, split[1]), []).append(m)
    expected = [(k, y, sorted(ids), len(ids)) for (k, y), ids in groups.items() if len(ids) >= 2]
    assert_same_rows(reports.repeated_movie_titles(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_genre_movie_lists(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    sums = {}
    for m, r in con.execute("SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL "
                            "AND movie_id IS NOT NULL").fetchall():
        s = sums.setdefault(m, [0.0, 0])
        s[0] += r
        s[1] += 1
    rows = {}
    for m, title, genres in movies(folder):
        split = split_title(title)
        if not split or m not in sums:
            continue
        mean = sums[m][0] / sums[m][1]
        for g in genre_tokens(genres):
            rows.setdefault(g, []).append((mean, split[1], split[0], m))
    got = {r["genre"]: r["movies"] for r in ranking.genre_movie_lists(spark, folder, 10).collect()}
    assert set(got) == set(rows)
    for g, lst in rows.items():
        lst.sort(key=lambda t: (-t[0], -t[1], t[2].encode("utf-8"), t[3]))
        expected = [(m, title, year) for _, year, title, m in lst[:10]]
        assert [(x["movie_id"], x["title"], x["year"]) for x in got[g]] == expected, g
        for x, (mean, *_rest) in zip(got[g], lst):
            assert abs(x["rating"] - math.floor(mean * 100 + 0.5 + 1e-9) / 100) < 1e-9


def test_delivery_day_from_file_name(spark):
    names = ["ratings_20260201_00000.csv", "ratings_20260201.csv", "in/ratings_20240229_7.csv",
             "catalog_20260201_00000.csv", "ratings_2026.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(L.delivery_day_start("file_name")).collect()]
    assert got == [1769904000, 1769904000, 1709164800, None, None]


def test_tied_rankings_on_built_ties(spark, scratch_dir):
    # Made-up catalogue: equal means split by year, by title and by id.
    movies_rows = [(1, "Alpha (2001)", "Drama"), (2, "Beta (2000)", "Drama"), (3, "Gamma (2000)", "Drama"),
                   (4, "Gamma (2000)", "Drama|Comedy"), (5, "Delta (1999)", "Comedy"), (6, "Zeta (1990)", "Drama")]
    ratings_rows = [(1, 1, 4.0, 0), (2, 2, 4.0, 0), (3, 3, 4.0, 0), (4, 4, 4.0, 0), (5, 5, 4.0, 0),
                    (6, 6, 1.0, 0), (7, 1, 4.0, 0)]
    folder = os.path.join(scratch_dir, "ties")
    spark.createDataFrame(movies_rows, "movie_id bigint, title string, genres string") \
        .write.parquet(os.path.join(folder, "movies.parquet"))
    spark.createDataFrame(ratings_rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint") \
        .write.parquet(os.path.join(folder, "ratings.parquet"))
    got = ranking.tied_rankings(spark, folder, 3).collect()
    expected = duck(folder).execute(ranking.TIED_RANKINGS_SQL).fetchall()
    assert_same_rows(got, expected)
    assert_same_rows(got, [
        ("Drama", 2, 2, "Beta", 2000, 4.0, 1, "year"),
        ("Drama", 3, 3, "Gamma", 2000, 4.0, 2, "title"),
        ("Drama", 4, 4, "Gamma", 2000, 4.0, 3, "movie_id"),
        ("Comedy", 2, 5, "Delta", 1999, 4.0, 4, "year"),
    ])


def test_more_ratings_make_more_chart_tasks(spark, monkeypatch):
    ranked = []

    def rank(rows, *args):
        ranked.append(rows)
        return rank_within(rows, *args)

    folder = data_dir("sf0.01")
    whole = trends.genre_chart_history(spark, folder).collect()
    monkeypatch.setattr(trends, "rank_within", rank)
    monkeypatch.setattr(trends, "CHART_ROWS", 5_000, raising=False)
    assert sorted(trends.genre_chart_history(spark, folder).collect()) == sorted(whole)
    assert ranked[0].rdd.getNumPartitions() >= 75_000 / 5_000


def test_bursts_count_rows_and_users_once(spark, scratch_dir):
    day, nan = 20 * 86400, float("nan")
    rows = [(1, 7, 4.0, day), (1, 7, 4.0, day),  # delivered twice
            (1, 7, 2.0, day), (1, 7, 4.0, day + 5),  # the same user again on that day
            (2, 7, 3.0, day), (None, 7, 5.0, day), (None, 7, 5.0, day), (None, 7, 1.0, day),
            (3, 7, 5.0, day + 86400), (3, 7, None, day), (3, 7, 5.0, None), (3, None, 5.0, day), (3, 7, 5.0, -1),
            (4, 8, nan, day), (4, 8, nan, day), (5, 8, 0.0, day), (5, 8, -0.0, day)]
    (spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at bigint")
     .write.parquet(os.path.join(scratch_dir, "ratings.parquet")))
    got = trends.rating_bursts(spark, scratch_dir, min_ratings=2).collect()
    when = datetime(1970, 1, 21).date()
    assert_same_rows(got, [(7, when, 6, 2, 0.0, 19 / 6, 5.0), (8, when, 2, 2, 0.0, nan, None)])
