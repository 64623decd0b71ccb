"""Films under several titles and taste groups, against plain Python over the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from helpers import assert_same_rows, data_dir, duck
from reelrank.plans import films, taste


def names_of(title):
    """(year, names) of a catalogue title, or None."""
    found = re.fullmatch(r"(.*?) +\(([0-9]{4})\) *", title or "", re.S)
    if not found or not found[1].strip(" "):
        return None
    alias = re.compile(r"\(a\.k\.a\. ([^)]*)\)", re.I)
    names = set()
    for name in [alias.sub("", found[1]), *alias.findall(found[1])]:
        key = re.sub(" +", " ", unicodedata.normalize("NFC", name).casefold()).strip(" ")
        names.add("the " + key[:-5] if key.endswith(", the") else key)
    return int(found[2]), names - {""}


def pooled_films(movies, ratings):
    kept = {m: names_of(t) for m, t in movies if names_of(t)}
    film = {m: m for m in kept}
    changed = True
    while changed:
        changed = False
        smallest = {}
        for m, (year, names) in kept.items():
            for name in names:
                smallest[year, name] = min(film[m], smallest.get((year, name), film[m]))
        for m, (year, names) in kept.items():
            best = min([film[m], *(smallest[year, n] for n in names)])
            changed |= best != film[m]
            film[m] = best
    size, values = defaultdict(int), defaultdict(list)
    for m in kept:
        size[film[m]] += 1
    for m, r in ratings:
        if m in film and r is not None:
            values[film[m]].append(r)
    return [(m, f, size[f], len(values[f]), sum(values[f]) / len(values[f]) if values[f] else None)
            for m, f in film.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_films_of_the_tables(spark, scale):
    con = duck(data_dir(scale))
    expected = pooled_films(con.execute("SELECT movie_id, title FROM movies").fetchall(),
                            con.execute("SELECT movie_id, rating FROM ratings").fetchall())
    assert_same_rows(films.merge_same_films(spark, data_dir(scale)).collect(), expected)


def test_films_share_names_through_a_chain(spark, scratch_dir):
    movies = [(9, "Matrix, The (1999)", None), (4, "THE  MATRIX (A.K.A. Grid) (a.k.a. Maze, The) (1999)", None),
              (7, "Grid (1999)", None), (2, "Grid (2000)", None), (3, "the maze (1999) ", None),
              (5, "(a.k.a. ) (1999)", None), (6, "(a.k.a. ) (1999)", None),
              (8, "No year", None), (1, None, None), (10, "Caf\u00e9 (1999)", None), (11, "Cafe\u0301 (1999)", None)]
    ratings = [(1, 9, 4.0, 0), (2, 7, 2.0, 0), (2, 7, 3.0, 0), (None, 3, None, 0), (1, 8, 5.0, 0), (1, None, 1.0, 0)]
    spark.createDataFrame(movies, "movie_id long, title string, genres string").write.parquet(
        f"{scratch_dir}/movies.parquet")
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_at long").write.parquet(
        f"{scratch_dir}/ratings.parquet")
    got = {r[0]: tuple(r[1:]) for r in films.merge_same_films(spark, scratch_dir).collect()}
    assert got == {**dict.fromkeys([9, 4, 7, 3], (3, 4, 3, 3.0)), 2: (2, 1, 0, None), 5: (5, 1, 0, None),
                   6: (6, 1, 0, None), 10: (10, 2, 0, None), 11: (10, 2, 0, None)}


def misplaced(points, groups):
    """Share of the points that lie nearer to another group's mean than to their own."""
    numbers = np.unique(groups)
    means = np.array([points[groups == g].mean(axis=0) for g in numbers])
    gaps = ((points[:, None, :] - means[None]) ** 2).sum(axis=2)
    own = gaps[np.arange(len(points)), np.searchsorted(numbers, groups)]
    return float((gaps.min(axis=1) < own - 1e-12).mean())


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_taste_groups_of_the_tables(spark, scale):
    folder = data_dir(scale)
    got = dict(taste.user_taste_groups(spark, folder).collect())
    genres = {m: {t.strip(" ") for t in g.split("|")} - {"", "(no genres listed)"} for m, g in
              duck(folder).execute("SELECT movie_id, genres FROM movies WHERE genres IS NOT NULL").fetchall()}
    rated = defaultdict(list)
    for u, m in duck(folder).execute(
            "SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL").fetchall():
        if genres.get(m):
            rated[u].append(genres[m])
    order = sorted(set().union(*genres.values()))
    points = np.array([[np.mean([g in own for own in rows]) for g in order] for rows in rated.values()])
    assert set(got) == set(rated)
    assert set(got.values()) == set(range(1, 9))
    assert misplaced(points, np.array([got[u] for u in rated])) <= 0.01


@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_each_group_has_users_while_profiles_differ(spark, k):
    # Three different profiles, one of them held by a single user among hundreds.
    points = [[0.0, 1.0]] * 300 + [[1 / 3, 1.0]] * 200 + [[1 / 3, 0.9999]]
    users = spark.createDataFrame(list(enumerate(points)), "user_id long, profile array<double>")
    got = dict(taste.group_profiles(users, k).collect())
    assert len(got) == len(points)
    assert len(set(got.values())) == min(k, 3) and set(got.values()) <= set(range(1, k + 1))
    assert misplaced(np.array(points), np.array([got[u] for u in range(len(points))])) <= 0.01


def test_sweeps_start_no_more_tasks_than_cores(spark):
    users = spark.range(0, 600, 1, 60).selectExpr("id AS user_id", "array(id % 7 / 7.0D, id % 5 / 5.0D) AS profile")
    context = spark.sparkContext
    context.setJobGroup("taste", "sweeps")
    try:
        assert len(taste.group_profiles(users, 1).collect()) == 600
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("taste") for s in status.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= context.defaultParallelism


def test_no_users(spark):
    users = spark.createDataFrame([], "user_id long, profile array<double>")
    assert taste.group_profiles(users, 8).collect() == []
