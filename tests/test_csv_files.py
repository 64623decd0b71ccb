"""Jobs over the CSV source files, against the same jobs over the tables and built rows."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, data_dir, duck
from reelrank.plans import csv_files, ranking
from reelrank.sources.files import CSV_WRITE_OPTIONS
from reelrank.sources.tables import read_movies, read_ratings


def write_sources(spark, folder, scratch):
    movies, ratings = os.path.join(scratch, "movies.csv"), os.path.join(scratch, "ratings.csv")
    read_movies(spark, folder).write.options(**CSV_WRITE_OPTIONS).csv(movies)
    read_ratings(spark, folder).write.options(**CSV_WRITE_OPTIONS).csv(ratings)
    return movies, ratings


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_csv_rows_are_unchanged(spark, scale, scratch_dir):
    folder = data_dir(scale)
    movies, ratings = write_sources(spark, folder, scratch_dir)
    for _ in range(2):
        landed = csv_files.land_movies_csv(spark, movies, scratch_dir)
    assert landed.select("id").distinct().count() == landed.count()
    assert_same_rows(landed.drop("id").collect(), duck(folder).execute("SELECT * FROM movies").fetchall())
    assert_same_rows(csv_files.land_ratings_csv(spark, ratings, scratch_dir).drop("id", "rating").collect(), duck(folder).execute(
        "SELECT user_id, movie_id, CASE WHEN rated_at >= 0 THEN rated_at END FROM ratings").fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("n", [0, 3])
def test_ranking_written_from_csv(spark, scale, n, scratch_dir):
    folder = data_dir(scale)
    got = csv_files.rank_csv_files(spark, *write_sources(spark, folder, scratch_dir), n=n)
    expected = ranking.top_movies(spark, folder, n).select("genre", "title", "year", "rating")
    assert_same_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_report_what_they_keep(spark, scale, scratch_dir):
    folder = data_dir(scale)
    report = {r["stage"]: (r["rows"], r["movies"]) for r in csv_files.ranking_stages(
        spark, *write_sources(spark, folder, scratch_dir)).collect()}
    con = duck(folder)

    def count(sql):
        return con.execute(f"SELECT count(*), count(DISTINCT movie_id) FROM ({sql})").fetchone()

    kept = f"""SELECT * FROM ({ranking.MOVIE_GENRE_ROWS_SQL}) WHERE year BETWEEN 1989 AND 1999
               AND regexp_matches(genre, 'Action|Comedy|Horror|Children|Animation')"""
    rated = "SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id"
    assert report == {
        "lnd_ratings": count("SELECT * FROM ratings"),
        "lnd_movies": count("SELECT * FROM movies"),
        "aggregated_avg_ratings": count(rated),
        "normalized_movies": count("SELECT movie_id, unnest(string_split(genres, '|')) FROM movies WHERE genres <> ''"),
        "cleaned_movies": count(ranking.MOVIE_GENRE_ROWS_SQL),
        "filtered_movies": count(kept),
        "enriched_movies": count(f"SELECT * FROM ({kept}) WHERE movie_id IN ({rated})"),
        "top_n_movies": count(f"SELECT genre, movie_id FROM ({ranking.EVERY_MOVIE_RANK_SQL}) JOIN ({kept}) k "
                              "USING (movie_id, genre) QUALIFY row_number() OVER (PARTITION BY genre ORDER BY rank) = 1"),
    }
    assert spark.table("top_n_movies").count() == report["top_n_movies"][0]


@pytest.mark.parametrize("lines, landed, means", [
    ([], (0, 0), {}),
    # Made up for this test, with broken values and a short line.
    (["1,1,4,0", "1,1,4,0", "2,1,,0", "2,2,,0", ",,5,0", ",,5,", "3,3,NaN,0", "3,4,x,0", "4,5"], (9, 5), {1: 4.0, 3: "nan"}),
])
def test_stages_count_ratings_without_movie_or_value(spark, scratch_dir, lines, landed, means):
    movies, ratings = (os.path.join(scratch_dir, name) for name in ("m.csv", "r.csv"))
    with open(movies, "w", encoding="utf-8") as f:
        f.write("i,t,g\n1,Plain (1999),Comedy\n")
    with open(ratings, "w", encoding="utf-8") as f:
        f.write("\n".join(["u,m,r,t", *lines]) + "\n")
    report = {r["stage"]: (r["rows"], r["movies"]) for r in csv_files.ranking_stages(spark, movies, ratings).collect()}
    assert report["lnd_ratings"] == landed
    assert report["aggregated_avg_ratings"] == (len(means), len(means))
    assert spark.table("lnd_ratings").count() == landed[0]
    got = spark.sql("SELECT movie_id, mean_rating FROM aggregated_avg_ratings").collect()
    assert {r["movie_id"]: "nan" if r["mean_rating"] != r["mean_rating"] else r["mean_rating"] for r in got} == means


@pytest.mark.parametrize("n", [1, 3, 10])
def test_unpacked_lists_are_the_ranking(spark, n):
    folder = data_dir("odd")
    lists = ranking.genre_movie_lists(spark, folder)
    got = ranking.unpack_genre_lists(lists, n).collect()
    assert_same_rows(got, ranking.top_movies(spark, folder, n).collect())
    assert ranking.unpack_genre_lists(lists, 0).count() == ranking.unpack_genre_lists(lists, 99).count()
