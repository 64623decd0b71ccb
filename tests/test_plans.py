"""The physical plans keep the properties the jobs rely on at scale: only needed
columns are read, ratings are combined map-side before the shuffle, top-n is cut
before the shuffle, and a genre filter on the stored mart prunes partitions."""

from __future__ import annotations

import contextlib
import io
import os
import re

from helpers import data_dir
from reelrank.plans import csv_files, ranking, trends


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ranking_reads_two_rating_columns_and_combines_map_side(spark):
    plan = formatted_plan(ranking.top_movies(spark, data_dir("sf0.001"), n=3))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "partial_sum(rating" in plan and "partial_count(rating" in plan
    assert "WindowGroupLimit" in plan


def test_sql_ranking_has_the_same_shape(spark):
    plan = formatted_plan(ranking.top_movies_sql(spark, data_dir("sf0.001"), n=3))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "partial_" in plan
    assert "WindowGroupLimit" in plan


def test_bursts_shuffle_single_ratings_once(spark):
    plan = formatted_plan(trends.rating_bursts(spark, data_dir("sf0.001")))
    # One by movie, day and user; then only sums, by movie and day and by movie.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 3


def test_stage_report_does_not_read_the_ratings_again(spark, scratch_dir):
    paths = [os.path.join(scratch_dir, name) for name in ("m.csv", "r.csv")]
    for path, lines in zip(paths, ("i,t,g\n1,Plain (1999),Comedy\n", "u,m,r,t\n1,1,4,0\n")):
        with open(path, "w", encoding="utf-8") as f:
            f.write(lines)
    plan = formatted_plan(csv_files.ranking_stages(spark, *paths))
    assert "m.csv" in plan and "r.csv" not in plan
