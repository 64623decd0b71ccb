"""Streaming jobs give the batch jobs' results, over several files and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir
from reelrank import schemas
from reelrank.plans import ranking
from reelrank.streaming import jobs


def _split_by_file(spark, source: str, table: str, out: str, parts: int = 3) -> list[str]:
    """Write ``table`` as several Parquet files (grouped by hash of the key) into ``out``."""
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    key = "file_name" if "file_name" in df.columns else "movie_id"
    folders = []
    for i in range(parts):
        part = df.where(F.pmod(F.hash(F.col(key)), F.lit(parts)) == i)
        folder = os.path.join(out, f"part{i}")
        part.write.mode("overwrite").parquet(folder)
        folders.append(folder)
    return folders


def _feed(folders: list[str], inbox: str, name: str, upto: int) -> None:
    """Move the first ``upto`` prepared files into the watched folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                target = os.path.join(inbox, f"{name}_{i}_{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(folder, f), target)


@pytest.mark.parametrize("scale", ["odd"])
def test_means_and_top_movies_streams_equal_batch(spark, scratch_dir, scale):
    folder = data_dir(scale)
    prepared = _split_by_file(spark, folder, "ratings", os.path.join(scratch_dir, "prep"))
    inbox = os.path.join(scratch_dir, "inbox")
    means = jobs.MovieMeansView(spark, os.path.join(scratch_dir, "means"))
    top = jobs.TopMoviesView(spark, os.path.join(scratch_dir, "top"),
                             spark.read.parquet(os.path.join(folder, "movies.parquet")), 3)
    for upto in (1, 3):
        _feed(prepared, inbox, "ratings", upto)
        means.run(jobs.stream_files(spark, inbox, schemas.RATINGS))
        top.run(jobs.stream_files(spark, inbox, schemas.RATINGS))
    assert_same_rows(means.read().collect(), ranking.movie_rating_means(spark, folder).collect())
    assert_same_rows(top.read().collect(), ranking.top_movies(spark, folder).collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_quality_stream_equals_batch_counts(spark, scratch_dir, scale):
    from reelrank.sources import lines as L
    from reelrank.sources.tables import read_rating_lines

    folder = data_dir(scale)
    got = jobs.stream_rating_quality(spark, folder, os.path.join(scratch_dir, "quality"))
    expected = (L.classify_rating_lines(read_rating_lines(spark, folder))
                .groupBy("file_name", "outcome").agg(F.count(F.lit(1)).alias("lines")))
    assert_same_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_daily_counts_stream_emits_closed_days(spark, scratch_dir, scale):
    from reelrank.sources.tables import read_ratings

    folder = data_dir(scale)
    got = jobs.stream_daily_rating_counts(spark, folder, "3 days", os.path.join(scratch_dir, "daily"))
    r = read_ratings(spark, folder).where(
        F.col("movie_id").isNotNull() & (F.col("rated_at") >= 0) & (F.col("rated_at") < 4102444800))
    latest = r.agg(F.max("rated_at")).first()[0]
    watermark = latest - 3 * 86400
    day_start = F.col("rated_at") - F.pmod(F.col("rated_at"), F.lit(86400))
    expected = (r.where(day_start + 86400 <= watermark)
                .groupBy(F.to_date(F.timestamp_seconds(day_start)).alias("day"), "movie_id")
                .agg(F.count(F.lit(1)).alias("ratings")))
    assert_same_rows(got.collect(), expected.collect())
