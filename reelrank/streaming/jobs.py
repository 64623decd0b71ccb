"""Structured Streaming jobs: land rating files, keep means and rankings current,
apply catalogue corrections, refresh the mart and count defects as files arrive.

Common pattern:

* the source is a file stream (``readStream.parquet``) over a folder of line or
  rating files; new files are picked up as they land,
* incremental state lives in Spark's state store (streaming aggregations) under
  the query's checkpoint folder, so a restart resumes without double counting,
* results are published with ``foreachBatch`` into versioned tables whose current
  version switches atomically, so readers never see a half-written table; each
  batch writes under its batch id, so a batch replayed after a failure replaces
  its own output instead of adding to it,
* ``trigger(availableNow=True)`` processes what is there and stops (a scheduler
  can rerun it); ``continuous=True`` keeps the query running instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators.ranking import check_limit
from reelrank.plans.delivery import corrected_catalog
from reelrank.plans.mart import MovieMart, land_movies, land_ratings
from reelrank.plans.ranking import rank_movies_from_totals
from reelrank.plans.reports import FUTURE_EPOCH
from reelrank.session import fresh_work_path
from reelrank.sources import lines as L
from reelrank.sources.storage import VersionedTable, path_exists
from reelrank.sources.tables import read_movies


def stream_files(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream of the Parquet files in ``folder``.

    With ``glob``, of the files and of the folders of part files whose names match it.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        folder = posixpath.join(folder, glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _run(query_df: DataFrame, checkpoint: str, handler=None, output_mode: str = "update",
         continuous: bool = False, name: str | None = None):
    writer = query_df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


def merge_by_key(table: VersionedTable, updates: DataFrame, keys: list[str]) -> None:
    """Publish a new version of ``table`` where ``updates`` replace rows with equal keys."""
    if not table.exists():
        table.publish(updates)
        return
    updates = updates.persist()  # used twice: to take rows out and to put rows in
    try:
        kept = table.read().join(updates.select(*keys), keys, "left_anti")
        table.publish(kept.unionByName(updates.select(*kept.columns)))
    finally:
        updates.unpersist()


# ----------------------------------------------------------------------------- landing

class RatingLineLanding:
    """Land rating-line files as they arrive: typed rows and a quarantine.

    Each micro-batch writes ``rows/batch=<id>`` and ``quarantine/batch=<id>`` with
    overwrite, so a replayed batch replaces its own output: every line lands once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows = posixpath.join(root, "rows")
        self.quarantine_path = posixpath.join(root, "quarantine")
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = L.classify_rating_lines(batch).persist()
        try:
            (L.valid_rows(classified, ["user_id", "movie_id", "rating", "rated_at"])
             .write.mode("overwrite").parquet(posixpath.join(self.rows, f"batch={batch_id}")))
            (L.rejected_rows(classified)
             .write.mode("overwrite").parquet(posixpath.join(self.quarantine_path, f"batch={batch_id}")))
        finally:
            classified.unpersist()

    def run(self, lines: DataFrame, continuous: bool = False):
        return _run(lines, self.checkpoint, self._write_batch, "append", continuous)

    def landed(self) -> DataFrame:
        if not path_exists(self.spark, self.rows):
            return self.spark.createDataFrame([], "file_name string, line_no bigint, user_id bigint, "
                                                  "movie_id bigint, rating double, rated_at bigint")
        return self.spark.read.parquet(self.rows).drop("batch")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).drop("batch")


def stream_land_rating_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the rating-line files of ``data_dir`` as a stream; returns the landing table."""
    landing = RatingLineLanding(spark, root or fresh_work_path(spark, "stream-landing"))
    landing.run(stream_files(spark, data_dir, schemas.RAW_LINES, "rating_lines*.parquet"))
    return landing.landed()


# ----------------------------------------------------------------------------- means

def rating_totals_stream(ratings: DataFrame) -> DataFrame:
    """Streaming per-movie totals (count, sum); the state store keeps them across batches."""
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum")))


class MovieMeansView:
    """A stored table of per-movie totals and means, updated from streaming totals."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, posixpath.join(root, "movie_means"))
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("movie_id", "rating_count", "rating_sum",
                               F.try_divide("rating_sum", "rating_count").alias("mean_rating"))
        merge_by_key(self.table, updates, ["movie_id"])

    def run(self, ratings: DataFrame, continuous: bool = False):
        return _run(rating_totals_stream(ratings), self.checkpoint, self._merge, "update", continuous)

    def read(self) -> DataFrame:
        if not self.table.exists():
            return self.spark.createDataFrame([], "movie_id bigint, rating_count bigint, "
                                                  "rating_sum double, mean_rating double")
        return self.table.read()


def stream_movie_means(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-movie means kept current from the ratings stream; returns the published table."""
    view = MovieMeansView(spark, root or fresh_work_path(spark, "stream-means"))
    view.run(stream_files(spark, data_dir, schemas.RATINGS, "ratings*.parquet"))
    return view.read()


class TopMoviesView:
    """Best movies per genre, republished after every batch of the ratings stream.

    The per-movie totals are streaming state; each batch merges the changed totals
    into a stored totals table and reranks from it against the static catalogue.
    """

    def __init__(self, spark: SparkSession, root: str, movies: DataFrame, n: int = 3):
        self.spark = spark
        self.movies = movies
        self.n = check_limit(n)
        self.totals = VersionedTable(spark, posixpath.join(root, "movie_totals"))
        self.ranking = VersionedTable(spark, posixpath.join(root, "top_movies"))
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        merge_by_key(self.totals, batch.select("movie_id", "rating_count", "rating_sum"), ["movie_id"])
        self.ranking.publish(rank_movies_from_totals(self.movies, self.totals.read(), self.n))

    def run(self, ratings: DataFrame, continuous: bool = False):
        return _run(rating_totals_stream(ratings), self.checkpoint, self._refresh, "update", continuous)

    def read(self) -> DataFrame:
        if not self.ranking.exists():
            return self.spark.createDataFrame([], schemas.RANKED)
        return self.ranking.read()


def stream_top_movies(spark: SparkSession, data_dir: str, n: int = 3, root: str | None = None) -> DataFrame:
    """Best movies per genre, kept current from the ratings stream and the static catalogue."""
    view = TopMoviesView(spark, root or fresh_work_path(spark, "stream-top"), read_movies(spark, data_dir), n)
    view.run(stream_files(spark, data_dir, schemas.RATINGS, "ratings*.parquet"))
    return view.read()


# ----------------------------------------------------------------------------- event time

def daily_rating_counts(ratings: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Ratings per movie and UTC day of rated_at, emitted once the day closes.

    The watermark trails the latest rated_at seen by ``lateness``; a row older than
    the watermark when it arrives is dropped (its day was already emitted).
    Rows with NULL movie_id, or rated_at outside [0, 2100-01-01) (negative or in
    milliseconds), are not counted: they would move the watermark to the far future.
    """
    plausible = (F.col("rated_at") >= 0) & (F.col("rated_at") < F.lit(FUTURE_EPOCH))
    events = (ratings.where(F.col("movie_id").isNotNull() & plausible)
              .withColumn("ts", F.timestamp_seconds("rated_at"))
              .withWatermark("ts", lateness))
    return (events.groupBy(F.window("ts", "1 day").alias("day"), "movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"))
            .select(F.date_from_unix_date(F.floor(F.unix_seconds("day.start") / 86400).cast("int")).alias("day"),
                    "movie_id", "ratings"))


def stream_daily_rating_counts(spark: SparkSession, data_dir: str, lateness: str = "3 days",
                               root: str | None = None) -> DataFrame:
    """Closed-day rating counts per movie from the ratings stream (append-only file sink)."""
    base = root or fresh_work_path(spark, "stream-daily")
    out = posixpath.join(base, "daily_counts")
    query = (daily_rating_counts(stream_files(spark, data_dir, schemas.RATINGS, "ratings*.parquet"), lateness)
             .writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", posixpath.join(base, "_checkpoint"))
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("day date, movie_id bigint, ratings bigint").parquet(out)


# ----------------------------------------------------------------------------- catalogue

class CatalogCorrections:
    """Upsert parsed catalogue lines into the stored catalogue as files arrive.

    A batch's lines are merged with the stored rows by movie_id with the same rule
    as the batch job (a line beats the base row; the greatest file_name, then
    line_no wins), so files arriving out of order never let an older version win.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, posixpath.join(root, "catalog"))
        self.quarantine_path = posixpath.join(root, "quarantine")
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def start_from(self, movies: DataFrame) -> None:
        if not self.table.exists():
            self.table.publish(corrected_catalog(movies, self.spark.createDataFrame(
                [], "movie_id bigint, file_name string, line_no bigint, title string, genres string")))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        classified = L.classify_movie_lines(batch).persist()
        try:
            (L.rejected_rows(classified).write.mode("overwrite")
             .parquet(posixpath.join(self.quarantine_path, f"batch={batch_id}")))
            parsed = L.valid_rows(classified, ["movie_id", "title", "genres"])
            current = self.table.read()
            touched = current.join(parsed.select("movie_id").distinct(), "movie_id", "left_semi")
            base = touched.where(F.col("file_name").isNull()).select("movie_id", "title", "genres")
            earlier_lines = touched.where(F.col("file_name").isNotNull()).select(
                "movie_id", "file_name", "line_no", "title", "genres")
            winners = corrected_catalog(base, earlier_lines.unionByName(parsed))
            merge_by_key(self.table, winners, ["movie_id"])
        finally:
            classified.unpersist()

    def run(self, lines: DataFrame, continuous: bool = False):
        return _run(lines, self.checkpoint, self._apply, "append", continuous)

    def read(self) -> DataFrame:
        return self.table.read().select("movie_id", "title", "genres", "file_name", "line_no")


def stream_catalog_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The catalogue after applying the catalogue-line files of ``data_dir`` as a stream."""
    job = CatalogCorrections(spark, root or fresh_work_path(spark, "stream-catalog"))
    job.start_from(read_movies(spark, data_dir))
    job.run(stream_files(spark, data_dir, schemas.RAW_LINES, "movie_lines*.parquet"))
    return job.read()


# ----------------------------------------------------------------------------- mart

class MartRefreshStream:
    """Keep the stored mart current as rating-line files arrive.

    Each batch is a refresh of the mart, which rewrites the genres of the movies it rates and keeps
    one ledger of the delivered lines it has counted, so neither a replayed batch nor an earlier batch refresh counts a line
    twice, and the lines of a file may arrive in several batches.
    """

    def __init__(self, spark: SparkSession, mart: MovieMart, landed_movies: DataFrame):
        self.spark = spark
        self.mart = mart
        self.movies = landed_movies
        self.checkpoint = posixpath.join(mart.root, "_stream_checkpoint")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.mart.refresh(self.movies, batch)

    def run(self, lines: DataFrame, continuous: bool = False):
        return _run(lines, self.checkpoint, self._apply, "append", continuous)


def stream_mart_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the mart from the tables, then refresh it from the rating-line stream.

    A warehouse that has rating totals keeps them: only new deliveries are added.
    """
    root = warehouse or fresh_work_path(spark, "stream-mart")
    mart = MovieMart(spark, root)
    if not mart.state.exists():
        mart.build(land_movies(spark, data_dir, root), land_ratings(spark, data_dir, root))
    elif not mart.is_current():
        mart.publish(mart.catalogue.read())
    MartRefreshStream(spark, mart, mart.catalogue.read()).run(
        stream_files(spark, data_dir, schemas.RAW_LINES, "rating_lines*.parquet"))
    return mart.read().drop("id")


# ----------------------------------------------------------------------------- quality

class RatingLineQuality:
    """Running counts of line outcomes per file (header, blank, valid, rejection reasons)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, posixpath.join(root, "line_outcomes"))
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        merge_by_key(self.table, batch, ["file_name", "outcome"])

    def run(self, lines: DataFrame, continuous: bool = False):
        counts = (L.classify_rating_lines(lines).groupBy("file_name", "outcome")
                  .agg(F.count(F.lit(1)).alias("lines")))
        return _run(counts, self.checkpoint, self._merge, "update", continuous)

    def read(self) -> DataFrame:
        if not self.table.exists():
            return self.spark.createDataFrame([], "file_name string, outcome string, lines bigint")
        return self.table.read()


def stream_rating_quality(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Line outcome counts per rating file, kept current as files arrive."""
    job = RatingLineQuality(spark, root or fresh_work_path(spark, "stream-quality"))
    job.run(stream_files(spark, data_dir, schemas.RAW_LINES, "rating_lines*.parquet"))
    return job.read()
