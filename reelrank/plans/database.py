"""A named database for SQL users: the landing tables, the mart and the ranking as a table function.

    USE movies_db;
    SELECT * FROM top_movies(3, 'drama|comedy', 1990, 2000, 'love');

The tables are catalogue entries over versioned folders. A load writes a new folder and then
points the table at it, so readers see the rows from before or after, and a load that fails
changes nothing.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import aggregate
from reelrank.operators.ranking import check_limit
from reelrank.plans import mart
from reelrank.session import work_path
from reelrank.sources.storage import VersionedTable
from reelrank.sources.tables import read_movies, read_ratings

TABLES = {
    "lnd_movie": "id BIGINT NOT NULL, movie_id BIGINT, title STRING, genres STRING",
    "lnd_rating": "id BIGINT NOT NULL, user_id BIGINT, movie_id BIGINT, rating DECIMAL(6,4), rated_at BIGINT",
    "dst_movie": "id BIGINT NOT NULL, movie_id BIGINT NOT NULL, title VARCHAR(255) NOT NULL, year INT NOT NULL, "
                 "genre VARCHAR(30) NOT NULL, rating DECIMAL(6,4) NOT NULL",
}

#: NULL, 0 and '' turn an argument off. Without a limit no ranking is needed, so no genre is gathered in one task.
RANKING_FUNCTION = """
CREATE OR REPLACE FUNCTION {database}.top_movies(
  n INT DEFAULT 3, genres STRING DEFAULT '', year_from INT DEFAULT 0, year_to INT DEFAULT 0, title STRING DEFAULT '')
RETURNS TABLE (genre STRING, title STRING, year INT, rating DECIMAL(6,4))
COMMENT 'The best-rated n movies of each genre'
RETURN
  WITH wanted AS (
    SELECT m.genre, m.title, m.year, m.rating, m.movie_id FROM {database}.dst_movie m
    WHERE (coalesce(top_movies.genres, '') = '' OR m.genre RLIKE concat('(?iu)', top_movies.genres))
      AND (coalesce(top_movies.title, '') = '' OR m.title RLIKE concat('(?iu)', top_movies.title))
      AND (coalesce(top_movies.year_from, 0) = 0 OR m.year >= top_movies.year_from)
      AND (coalesce(top_movies.year_to, 0) = 0 OR m.year <= top_movies.year_to)
  )
  SELECT genre, title, year, rating FROM wanted WHERE coalesce(top_movies.n, 0) = 0
  UNION ALL
  SELECT genre, title, year, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id) AS place
    FROM wanted)
  WHERE coalesce(top_movies.n, 0) <> 0 AND place <= top_movies.n
"""


class MovieDatabase:
    """The database ``name``, its files under ``root`` (by default a folder of that name in the shared folder)."""

    def __init__(self, spark: SparkSession, name: str = "movies_db", root: str | None = None):
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"not a database name: {name!r}")
        self.spark = spark
        self.name = name
        self.root = root or work_path(spark, "databases", name)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")

    def _show(self, table: str) -> None:
        """Point the catalogue's table at its current files."""
        path = VersionedTable(self.spark, posixpath.join(self.root, table)).current_path().replace("'", "\\'")
        if self.spark.catalog.tableExists(f"{self.name}.{table}"):
            self.spark.sql(f"ALTER TABLE {self.name}.{table} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {self.name}.{table} ({TABLES[table]}) USING parquet LOCATION '{path}'")

    def land(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Replace the rows of both landing tables."""
        for table, rows in (("lnd_movie", mart.landing_movies(movies)), ("lnd_rating", mart.landing_ratings(ratings))):
            mart.land(rows, posixpath.join(self.root, table))
            self._show(table)

    def build_mart(self) -> None:
        """Replace the mart with one made from the landing tables.

        Raises MartContractError, keeping the old mart, when a blocking rule is broken. Rows
        too long for the table go to the folder ``dst_movie_quarantine``.
        """
        totals = aggregate.decimal_totals(self.spark.table(f"{self.name}.lnd_rating"))
        candidates = mart.candidate_rows(self.spark.table(f"{self.name}.lnd_movie"), totals)
        kept, too_long = mart.checked_rows(mart.numbered(candidates))
        VersionedTable(self.spark, posixpath.join(self.root, "dst_movie_quarantine")).publish(too_long)
        # Sorted files let a query for a genre skip most of them.
        VersionedTable(self.spark, posixpath.join(self.root, "dst_movie")).publish(
            kept.select(*mart.MART_COLUMNS).repartitionByRange("genre", "rating").sortWithinPartitions("genre", "rating"))
        self._show("dst_movie")
        self.spark.sql(RANKING_FUNCTION.format(database=self.name))

    def top_movies(self, n: int = 3, genres: str = "", year_from: int = 0, year_to: int = 0, title: str = "") -> DataFrame:
        """The database's own ranking, called with these arguments."""
        before = self.spark.catalog.currentDatabase()
        # A table function is called by its plain name, which the current database resolves.
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            return self.spark.sql("SELECT * FROM top_movies(:n, :genres, :year_from, :year_to, :title)", args={
                "n": check_limit(n), "genres": genres, "year_from": year_from, "year_to": year_to, "title": title})
        finally:
            self.spark.catalog.setCurrentDatabase(before)


def movies_database(spark: SparkSession, data_dir: str, n: int = 3, genres: str = "", year_from: int = 0,
                    year_to: int = 0, title: str = "", name: str = "movies_db") -> DataFrame:
    """Set up the database ``name`` from the source tables, replacing its rows, and call its ranking."""
    database = MovieDatabase(spark, name)
    database.land(read_movies(spark, data_dir), read_ratings(spark, data_dir))
    database.build_mart()
    return database.top_movies(n, genres, year_from, year_to, title)
