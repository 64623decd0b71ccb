"""Reports on visits to the site, from the log of actions, and the ratings given there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import trim_spaces
from reelrank.operators.ranking import rank_within
from reelrank.plans.reports import FUTURE_EPOCH
from reelrank.session import fresh_work_path
from reelrank.sources.storage import PartitionedTable, stored
from reelrank.sources.tables import read_table


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit: user, device, time span, and what was viewed and rated.

    Repeated deliveries of an action count once; actions without a session are left out. A
    visit's actions are ordered by time (unusable times last), then event_id. User and
    device are the first known ones. ``rated_after_view`` counts ratings of a movie that the
    same visit viewed earlier.

    The first view of each movie is found by a grouped minimum and joined back, so a visit is
    never gathered in one place; a row that is its movie's first view counts it as viewed.
    """
    at = F.when((F.col("happened_at") >= 0) & (F.col("happened_at") < FUTURE_EPOCH), F.col("happened_at"))
    device = trim_spaces(F.lower("device"))
    actions = (read_table(spark, data_dir, "activity").where(F.col("session_id").isNotNull())
               .dropDuplicates(["event_id"])
               .select("session_id", "user_id", F.when(device != "", device).alias("device"), "action", "movie_id",
                       F.when(F.col("action") == "rate", F.col("rating")).alias("rating"), at.alias("at"),
                       F.struct(at.isNull().alias("untimed"), at.alias("at"), "event_id").alias("turn")))
    first_views = (actions.where((F.col("action") == "view") & F.col("movie_id").isNotNull())
                   .groupBy("session_id", "movie_id").agg(F.min("turn").alias("first_view")))

    def first_known(column: str):
        return F.min(F.when(F.col(column).isNotNull(), F.struct("turn", column)))[column].alias(column)

    return (actions.join(first_views, ["session_id", "movie_id"], "left")
            .groupBy("session_id")
            .agg(first_known("user_id"), first_known("device"),
                 F.min("at").alias("started_at"), F.max("at").alias("ended_at"),
                 F.count(F.lit(1)).alias("actions"),
                 F.count_if(F.col("turn") == F.col("first_view")).alias("movies_viewed"),
                 F.count("rating").alias("ratings"), F.avg("rating").alias("mean_rating"),
                 F.count_if(F.col("rating").isNotNull() & (F.col("first_view") < F.col("turn")))
                 .alias("rated_after_view")))


SESSION_ACTIVITY_SQL = """
WITH actions AS (
  SELECT DISTINCT ON (event_id) event_id, session_id, user_id, nullif(lower(trim(device, ' ')), '') AS device,
         action, movie_id, rating,
         CASE WHEN happened_at >= 0 AND happened_at < 4102444800 THEN happened_at END AS moment
  FROM activity WHERE session_id IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY moment NULLS LAST, event_id) AS place FROM actions
),
marked AS (
  SELECT *, min(CASE WHEN action = 'view' THEN place END) OVER (PARTITION BY session_id, movie_id) AS first_view
  FROM placed
)
SELECT session_id,
       arg_min(user_id, place) FILTER (user_id IS NOT NULL) AS user_id,
       arg_min(device, place) FILTER (device IS NOT NULL) AS device,
       min(moment) AS started_at, max(moment) AS ended_at, count(*) AS actions,
       count(DISTINCT movie_id) FILTER (action = 'view') AS movies_viewed,
       count(rating) FILTER (action = 'rate') AS ratings,
       avg(rating) FILTER (action = 'rate') AS mean_rating,
       count(rating) FILTER (action = 'rate' AND movie_id IS NOT NULL AND first_view < place) AS rated_after_view
FROM marked GROUP BY session_id
"""


def _timed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action once, with ``at`` (null where unusable) and ``turn``, its place in a visit's order."""
    at = F.when((F.col("happened_at") >= 0) & (F.col("happened_at") < FUTURE_EPOCH), F.col("happened_at"))
    return (read_table(spark, data_dir, "activity").dropDuplicates(["event_id"])
            .withColumn("at", at).withColumn("turn", F.struct(F.col("at").isNull().alias("untimed"), "at", "event_id")))


def movie_visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewed movie the visits that viewed it, and of these how many came from a search, rated or shared it.

    Actions are numbered in their visit by a distributed sort, so one long visit spreads over
    many tasks. The action before a movie's first view is then found by its number.
    """
    actions = _timed_actions(spark, data_dir).where("session_id IS NOT NULL").select(
        "session_id", "movie_id", "action", "rating", "turn")
    placed = stored(rank_within(actions, ["session_id"], ["turn"], rank_col="place", rank_type="long").drop("turn"), "visits")

    def place_of(condition, choose):
        return choose(F.when(condition, F.col("place")))

    action = F.col("action")
    seen = (placed.where("movie_id IS NOT NULL").groupBy("session_id", "movie_id")
            .agg(place_of(action == "view", F.min).alias("viewed"),
                 place_of((action == "rate") & F.col("rating").isNotNull(), F.max).alias("rated"),
                 place_of(action == "share", F.max).alias("shared")).where("viewed IS NOT NULL"))
    searches = placed.where(action == "search").select("session_id", (F.col("place") + 1).alias("viewed"), F.lit(True).alias("found"))
    return (seen.join(searches, ["session_id", "viewed"], "left").groupBy("movie_id")
            .agg(F.count("*").alias("visits"), F.count("found").alias("from_search"),
                 F.count_if(F.col("rated") > F.col("viewed")).alias("rated"),
                 F.count_if(F.col("shared") > F.col("viewed")).alias("shared")))


VISIT_FUNNEL_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER visit AS place, lag(action) OVER visit AS before
  FROM (SELECT DISTINCT ON (event_id) *, CASE WHEN happened_at >= 0 AND happened_at < 4102444800 THEN happened_at END AS moment
        FROM activity WHERE session_id IS NOT NULL)
  WINDOW visit AS (PARTITION BY session_id ORDER BY moment NULLS LAST, event_id)
),
views AS (
  SELECT session_id, movie_id, min(place) AS place, arg_min(coalesce(before, ''), place) AS before
  FROM placed WHERE action = 'view' AND movie_id IS NOT NULL GROUP BY ALL
)
SELECT movie_id, count(*) AS visits, count(*) FILTER (before = 'search') AS from_search,
       count(*) FILTER (EXISTS (SELECT 1 FROM placed p WHERE p.session_id = v.session_id AND p.movie_id = v.movie_id
                                AND p.place > v.place AND action = 'rate' AND rating IS NOT NULL)) AS rated,
       count(*) FILTER (EXISTS (SELECT 1 FROM placed p WHERE p.session_id = v.session_id AND p.movie_id = v.movie_id
                                AND p.place > v.place AND action = 'share')) AS shared
FROM views v GROUP BY movie_id
"""


def site_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings given on the site, once each; without a user they get the first one known in their visit."""
    actions = _timed_actions(spark, data_dir)
    visitors = (actions.where("session_id IS NOT NULL AND user_id IS NOT NULL").groupBy("session_id")
                .agg(F.min(F.struct("turn", "user_id"))["user_id"].alias("visitor")))
    given = actions.where("action = 'rate' AND movie_id IS NOT NULL AND rating IS NOT NULL")
    return given.join(visitors, "session_id", "left").select(
        "event_id", F.coalesce("user_id", "visitor").alias("user_id"), "movie_id", "rating", F.col("at").alias("rated_at"))


def import_site_ratings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the site's ratings to those stored under ``root``; returns the stored ratings.

    Each import is a partition of its own and holds only events that no earlier one has.
    """
    table = PartitionedTable(spark, root or fresh_work_path(spark, "site-ratings"), "load",
                             "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, load string")
    load = f"{len(table.partitions()) + 1:09d}"
    new = site_ratings(spark, data_dir).join(table.read().select("event_id"), "event_id", "left_anti")
    table.publish(new.withColumn("load", F.lit(load)), [load])
    return table.read().drop("load")


RATINGS_GIVEN_ON_SITE_SQL = """
WITH actions AS (
  SELECT DISTINCT ON (event_id) *, CASE WHEN happened_at >= 0 AND happened_at < 4102444800 THEN happened_at END AS moment
  FROM activity
),
visitors AS (
  SELECT DISTINCT ON (session_id) session_id, user_id AS visitor FROM actions
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL ORDER BY session_id, moment NULLS LAST, event_id
)
SELECT event_id, coalesce(user_id, visitor) AS user_id, movie_id, rating, moment AS rated_at
FROM actions LEFT JOIN visitors USING (session_id)
WHERE action = 'rate' AND movie_id IS NOT NULL AND rating IS NOT NULL
"""
