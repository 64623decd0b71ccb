"""Groups of users with similar taste, by the genres they rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.session import materialize
from reelrank.sources.tables import read_movies, read_ratings

# Squared distances up to this are rounding: the profile is its group's centre.
SAME_POINT = 1e-18


def taste_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user with a rating of a movie that has genres: user_id, profile.

    ``profile`` holds one number per genre of the catalogue, in name order: the share of
    the user's ratings whose movie has that genre. The shares are averages over the
    ratings, combined before the shuffle, so a user with very many ratings is one row there.
    """
    listed = (movies.select("movie_id", text.distinct_genres("genres").alias("genres"))
              .where(F.size("genres") > 0))
    genres = [r[0] for r in listed.select(F.explode("genres").alias("g")).distinct().orderBy("g").collect()]
    shares = [F.avg(F.array_contains("genres", g).cast("double")) for g in genres]
    return (ratings.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
            .join(listed, "movie_id")
            .groupBy("user_id").agg(F.array(*shares).cast("array<double>").alias("profile")))


def _closest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``centres`` (ties to the first) to each point: its number from 0 and the squared distance."""
    gaps = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
    return gaps.argmin(axis=1), gaps.min(axis=1)


def _nearest(centres: np.ndarray, profile: str) -> Column:
    """The number, from 0, of the nearest of ``centres``."""
    def find(profiles: pd.Series) -> pd.Series:
        return pd.Series(_closest(np.stack(profiles.to_numpy()), centres)[0])

    return F.pandas_udf(find, "int")(F.col(profile))


def _sweep(profiles: DataFrame, centres: np.ndarray, last: np.ndarray) -> dict[int, tuple]:
    """Per centre that is nearest to some users: their number, how many of them were not nearest to it
    among ``last``, the sum of their profiles, and the farthest profile after its squared distance.

    Each task adds up its own users, straight from the columns, and returns one row per centre.
    """
    def added(a: tuple | None, b: tuple) -> tuple:
        return b if a is None else (a[0] + b[0], a[1] + b[1], a[2] + b[2], max(a[3], b[3]))

    def add_up(batches):
        found = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch["profile"].flatten().to_numpy().reshape(batch.num_rows, -1)
            (at, gap), was = _closest(points, centres), _closest(points, last)[0]
            for number in np.unique(at).tolist():
                mine = at == number
                most = gap[mine].max()
                farthest = max(points[mine & (gap == most)].tolist())
                found[number] = added(found.get(number), (int(mine.sum()), int((was[mine] != number).sum()),
                                                          points[mine].sum(axis=0), (float(most), farthest)))
        yield pa.RecordBatch.from_pylist(
            [{"number": n, "users": users, "moved": moved, "total": total.tolist(), "gap": gap, "farthest": farthest}
             for n, (users, moved, total, (gap, farthest)) in found.items()],
            pa.schema({"number": pa.int32(), "users": pa.int64(), "moved": pa.int64(), "total": pa.list_(pa.float64()),
                       "gap": pa.float64(), "farthest": pa.list_(pa.float64())}))

    groups = {}
    for r in profiles.select("profile").mapInArrow(
            add_up, "number int, users long, moved long, total array<double>, gap double, farthest array<double>").collect():
        groups[r["number"]] = added(groups.get(r["number"]), (r["users"], r["moved"], np.array(r["total"]),
                                                              (r["gap"], r["farthest"])))
    return groups


def group_profiles(profiles: DataFrame, k: int, tolerance: float = 0.001, max_sweeps: int = 200,
                   seed: int = 42) -> DataFrame:
    """Split ``profiles`` (user_id, profile) into ``k`` groups by k-means: user_id, group_id (1 to k).

    Spark's k-means gives the first centres. It may leave groups out, so sweeps follow in
    which an empty group restarts at a profile far from its centre, and every other centre
    moves to the mean of its users. They end when at most ``tolerance`` of the users are
    nearer to another group's mean than to their own. With fewer than ``k`` different
    profiles each is a group of its own. Only the centres and one row per task and group
    reach Spark's driver.
    """
    points = profiles.select(array_to_vector("profile").alias("features"))
    # Profiles are small and read in every sweep, so a sweep's time is mostly that of starting its tasks: one per core.
    profiles = profiles.coalesce(profiles.sparkSession.sparkContext.defaultParallelism)
    if profiles.isEmpty():
        return profiles.select("user_id", F.lit(1).alias("group_id"))
    users = profiles.count()
    found = KMeans(k=k, seed=seed, maxIter=50).fit(points).clusterCenters() if k > 1 else []
    centres = np.array([*found, *[profiles.first()["profile"]] * (k - len(found))])
    before = None  # the centres that the present ones are the means of
    for _ in range(max_sweeps):
        last = centres if before is None else before
        groups = _sweep(profiles, centres, last)
        if before is not None and sum(moved for _, moved, _, _ in groups.values()) <= tolerance * users:
            return profiles.select("user_id", (_nearest(before, "profile") + 1).alias("group_id"))
        empty = sorted(set(range(k)) - set(groups))
        far = sorted((farthest for _, _, _, farthest in groups.values() if farthest[0] > SAME_POINT), reverse=True)
        before = None if empty and far else centres
        centres = centres.copy()
        for number, (size, _, total, _) in groups.items():
            centres[number] = total / size
        for number, (_, profile) in zip(empty, far):
            centres[number] = profile
    raise RuntimeError(f"users still changed groups after {max_sweeps} sweeps")


def user_taste_groups(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Users in ``k`` groups by the genres they rate: user_id, group_id (1 to k)."""
    profiles = taste_profiles(read_movies(spark, data_dir), read_ratings(spark, data_dir))
    return group_profiles(materialize(profiles), k)
