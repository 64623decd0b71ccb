"""Per-group ranking and top-N.

Two strategies, picked by the limit:

* A small limit (1..1000) uses ``row_number`` over a window with ``rank <= n``.
  Spark plans this as ``WindowGroupLimit``: every map task keeps only its own
  best n rows per group before the shuffle, so even a genre holding a third of
  all movies sends at most n rows per task to the final window.
* No limit (or a large one) would put a whole group into one task. Instead the
  rows are sorted globally (a range shuffle that splits big groups over many
  tasks), numbered within each task, and each task's numbers are shifted by the
  row counts of the same group in earlier tasks. The shift table has at most one
  row per (task, group) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize, shared_dir

# Limits up to this value are planned with WindowGroupLimit (Spark's own default threshold).
WINDOW_LIMIT_MAX = 1000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def movie_order(score: str = "mean_rating") -> list[Column]:
    """Ranking order of the movie lists: score desc, year desc, title asc (binary), movie_id."""
    return [F.col(score).desc_nulls_last(), F.col("year").desc_nulls_last(),
            F.col("title").asc_nulls_last(), F.col("movie_id").asc_nulls_last()]


def check_limit(n: int | None) -> int:
    """0 or None means no limit; a negative limit is an error."""
    if n is None:
        return 0
    n = int(n)
    if n < 0:
        raise ValueError(f"n must be 0 (no limit) or positive, got {n}")
    return n


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence, limit: int | None = None,
                rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Add ``rank_col``: 1, 2, ... per group in ``order`` (ties get distinct numbers).

    With ``limit`` > 0 only rows with rank <= limit are kept. ``rank_type`` is the
    type of the numbers ('long' for numbering a whole table).
    """
    limit = check_limit(limit)
    order = [_as_col(c) for c in order]
    if 0 < limit <= WINDOW_LIMIT_MAX:
        w = Window.partitionBy(*groups).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(w).cast(rank_type))
                .where(F.col(rank_col) <= F.lit(limit)))
    ranked = _sorted_rank(df, groups, order, rank_col, rank_type)
    if limit:
        ranked = ranked.where(F.col(rank_col) <= F.lit(limit))
    return ranked


def _sorted_rank(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                 rank_col: str, rank_type: str) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)  # reliable checkpoints go to the shared folder
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    # Numbers are taken after the global sort; checkpointing pins the partitioning
    # and row order so that the numbers and the shift table agree on retries.
    seq = materialize(df.orderBy(*keys).withColumn("_seq", F.monotonically_increasing_id()))
    seq = seq.withColumn("_task", F.shiftright("_seq", 33))
    per_task = (seq.groupBy(*groups, "_task")
                .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    # The shift table has at most (tasks + groups) rows, so this window is small.
    by_group = Window.partitionBy(*groups) if groups else Window
    earlier = by_group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    if not groups:  # One row per task, so the sorted rows need not move again.
        shifts = F.broadcast(shifts)
    q = seq.alias("q")
    s = shifts.alias("s")
    cond = [F.col(f"q.{g}").eqNullSafe(F.col(f"s.{g}")) for g in groups]
    cond.append(F.col("q._task") == F.col("s._task"))
    rank = (F.col("q._seq") - F.col("s._first") + F.col("s._before") + 1).cast(rank_type)
    return q.join(s, cond, "inner").select(*[F.col(f"q.{c}") for c in df.columns],
                                           rank.alias(rank_col))


def ranked_list(df: DataFrame, groups: Sequence[str], rank_col: str, fields: Sequence[str],
                list_col: str) -> DataFrame:
    """One row per group with its rows as an array of structs in rank order.

    The group's rows are gathered into one value, so the caller must bound them
    (for example by a top-N limit) before calling this.
    """
    entries = F.struct(F.col(rank_col).alias("_r"), *[F.col(f) for f in fields])
    return (df.groupBy(*groups)
            .agg(F.array_sort(F.collect_list(entries)).alias("_items"))
            .select(*groups, F.transform("_items", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
                    .alias(list_col)))
