"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time is the
number of its source's words up to and including it, divided by the source's target. All
queues together are read in order of finish time until the total budget is spent, so at any
point each source has had its share. A source whose target exceeds its size is queued again
after its first pass, up to ``MAX_PASSES`` times.

Only DataFrame operations are used. Running totals are computed in two steps, over sums of
small ranges first and inside each range after, so that no task sorts a whole source or the
whole mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.storage import stored

MAX_PASSES = 3
#: Ranges of the shuffle order and of virtual time over which sums are taken first.
RANGES = 4096


def word_count(text):
    """Number of words, parted by space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` in words.

    Sources in code point order, null last, have the ``weights``, repeating. They share the
    sum of all sizes by weight; a target stops at ``MAX_PASSES`` times its source's size and
    the excess is shared by the others in the same way. There is one row per source, so
    the table is small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(1))
    full = F.col("source_size") * MAX_PASSES
    # Sources fill up in order of size per weight. With the first ones full, the rest stand at a
    # common level; it rises up to the right number of full sources and falls after it.
    ordered = everything.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    table = (sizes.withColumn("weight", weight).withColumn("fills_at", full / F.col("weight"))
             .withColumn("level", (F.sum("source_size").over(everything)
                                   - F.coalesce(F.sum(full).over(ordered), F.lit(0)))
                         / (F.sum("weight").over(everything)
                            - F.coalesce(F.sum("weight").over(ordered), F.lit(0.0))))
             .withColumn("level", F.max("level").over(everything)))
    return table.select("source", "source_size",
                        F.least(full.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` in words,
    ``source_size``, the source's ``target``, ``copies`` (0 to ``MAX_PASSES``) and ``taken``
    (size times copies). A source's taken words miss its target by about half a document. A
    null source is a source of its own. Documents without words are taken once if their
    source's first pass gets past them. Reruns take the same documents. Other columns are
    ignored.
    """
    order = F.xxhash64(F.lit(seed), docs[id_column])
    rows = stored(docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"),
                              word_count(docs[text_column]).alias("size"), order.alias("order"),
                              F.pmod(order, F.lit(RANGES)).alias("range")), "sizes")
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")), "source-ranges")
    targets = stored(source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights),
                     "targets")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("range").alias("part"), "before", "source_size", "target"))
    before = stored(before, "range-starts")
    inside = Window.partitionBy("source", "range").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = stored(
        rows.withColumn("within", F.sum("size").over(inside))
        .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
        .select("id", "source", "size", "order", "source_size", "target",
                (F.col("before") + F.col("within")).alias("upto")), "queues")

    def finish(turn):
        """Virtual finish time of the document's copy in pass ``turn``; null if the source gets nothing."""
        return F.when(F.col("target") > 0, (F.col("upto") + turn * F.col("source_size")) / F.col("target"))

    # The budget is spent near time 1. Find the range of virtual time in which that happens,
    # then the last document taken inside it.
    step = 2.0 / RANGES
    entries = (queued.filter("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
               .withColumn("finish", finish(F.col("turn")))
               .withColumn("slot", F.least(F.floor(F.col("finish") / step), F.lit(RANGES)).cast("int")))
    slots = entries.groupBy("slot").agg(F.sum("size").alias("words"))
    passed = Window.partitionBy(F.lit(1)).orderBy("slot")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    cut = (slots.withColumn("upto", F.sum("words").over(passed)).filter(F.col("upto") > budget + 0.5)
           .orderBy("slot").first())
    if cut is None:
        last = float("inf")
    else:
        room = budget - (cut["upto"] - cut["words"])
        spent = Window.partitionBy("slot").orderBy("finish", "order", "id")
        last = (entries.filter(F.col("slot") == cut["slot"]).withColumn("spent", F.sum("size").over(spent))
                .filter(F.col("spent") - F.col("size") / 2 <= room).agg(F.max("finish")).first()[0])
        last = cut["slot"] * step if last is None else last
    # A source's document across the cut is taken if at least half of it lies before.
    half = F.when(F.col("target") > 0, F.col("size") / 2 / F.col("target")).otherwise(0.0)
    copies = sum((F.when(finish(F.lit(turn)) - half <= last, 1).otherwise(0) for turn in range(MAX_PASSES)), F.lit(0))
    copies = F.when(F.col("size") == 0, F.least(copies, F.lit(1))).otherwise(copies)
    return (queued.withColumn("copies", copies)
            .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
