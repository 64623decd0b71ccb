"""Near-duplicate documents by b-bit MinHash signatures and a multi-index Hamming join.

A document's signature is ``BANDS * WIDTH`` symbols of 16 bits, each the low bits of the
smallest value that one hash function takes on its shingles. Two documents differ in a
symbol with a chance of one minus their Jaccard similarity. The signature is split into
``BANDS`` chunks. By the pigeonhole principle, documents that differ in at most
``2 * BANDS - 1`` symbols have a chunk with at most one differing symbol. Every document
therefore files each chunk once per position with that position masked, and any such pair
meets under a common key. At a similarity of 0.85 a pair is missed with a chance of about
1 in 7,000 (every chunk would need two differing symbols), above it far less often.

Documents with equal shingle sets are handled as one. The rest are grouped by the keys they
share, and inside a group every pair is decided on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import whole_groups
from reelrank.llm.words import mix, text_blocks, word_hashes
from reelrank.operators.components import connected_components
from reelrank.sources.storage import stored

SHINGLE_WORDS = 5
BANDS = 7
WIDTH = 7
#: A group is compared in blocks of at most about so many documents and shingles.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 2_000_000

_FACTORS = np.random.default_rng(5).integers(1, 1 << 32, BANDS * WIDTH, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_PLACES = np.random.default_rng(6).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_MASKED = np.random.default_rng(7).integers(1, 1 << 63, (BANDS, WIDTH), dtype=np.uint64) | np.uint64(1)


def shingle_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words of each text, repeats included, and the texts' bounds.

    A text with one to four words has its whole word sequence as only shingle; a text
    without words has none.
    """
    (words,), bounds = word_hashes(texts)
    counts = np.diff(bounds)
    runs = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    doc = np.repeat(np.arange(len(counts)), runs)
    first = bounds[doc] + np.arange(offsets[-1]) - offsets[doc]
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    length = np.minimum(counts, SHINGLE_WORDS)[doc]
    total = length.astype(np.uint64)
    for place in range(SHINGLE_WORDS):
        word = padded[first + place]
        total += np.where(place < length, word, np.uint64(0)) * _PLACES[place]
    return mix(total), offsets


def _signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of symbols per text with shingles; ``offsets`` has no empty text."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, BANDS * WIDTH), np.uint16)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(short * factor, offsets[:-1]).astype(np.uint16)
    return out


def _masked_keys(signatures: np.ndarray) -> np.ndarray:
    """For every chunk and position, a key of the chunk's other symbols."""
    chunks = signatures.reshape(-1, BANDS, WIDTH).astype(np.uint64) + np.uint64(1)
    terms = mix(chunks * _MASKED)
    band = (np.arange(BANDS * WIDTH, dtype=np.uint64) + np.uint64(1)).reshape(BANDS, WIDTH)
    return mix(terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms + band).reshape(len(signatures), -1)


def _sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sizes = frame["text"].str.len().fillna(0).to_numpy(np.int64)
        for block in text_blocks(sizes):
            part = frame.iloc[block]
            shingles, offsets = shingle_hashes(part["text"].tolist())
            n = len(part)
            counts, sums, twists = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            for i in np.flatnonzero(np.diff(offsets)):
                own = np.unique(shingles[offsets[i]:offsets[i + 1]])
                counts[i], sums[i], twists[i] = len(own), own.sum(), np.bitwise_xor.reduce(own * _PLACES[0])
            keys: list = [None] * n
            full = np.flatnonzero(counts)
            if len(full):
                signed = _signatures(shingles, np.append(offsets[full], offsets[-1]))
                for i, row in zip(full, _masked_keys(signed).view(np.int64)):
                    keys[i] = row
            yield pd.DataFrame({"id": part["id"].to_numpy(), "n_shingles": counts,
                                "set_a": sums.view(np.int64), "set_b": twists.view(np.int64), "keys": keys})


def linked_sets(shingles: np.ndarray, offsets: np.ndarray, similarity_percent: int) -> np.ndarray:
    """Matrix of which sets i, j fulfil 100 * intersection >= percent * union.

    ``shingles[offsets[i]:offsets[i + 1]]`` are set i's distinct hashes. Only shingles that
    two sets share can add to an intersection, so the others are left out of the product.
    """
    sizes = np.diff(offsets)
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[order][shared], column[shared]
    column = np.cumsum(np.concatenate(([False], column[1:] != column[:-1]))) if len(column) else column
    common = np.zeros((n, n), np.float32)
    width = max(256, (1 << 23) // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (at, at + width))
        has = np.zeros((n, int(column[high - 1]) - at + 1), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= similarity_percent * (sizes[:, None] + sizes[None, :] - common)


def first_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest index reachable from it."""
    n = len(linked)
    near = linked | np.eye(n, dtype=bool)
    label = np.argmax(near, axis=1)
    while True:
        new = np.where(near, label[None, :], n).min(axis=1)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links_in_groups(similarity_percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "group"):
            group, ids = frame["group"].to_numpy(), frame["id"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]))
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for low, high in zip(cuts[:-1], cuts[1:]):
                if high - low < 2:
                    continue
                shingles, offsets = shingle_hashes(frame["text"].iloc[low:high].tolist())
                sets = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
                root = first_reachable(linked_sets(np.concatenate(sets), bounds, similarity_percent))
                moved = np.flatnonzero(root != np.arange(high - low))
                found.append((ids[low + moved], ids[low + root[moved]]))
            if found:
                yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]),
                                    "b": np.concatenate([f[1] for f in found])})
    return run


def near_duplicate_documents(docs: DataFrame, similarity_percent: int = 80, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are at least so similar.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (whether it is that id). A null or blank text has no shingles and links with nothing.
    Rows that repeat an id are all returned and share a component. Other columns are ignored.
    """
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    sketches = stored(rows.mapInPandas(
        _sketches, "id long, n_shingles long, set_a long, set_b long, keys array<long>"), "sketches")

    same_set = ["set_a", "set_b"]
    classes = stored(sketches.filter("n_shingles > 0").groupBy(same_set)
                     .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                          F.first("keys").alias("keys")), "classes")
    filed = classes.select("first_id", F.explode("keys").alias("key"))
    shared = stored(filed.groupBy("key").agg(F.min("first_id").alias("lead"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "shared-keys")
    meetings = (filed.join(shared, "key").filter("first_id <> lead")
                .select(F.col("first_id").alias("a"), F.col("lead").alias("b")))
    groups = stored(connected_components(meetings, "candidates"), "candidate-groups")

    sized = groups.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    blocks = stored(sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS),
                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")), "candidate-blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (groups.join(blocks, "component").withColumn("own", own).withColumn("other", other)
              .filter("blocks = 1 or other <> own")
              .select(F.col("node").alias("id"),
                      F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("group")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (rows.join(placed, "id").select("group", "id", "text")
             .repartition(partitions, "group").sortWithinPartitions("group", "id")
             .mapInPandas(_links_in_groups(similarity_percent), "a long, b long"))
    components = connected_components(links, "near-duplicates")

    named = stored(classes.select("first_id", *same_set)
                   .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
                   .select(*same_set, F.coalesce("component", "first_id").alias("component")), "named-classes")
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n_shingles", *same_set)
            .join(named, same_set, "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))
