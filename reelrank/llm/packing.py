"""Documents as token pieces, packed into as few sequences of a fixed size as can be.

Only the lengths decide which pieces go together, and there are no more lengths than a
sequence has tokens. The plan is therefore made from the number of pieces of each length, in
much the same time for a thousand pieces as for a billion: one sequence after the other takes
the longest piece left and the combination of other lengths that leaves the least slack (a
subset sum over a bitset), and a combination is repeated for as long as its lengths last. Every
piece then looks up its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.storage import stored

#: How the tokenizer splits text before it merges bytes.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for text without two white-space characters in a row, at two thirds of the cost.
PLAIN_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_DOUBLE_SPACE = re.compile(r"\s\s")
#: No token reaches over the beginning of a word's own space, so long text is cut there.
_SAFE_CUT = re.compile(r" (?=[^\s\x1c-\x1f])")
_SLICE = 1 << 20
_FLUSH = 1 << 22
#: Bits for a piece's number among those of its length.
_NUMBER_BITS = 45


def load_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary and their ids, from a file of base64 lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)}


class Encoder:
    """Token ids of whole texts; names of special tokens are text like any other."""

    def __init__(self, ranks: dict[bytes, int]):
        from tiktoken import Encoding

        self.plain, self.any = (Encoding("byte-level", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                                for p in (PLAIN_SPLIT, SPLIT))

    def encode(self, text: str) -> np.ndarray:
        parts, at = [np.empty(0, np.uint32)], 0
        while at < len(text):
            cut = _SAFE_CUT.search(text, at + _SLICE)
            end = cut.start() if cut else len(text)
            part = text[at:end]
            parts.append((self.any if _DOUBLE_SPACE.search(part) else self.plain).encode_to_numpy(part))
            at = end
        return np.concatenate(parts)


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], size: int, end_id: int = 0, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The documents as pieces of at most ``size`` tokens, each document closed by ``end_id``.

    Only longer documents are cut; all their pieces but the first are full. Returns one row per
    piece: the id, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). A null text is an empty one and leaves a piece with
    only the end. Rows that repeat an id are all cut; other columns are ignored. A text is
    encoded a megabyte at a time and needs about 4 bytes a token besides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = docs.select(docs[id_column]).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows: list[tuple[int, int, int, bytes]] = []
            held = 0
            for row in range(len(batch)):
                ids = np.append(encoder.encode(batch["text"][row].as_py() or ""), end_id).astype("<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(end - size, 0) if piece else 0
                    rows.append((row, piece, start, ids[start:end].tobytes()))
                held += len(ids)
                if held > _FLUSH or row == len(batch) - 1:
                    at, piece, start, data = zip(*rows)
                    own = pa.array(data, pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                         pc.divide(pc.binary_length(own), 4).cast(pa.int64()), own],
                        ["id", "piece", "start", "length", "ids"])
                    rows, held = [], 0

    pieces = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_column)


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The longest length left and the combination of others that fills ``size`` best: pieces by length.

    ``counts`` has the pieces left by length, longest length first. Bit b of ``reach`` says
    whether some combination of the lengths so far adds up to b.
    """
    longest = next(iter(counts))
    room = size - longest
    reach, full = 1, (1 << (room + 1)) - 1
    steps = []
    for length, left in counts.items():
        if length > room:
            continue
        left = min(left - (length == longest), room // length)
        take = 1
        while left > 0 and not reach >> room:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & full
            left -= take
            take *= 2
        if reach >> room:
            break
    chosen, filled = {longest: 1}, reach.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] = chosen.get(length, 0) + take
            filled -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    One row per length and combination: length, number of the first piece meant, pieces of the
    length in each sequence, first sequence and the offset there. The next pieces take the
    following places, sequence after sequence.
    """
    left = dict(sorted(counts.items(), reverse=True))
    placed = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        chosen = fullest(left, size)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, placed[length], n, sequence, offset))
            placed[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Place pieces with a ``length`` from 1 to ``size`` in sequences of ``size`` tokens.

    Returns the rows with ``sequence_id`` and ``offset`` (the tokens before the piece in its
    sequence, without gaps from 0). Columns of these names are replaced, others stay. Any
    length outside the range, or null, is an error.
    """
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset")
    fits = F.coalesce(F.col("length").between(1, size), F.lit(False))
    checked = F.when(fits, F.col("length")).otherwise(F.raise_error(F.lit(f"a piece's length is not from 1 to {size}")))
    # The stored row numbers hold a task and a place in it, so a number never changes on a retry.
    rows = stored(kept.withColumns({"length": checked.cast("long"), "_row": F.monotonically_increasing_id()}), "pieces")
    task = F.shiftright("_row", 33).alias("_task")
    of_length = Window.partitionBy("length")
    sizes = stored(rows.groupBy("length", task).agg(F.count("*").alias("_pieces")).withColumn(
        "_before", F.sum("_pieces").over(of_length.orderBy("_task")) - F.col("_pieces")), "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_pieces").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(counts, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        rows = plan.value
        length, number = lengths.to_numpy(np.int64), numbers.to_numpy(np.int64)
        row = rows[np.searchsorted((rows[:, 0] << _NUMBER_BITS) + rows[:, 1],
                                   (length << _NUMBER_BITS) + number, side="right") - 1]
        turn, slot = np.divmod(number - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + turn, "offset": row[:, 4] + slot * length})

    in_task = Window.partitionBy("length", "_task").orderBy("_row")
    numbered = (rows.withColumn("_task", task).withColumn("_number", F.row_number().over(in_task) - 1)
                .join(sizes, ["length", "_task"]))
    return (numbered.withColumn("_place", place("length", F.col("_before") + F.col("_number")))
            .select(*kept.columns, "_place.sequence_id", "_place.offset"))
