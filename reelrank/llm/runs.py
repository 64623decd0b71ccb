"""Periodic runs of words: stretches that repeat themselves at least four times over.

A run with period q looks the same q words further on, so whatever is chosen by local
content alone repeats at distance q inside it. At the scale k, which serves periods from
k/2 + 1 to k, a position is chosen if the hash of the k words from there on is the smallest
in some window of k/2 positions. Two neighbouring choices with equal hashes at such a
distance are the seed of a run; the seed is extended word by word, so no run rests on a hash.
Periods of up to ``SHORT`` words are found by comparing all words with those q further on.

All texts of a block are searched together, each followed by a mark that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.words import mix, text_blocks

#: A run holds its period at least so often, and at least so many words.
REPEATS = 4
LEAST_WORDS = 6
#: Periods up to this length are found by direct comparison.
SHORT = 8
_SLICE = 1 << 20
_BLOCK = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ASCII_SPACE = b" \t\n\r\x0b\x0c"


@dataclass
class Words:
    """The words of a block of texts as numbers: ``codes[bounds[i]:bounds[i + 1] - 1]`` are text i's.

    The last code of each text is its mark, a negative number.
    """

    codes: np.ndarray
    bounds: np.ndarray
    names: list[bytes]


def _slices(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about a megabyte that end between words."""
    at = 0
    while at < len(data):
        end = at + _SLICE
        while end < len(data) and data[end] not in _ASCII_SPACE:
            end += 1
        yield data[at:end]
        at = end


def number_words(texts: list[str | None]) -> Words:
    """Number the words of the texts, parted by ASCII white space; None has no words."""
    numbers: dict[bytes, int] = {}
    parts, lengths = [], []
    for i, text in enumerate(texts):
        found = 0
        for piece in _slices((text or "").encode()):
            words = piece.split()
            parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            found += len(words)
        parts.append(np.array([-1 - i]))
        lengths.append(found + 1)
    codes = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return Words(codes, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), list(numbers))


def _direct(codes: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 word of all stretches with this period that are long enough."""
    same = np.zeros(max(len(codes) - period, 0) + 2, bool)
    np.equal(codes[period:], codes[:-period], out=same[1:-1])
    edges = np.flatnonzero(same[1:] != same[:-1])
    first, last = edges[::2], edges[1::2] + period
    long = last - first >= max(LEAST_WORDS, REPEATS * period)
    return first[long], last[long]


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The chosen value (smallest or largest) of every ``width`` (a power of two) values in a row."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some window of ``width`` hashes."""
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), width, np.maximum) == hashes)


def _seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each scale, positions and the distances at which their surroundings repeat."""
    sizes = np.diff(words.bounds)
    hashes = mix(words.codes.view(np.uint64) * _FACTOR + _FACTOR)
    place = np.arange(len(hashes))
    span = 1
    while True:
        # Texts too short for a run at this scale, or at the first one, are left out from here on.
        held = sizes > REPEATS * (max(span // 2, SHORT) + 1)
        if not held.all():
            inside = np.repeat(held, sizes)
            hashes, place, sizes = hashes[inside], place[inside], sizes[held]
        if not len(sizes):
            return
        if span > SHORT:
            chosen = _minimizers(hashes, span // 2)
            order = chosen[np.argsort(hashes[chosen], kind="stable")]
            gap = order[1:] - order[:-1]
            equal = (hashes[order[1:]] == hashes[order[:-1]]) & (gap > span // 2) & (gap <= span)
            yield place[order[:-1][equal]], gap[equal]
        # Whatever reaches beyond the last text contains its mark and is like nothing else.
        hashes = mix(hashes * _FACTOR + np.concatenate((hashes[span:], np.zeros(span, np.uint64))))
        span *= 2


def _same_until(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """First position from ``at`` on, in the direction ``step``, where the word ``period`` further on differs."""
    size = 64
    while True:
        low, high = (at, min(at + size, len(codes) - period)) if step > 0 else (max(at - size + 1, 0), at + 1)
        if low >= high:
            return at
        differs = codes[low:high] != codes[low + period:high + period]
        if differs.any():
            return low + int(differs.argmax()) if step > 0 else high - 1 - int(differs[::-1].argmax())
        at = high if step > 0 else low - 1
        size *= 2


def _extended(codes: np.ndarray, seeds: np.ndarray, periods: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs (first word, last + 1, period) around the seeds, each once."""
    order = np.lexsort((seeds, periods))
    before, end = 0, 0
    for at, period in zip(seeds[order].tolist(), periods[order].tolist()):
        if period == before and at < end:
            continue
        first = _same_until(codes, at, period, -1) + 1
        end, before = _same_until(codes, at, period, 1), period
        if end + period - first >= REPEATS * period:
            yield first, end + period, period


def runs_of(words: Words) -> np.ndarray:
    """All runs as rows (first word, words, period), by first word and period; places count in ``codes``."""
    found = []
    for period in range(1, SHORT + 1):
        first, last = _direct(words.codes, period)
        found.append(np.stack((first, last - first, np.full(len(first), period)), axis=1))
    for seeds, periods in _seeds(words):
        rows = [(first, last - first, period) for first, last, period in _extended(words.codes, seeds, periods)]
        found.append(np.array(rows, np.int64).reshape(-1, 3))
    runs = np.concatenate(found)
    # A stretch repeats at every multiple of its period too: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: Words, runs: np.ndarray) -> list[bytes]:
    """Each text's words joined by one space, without those of a run after its first period."""
    change = np.zeros(len(words.codes) + 1, np.int32)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    out = []
    for low, high in zip(words.bounds[:-1], words.bounds[1:] - 1):
        own = words.codes[low:high][kept[low:high]]
        out.append(b" ".join([b" ".join(map(words.names.__getitem__, own[at:at + _SLICE].tolist()))
                              for at in range(0, len(own), _SLICE)]))
    return out


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text and the text without their repetitions.

    A run is a stretch of words with smallest period q, at least ``REPEATS`` times q and
    ``LEAST_WORDS`` long, that can't be extended. Returns one row per row of ``docs``: the id,
    ``runs`` (array of start, length and period in words, by start and period) and ``collapsed``
    (the words joined by one space, each run cut down to its first period). Null, empty and
    blank texts have no runs and collapse to empty text. Repeated ids are no problem; other
    columns are ignored. A text is handled whole, in about 100 bytes of memory a word.
    """
    id_field = docs.select(docs[id_column].alias("id")).schema[0]
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for block in text_blocks(sizes, _BLOCK):
                part = batch.slice(block.start, block.stop - block.start)
                words = number_words(part["text"].to_pylist())
                runs = runs_of(words)
                cuts = np.searchsorted(runs[:, 0], words.bounds)
                owner = np.repeat(np.arange(len(part)), np.diff(cuts))
                columns = [runs[:, 0] - words.bounds[owner], runs[:, 1], runs[:, 2]]
                yield pa.RecordBatch.from_arrays([
                    part["id"],
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                             pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                                        fields=list(run))),
                    pa.array(collapsed(words, runs), pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    found = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(
        search, f"id {id_field.dataType.simpleString()}, "
                "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
