"""64-bit hashes of every word of a batch of texts, computed on whole byte arrays.

A word's hash is a polynomial in its bytes. Running sums over the bytes give the hash
of any stretch with one subtraction, so words and word prefixes cost about the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np

#: Bytes that part words: space and the control characters tab to carriage return.
WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
#: Every ASCII character that is not a letter.
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())

_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 18


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the odd base modulo 2**64, and their inverses."""
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=8)
def _byte_map(separators: bytes) -> np.ndarray:
    """Lower-cases A-Z, maps separators to 0 and keeps every other byte distinct from 0."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _windows(data: np.ndarray) -> Iterable[tuple[int, int]]:
    """Stretches of about 256 KB, longer where a word is; ``data`` ends with a separator."""
    at = 0
    while at < len(data):
        end = min(at + _WINDOW, len(data))
        gaps = np.flatnonzero(data[at:end] == 0)
        end = at + int(gaps[-1]) + 1 if len(gaps) else end + int(np.argmax(data[end:] == 0)) + 1
        yield at, end
        at = end


def word_hashes(texts: Sequence[str | None], separators: bytes = WHITE_SPACE,
                prefixes: Sequence[int | None] = (None,)) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the words of ``texts`` after lower-casing A-Z; None counts as an empty text.

    Returns one hash array per entry of ``prefixes`` (None: the whole word, n: its first
    n bytes) and the bounds of the texts: words ``bounds[i]:bounds[i + 1]`` are text i's.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.fromiter((len(c) + 1 for c in coded), np.int64, len(coded))
    gap = separators[-1:]
    data = _byte_map(separators)[np.frombuffer(gap.join([*coded, b""]), np.uint8)]
    del coded
    found: list[list[np.ndarray]] = [[] for _ in prefixes]
    starts_found = [np.empty(0, np.int64)]
    for at, end in _windows(data):
        part = data[at:end]
        inside = np.concatenate(([False], part != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        power, inverse = _powers(1 << max(18, int(len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part.astype(np.uint64) * power[:len(part)], out=sums[1:])
        for kind, n in enumerate(prefixes):
            stop = ends if n is None else np.minimum(ends, starts + n)
            found[kind].append(mix((sums[stop] - sums[starts]) * inverse[starts]))
        starts_found.append(starts + at)
    starts = np.concatenate(starts_found)
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    return [np.concatenate([np.empty(0, np.uint64), *f]) for f in found], bounds


def text_blocks(sizes: np.ndarray, limit: int = 1 << 23) -> Iterable[slice]:
    """Slices of consecutive texts whose sizes sum to at most ``limit``, or single longer texts."""
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if i > at and total + size > limit:
            yield slice(at, i)
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield slice(at, len(sizes))
