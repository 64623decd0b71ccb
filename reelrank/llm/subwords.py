"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

All distinct words of a block of texts are segmented together. Adjacent symbols that form a
vocabulary piece are the candidates on a word's agenda, and each round merges every word's
first-ranked one. Without dropout the result equals SentencePiece's own. Very long words,
such as text without spaces, get an agenda of their own so that their rounds stay cheap.

With dropout a keyed hash decides for each candidate whether it is skipped for good. The
key is the seed, the text's key, the word with its position in the text and the candidate's
place in the word: every occurrence of a word is cut on its own, and a rerun gives the same
pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import mix, text_blocks

SPACE = "▁"
#: Words of more characters get a heap of their own.
LONG_WORD = 200
#: Bytes of text encoded at a time; the arrays beside them take some 100 times as much.
BLOCK = 1 << 20
_NONE = np.int64(-1)
_NEVER = np.iinfo(np.int64).max
_GONE = -2
_BASE = np.uint64(0x9E3779B97F4A7C15)


class WordStore:
    """The pieces that words met before have without dropout, by hash, so that common words are
    segmented once.

    It is emptied when it holds over ``LIMIT`` words, which bounds its memory; that changes
    no result.
    """

    LIMIT = 400_000

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.begin = self.size = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` are not held."""
        if len(self.keys) > self.LIMIT:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        return np.append(self.keys, 0)[at] != keys if len(self.keys) else np.ones(len(keys), bool)

    def add(self, keys: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        begin = len(self.ids) + np.cumsum(size) - size
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.size = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.begin, begin), (self.size, size)))
        self.ids = np.concatenate((self.ids, ids))


@dataclass
class Pieces:
    """A vocabulary as arrays: which pairs of pieces merge, their order, and each piece's bytes."""

    char_id: np.ndarray        #: code point to piece id, -1 where the vocabulary lacks it
    slots: np.ndarray          #: open-addressing table of left * 2**32 + right
    merged: np.ndarray         #: the piece in each slot
    rank: np.ndarray           #: merge order by piece id
    byte_id: np.ndarray        #: byte value to piece id
    data: np.ndarray           #: all pieces' bytes
    starts: np.ndarray
    lengths: np.ndarray
    shift: np.uint64
    known: WordStore = field(default_factory=lambda: WordStore(), repr=False)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, -1 if none."""
        key = (left.astype(np.int64) << 32) | right
        slot = ((key.view(np.uint64) * _BASE) >> self.shift).astype(np.int64)
        got = self.slots[slot]
        out = np.where(got == key, self.merged[slot], -1)
        out[(left < 0) | (right < 0)] = -1
        open_ = np.flatnonzero((got != key) & (got != _NONE))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.slots) - 1)
            got = self.slots[slot[open_]]
            hit = got == key[open_]
            out[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (got != _NONE)]
        out[(left < 0) | (right < 0)] = -1
        return out


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece BPE model that has byte pieces (on the driver)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    text = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size)
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids = {text[i]: i for i in plain}
    scores = np.array([-model.get_score(i) for i in range(size)])
    char_id = np.full(0x110000, -1, np.int32)
    pairs = []
    for piece, i in ids.items():
        if len(piece) == 1:
            char_id[ord(piece)] = i
        for cut in range(1, len(piece)):
            left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
            if left is not None and right is not None:
                pairs.append(((left << 32) | right, i))
    char_id[ord(" ")], char_id[ord(SPACE)] = char_id[ord(SPACE)], -1
    bits = max(4, (4 * len(pairs)).bit_length())
    slots, merged = np.full(1 << bits, _NONE), np.full(1 << bits, -1, np.int64)
    for key, i in pairs:
        slot = ((key * int(_BASE)) & (2**64 - 1)) >> (64 - bits)
        while slots[slot] != _NONE:
            slot = (slot + 1) & ((1 << bits) - 1)
        slots[slot], merged[slot] = key, i
    byte_id = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    coded = [b""] * size
    for i in plain:
        coded[i] = text[i].replace(SPACE, " ").encode()
    for b, i in enumerate(byte_id):
        coded[i] = bytes([b])
    lengths = np.array([len(c) for c in coded])
    return Pieces(char_id, slots, merged, np.unique(scores, return_inverse=True)[1].astype(np.int32), byte_id,
                  np.frombuffer(b"".join(coded), np.uint8), np.cumsum(lengths) - lengths, lengths,
                  np.uint64(64 - bits))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of each stretch, one stretch after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _segment(pieces: Pieces, points: np.ndarray, counts: np.ndarray, keys: np.ndarray,
             dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words given as code points, one word after another, and each word's number.

    ``counts`` holds the words' lengths, ``keys`` the key of a candidate at each character.
    """
    bound = np.uint64(min(max(dropout, 0.0), 1.0) * (2**64 - 2**11))

    def candidates(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        new = pieces.merge_of(left, right)
        if dropout > 0:
            new[mix(keys[place] + mix(new.view(np.uint64) * _BASE)) < bound] = -1
        return new

    symbol = pieces.char_id[points].astype(np.int64)
    place = np.arange(len(points))
    word, size = np.arange(len(counts)), counts
    done: list[tuple[np.ndarray, ...]] = []
    long_words = np.flatnonzero(counts > LONG_WORD)
    if len(long_words):
        starts = np.cumsum(counts) - counts
        for i in long_words:
            done.append((np.array([i]), *_long_word(pieces, symbol, int(starts[i]), int(counts[i]), candidates)))
        keep = np.repeat(counts <= LONG_WORD, counts)
        symbol, place = symbol[keep], place[keep]
        word = np.flatnonzero(counts <= LONG_WORD)
        size = counts[word]
    if len(symbol):
        last = np.cumsum(size) - 1
        candidate = candidates(symbol, np.append(symbol[1:], -1), place)
        candidate[last] = -1
    while len(symbol):
        order = (pieces.rank[candidate].astype(np.int64) << 32) | np.arange(len(symbol))
        order[candidate < 0] = _NEVER
        best = np.minimum.reduceat(order, np.cumsum(size) - size)
        active = best < _NEVER
        kept = np.repeat(active, size)
        if not active.all():
            done.append((word[~active], size[~active], symbol[~kept], place[~kept]))
        at = best[active] & 0xFFFFFFFF
        symbol[at] = candidate[at]
        kept[at + 1] = False
        shift = np.cumsum(kept) - 1
        symbol, place, candidate = symbol[kept], place[kept], candidate[kept]
        word, size = word[active], size[active] - 1
        if not len(word):
            break
        at = shift[at]
        first = np.cumsum(size) - size
        right = at[at + 1 < first + size]
        candidate[at] = -1
        left = at[at > first] - 1
        near = np.concatenate((left, right))
        candidate[near] = candidates(symbol[near], symbol[near + 1], place[near])
    word, size, symbol, place = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word)
    begin = np.cumsum(size) - size
    turn = spread(begin[order], size[order])
    return _with_bytes(pieces, points, symbol[turn], place[turn], size[order])


def _long_word(pieces: Pieces, symbol: np.ndarray, start: int, count: int, candidates) -> tuple[np.ndarray, ...]:
    """One word by a heap of candidates: its length in pieces, the symbols and their places."""
    own = symbol[start:start + count].tolist()
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    place = np.arange(start, start + count - 1)
    first = candidates(symbol[place], symbol[place + 1], place).tolist()
    heap = [(int(pieces.rank[m]), i, m, own[i], own[i + 1]) for i, m in enumerate(first) if m >= 0]
    heapq.heapify(heap)
    while heap:
        _, i, merged, left, right = heapq.heappop(heap)
        j = after[i]
        if own[i] != left or j >= count or own[j] != right:
            continue
        own[i], own[j], after[i] = merged, _GONE, after[j]
        if after[j] < count:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < count:
                m = int(candidates(np.array([own[a]]), np.array([own[b]]), np.array([start + a]))[0])
                if m >= 0:
                    heapq.heappush(heap, (int(pieces.rank[m]), a, m, own[a], own[b]))
    left = np.array(own)
    stays = np.flatnonzero(left != _GONE)
    return np.array([len(stays)]), left[stays], start + stays


def _with_bytes(pieces: Pieces, points: np.ndarray, symbol: np.ndarray, place: np.ndarray,
                size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that the vocabulary lacks by the pieces of their UTF-8 bytes."""
    rare = np.flatnonzero(symbol < 0)
    if not len(rare):
        return symbol.astype(np.int32), size
    coded = np.frombuffer(points[place[rare]].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
    width = np.ones(len(symbol), np.int64)
    width[rare] = np.diff(np.append(np.flatnonzero((coded & 0xC0) != 0x80), len(coded)))
    out = np.repeat(symbol, width)
    out[out < 0] = pieces.byte_id[coded]
    return out.astype(np.int32), np.add.reduceat(width, np.cumsum(size) - size)


def encode_bytes(pieces: Pieces, data: np.ndarray, offsets: np.ndarray, dropout: float = 0.0,
                 keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts given as one UTF-8 array; returns all piece ids and the texts' bounds.

    Each text gets one leading space, as SentencePiece adds it. An empty text has no pieces.
    """
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes)
    bounds = np.zeros(len(sizes) + 1, np.int64)
    if not len(full):
        return np.empty(0, np.int32), bounds
    lengths = sizes[full] + 1
    firsts = np.cumsum(lengths) - lengths
    stream = np.empty(lengths.sum(), np.uint8)
    stream[firsts] = 32
    inside = np.ones(len(stream), bool)
    inside[firsts] = False
    stream[inside] = data[offsets[0]:offsets[-1]]
    space, line = stream == 32, stream == 10
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins |= line
    begins[1:] |= line[:-1]
    begins[firsts] = True
    starts = np.flatnonzero(begins)
    spans = np.diff(np.append(starts, len(stream)))

    def segmented(chars: np.ndarray, spans: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer(chars.tobytes().decode().encode("utf-32-le"), np.uint32)
        lead = np.cumsum((chars & 0xC0) != 0x80)
        counts = np.diff(lead[np.cumsum(spans) - 1], prepend=0)
        place = spread(np.zeros(len(counts), np.int64), counts).astype(np.uint64)
        return _segment(pieces, points, counts, np.repeat(hashes, counts) + place * _BASE, dropout)

    # The hash of every word, from running sums over windows that restart the powers.
    hashes = _span_hashes(stream, starts, spans)
    if dropout > 0:
        first_words = np.searchsorted(starts, firsts)
        words = np.diff(np.append(first_words, len(starts)))
        position = spread(np.zeros(len(words), np.int64), words).astype(np.uint64)
        hashes = mix(hashes + mix(np.repeat(keys[full], words) + position * _BASE) * _BASE)
        out, lengths_of = segmented(stream, spans, hashes)
    else:
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = pieces.known
        new = known.missing(distinct)
        if new.any():
            own = sample[new]
            known.add(distinct[new], *segmented(stream[spread(starts[own], spans[own])], spans[own], distinct[new]))
        held = np.searchsorted(known.keys, distinct)
        lengths_of = known.size[held][which]
        out = known.ids[spread(known.begin[held][which], lengths_of)]
    total = np.zeros(len(sizes), np.int64)
    total[full] = np.add.reduceat(lengths_of, np.searchsorted(starts, firsts))
    np.cumsum(total, out=bounds[1:])
    return out, bounds


def _span_hashes(stream: np.ndarray, starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Polynomial hashes of stretches that cover ``stream`` one after another."""
    from reelrank.llm.words import _powers

    window = 1 << 18
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        high = max(at + 1, int(np.searchsorted(starts, starts[at] + window)) - 1)
        low_byte, high_byte = int(starts[at]), int(starts[high - 1] + spans[high - 1])
        size = high_byte - low_byte
        power, inverse = _powers(1 << max(19, (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((stream[low_byte:high_byte].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        begin = starts[at:high] - low_byte
        out[at:high] = mix((sums[begin + spans[at:high]] - sums[begin]) * inverse[begin])
        at = high
    return out


def decode_ids(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and offsets; undoes ``encode_bytes`` for any dropout."""
    lengths = pieces.lengths[ids]
    data = pieces.data[spread(pieces.starts[ids], lengths)]
    ends = np.concatenate(([0], np.cumsum(lengths)))[bounds]
    full = np.diff(bounds) > 0
    keep = np.ones(len(data), bool)
    keep[ends[:-1][full]] = False
    return data[keep], ends - np.concatenate(([0], np.cumsum(full)))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and its offsets; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    found = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), found


def encoder(spark: SparkSession, pieces: Pieces, dropout: float = 0.0, seed: int = 0):
    """A column function (text, key) -> array<int> of piece ids; null text gives null, '' gives []."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            data, offsets = text_buffers(texts)
            own = mix(keys.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
                      + mix(np.array([seed % 2**64], np.uint64)))
            ids, ends = [], [np.zeros(1, np.int64)]
            for block in text_blocks(np.diff(offsets), BLOCK // 2 if dropout > 0 else BLOCK):
                found, bounds = encode_bytes(shared.value, data, offsets[block.start:block.stop + 1],
                                             dropout, own[block])
                ids.append(found)
                ends.append(bounds[1:] + ends[-1][-1])
            flat = np.concatenate([np.empty(0, np.int32), *ids])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(flat),
                                           mask=texts.is_null())

    def apply(text: Column, key: Column) -> Column:
        return encode(text, F.xxhash64(key))
    return apply


def decoder(spark: SparkSession, pieces: Pieces):
    """A column function from piece ids to text; null gives null, [] gives ''."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bounds = np.concatenate(([0], np.cumsum(counts)))
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            texts = []
            for block in text_blocks(counts, BLOCK // 4):
                own = bounds[block.start:block.stop + 1]
                data, offsets = decode_ids(shared.value, ids[own[0]:own[-1]], own - own[0])
                texts.append(pa.LargeStringArray.from_buffers(
                    len(own) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)))
            whole = pa.concat_arrays(texts).cast(pa.string()) if texts else pa.array([], pa.string())
            yield pa.compute.if_else(lists.is_valid(), whole, None)

    return decode
