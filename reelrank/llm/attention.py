"""Text likelihood under a small causal self-attention model over subword ids.

Position i attends to itself and up to ``WINDOW - 1`` earlier ones; a learned bias depends
on the distance. The output is a distribution over ``GROUPS * MEMBERS`` classes of pieces, first
over the groups and then over the members of the piece's group. The most frequent pieces are
classes of their own, the others share classes in which each has a fixed share. Long texts are
scored in overlapping windows: the first positions of a window only give context, so every
piece is scored exactly once.

The piece frequencies come from the whole training part, and so do the weights: a start is
fitted on a few texts, then every task goes on from it over its own share of all texts, and
the tasks' weights are averaged.

Beside the model's score stands a baseline from word counts over the whole training part.
The counts of the most frequent words are sent to every task; all other words meet their
counts in a join.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.subwords import BLOCK, Pieces, encode_bytes, spread, text_buffers
from reelrank.llm.tables import batches_of, drawn
from reelrank.llm.words import text_blocks, word_hashes
from reelrank.sources.storage import stored

WIDTH = 32
WINDOW = 16
#: Positions at the start of a window that are context only.
CONTEXT = 4
GROUPS = MEMBERS = 24
_SHARED = 32
_CHUNK = 1024
#: Windows that training works on at a time, and rows of a product that are added up together.
_PART = 128
_STRETCH = 128
#: Words whose counts every task holds (16 bytes each).
FREQUENT_WORDS = 200_000
#: Tasks' weights (some 4 MB each) that are added up in one task.
_TOGETHER = 16
_HIDDEN = np.float32(-1e9)
_BLOCK = 1 << 19


def pieces_of(pieces: Pieces, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the texts with A-Z lower-cased, and their bounds; None counts as empty."""
    data, offsets = text_buffers(pa.array(texts, pa.string()))
    return encode_bytes(pieces, data + (32 * ((data >= 65) & (data <= 90))).astype(np.uint8), offsets)


@dataclass
class AttentionModel:
    """Parameters by name, and each piece's class and share of its class (log10)."""

    weights: dict[str, np.ndarray]
    piece_class: np.ndarray
    share: np.ndarray

    @property
    def begin(self) -> int:
        return len(self.piece_class) - 2

    @property
    def end(self) -> int:
        return len(self.piece_class) - 1


def piece_classes(counts: np.ndarray, spaced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each piece and log10 of its share, from counts and whether it begins with a space.

    The last entry of ``counts`` is the end of a text and gets class 0.
    """
    single = GROUPS * MEMBERS - 1 - _SHARED
    order = np.argsort(-counts[:-2], kind="stable")
    classes = np.zeros(len(counts), np.int64)
    alone, rest = order[:single], order[single:]
    # Groups hold pieces of similar frequency that agree in beginning with a space.
    classes[alone[np.argsort(spaced[alone], kind="stable")]] = 1 + np.arange(len(alone))
    weight = counts[rest] + 0.5
    band = np.minimum((np.cumsum(weight) - weight) / max(weight.sum(), 1) * (_SHARED // 2), _SHARED // 2 - 1)
    classes[rest] = 1 + single + 2 * band.astype(np.int64) + spaced[rest]
    mass = counts + 0.5
    mass[-2] = 0
    with np.errstate(divide="ignore"):
        return classes, np.log10(mass / np.bincount(classes, mass, GROUPS * MEMBERS)[classes]).astype(np.float32)


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp(x) and its sums over the last axis.

    Where a sum would overflow or vanish, each row of ``x`` is first lowered by its maximum, in place.
    """
    ones = np.ones(x.shape[-1], x.dtype)
    with np.errstate(over="ignore"):
        e = np.exp(x)
        total = e.reshape(-1, len(ones)) @ ones
    if not (total.min() > 1e-30 and total.max() < 1e30):
        x -= x.max(axis=-1, keepdims=True)
        np.exp(x, out=e)
        total = e.reshape(-1, len(ones)) @ ones
    return e, total


def _softmax(x: np.ndarray) -> np.ndarray:
    e, total = _exponentials(x)
    e *= (1 / total).reshape(*x.shape[:-1], 1)
    return e


def _log_softmax_at(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The logarithm of each row's softmax at one column."""
    total = _exponentials(x)[1]
    return x[np.arange(len(x)), column] - np.log(total)


def _product_of_columns(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x.T @ y`` for long, narrow arrays, added up from short stretches that stay in the processor's cache."""
    whole = len(x) // _STRETCH * _STRETCH
    parts = x[:whole].reshape(-1, _STRETCH, x.shape[1]).transpose(0, 2, 1) @ y[:whole].reshape(-1, _STRETCH, y.shape[1])
    return parts.sum(axis=0) + x[whole:].T @ y[whole:]


def _distance() -> tuple[np.ndarray, np.ndarray]:
    gap = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]
    return np.maximum(gap, 0), gap < 0


def _gradients(w: dict[str, np.ndarray], ids: np.ndarray,
               targets: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
    """Mean loss over a batch of full windows, its gradient by parameter, and the pieces met.

    The gradient of ``embed`` has one row for each piece met; all other pieces' rows are 0.
    """
    gap, later = _distance()
    scale = np.float32(WIDTH**-0.5)
    flat_ids, size = ids.ravel(), ids.size
    by_piece = np.argsort(flat_ids.astype(np.uint16) if len(w["embed"]) <= 1 << 16 else flat_ids, kind="stable")
    ranked = flat_ids[by_piece]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    met = ranked[first]
    place = np.empty(size, np.int64)
    place[by_piece] = np.repeat(np.arange(len(met)), np.diff(first, append=size))
    # What depends on the piece alone is worked out once for each piece met.
    embed = w["embed"][met]
    sides_of = np.concatenate((w["query"] * scale, w["key"], w["value"]), axis=1)
    tables = [embed @ sides_of[:, i:i + WIDTH] for i in (0, WIDTH, 2 * WIDTH)]
    near = np.where(later, _HIDDEN, w["near"][gap]).astype(embed.dtype)
    # Few windows at a time, so that their arrays stay in the processor's cache.
    parts = [slice(low, low + _PART * WINDOW) for low in range(0, size, _PART * WINDOW)]

    def sides(part: slice) -> Iterator[np.ndarray]:
        return (t.take(place[part], axis=0).reshape(-1, WINDOW, WIDTH) for t in tables)

    group, member = np.divmod(targets.ravel(), MEMBERS)
    flat, dh = np.empty((2, size, WIDTH), embed.dtype)
    chance = np.empty(size, embed.dtype)
    looks, groups, group_bias = [], np.zeros_like(w["group"]), np.zeros_like(w["group_bias"])
    for part in parts:
        q, k, v = sides(part)
        a = q @ k.transpose(0, 2, 1)
        a += near
        a = _softmax(a)
        looks.append(a)
        h = (a @ v).reshape(-1, WIDTH)
        h += embed.take(place[part], axis=0)
        dz = h @ w["group"]
        dz += w["group_bias"]
        dz = _softmax(dz)
        at = np.arange(len(h)), group[part]
        chance[part] = dz[at]
        dz[at] -= 1
        np.matmul(dz, w["group"].T, out=dh[part])
        groups += _product_of_columns(h, dz)
        group_bias += np.ones(len(dz), dz.dtype) @ dz
        flat[part] = h
    members, member_bias = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
    order = np.argsort(group.astype(np.int8), kind="stable")
    cuts = np.searchsorted(group[order], np.arange(GROUPS + 1))
    sorted_flat, sorted_member, row = flat.take(order, axis=0), member[order], np.arange(size)
    inner_dh, inner_chance = flat, np.empty_like(chance)
    for g in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[g], cuts[g + 1])
        h = sorted_flat[own]
        dm = h @ w["member"][g]
        dm += w["member_bias"][g]
        dm = _softmax(dm)
        at = row[:len(dm)], sorted_member[own]
        inner_chance[own] = dm[at]
        dm[at] -= 1
        members[g], member_bias[g] = h.T @ dm, np.ones(len(dm), dm.dtype) @ dm
        np.matmul(dm, w["member"][g].T, out=inner_dh[own])
    back = np.empty_like(order)
    back[order] = row
    loss = float(-np.log(chance * inner_chance[back] + 1e-12).mean())
    inner, moved = np.zeros_like(sides_of), np.zeros(WINDOW * WINDOW, embed.dtype)
    for part, a in zip(parts, looks):
        q, k, v = sides(part)
        own = dh[part]
        own += inner_dh.take(back[part], axis=0)
        dh3 = own.reshape(-1, WINDOW, WIDTH)
        ds = dh3 @ v.transpose(0, 2, 1)
        ds -= np.einsum("bij,bij->bi", ds, a)[:, :, None]
        ds *= a
        moved += np.ones(len(ds), ds.dtype) @ ds.reshape(len(ds), -1)
        back_sides = np.concatenate((ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh3), axis=2)
        back_sides = back_sides.reshape(-1, 3 * WIDTH)
        inner += _product_of_columns(embed.take(place[part], axis=0), back_sides)
        own += back_sides @ sides_of.T
    inner[:, :WIDTH] *= scale
    gradient = {"embed": np.add.reduceat(dh.take(by_piece, axis=0), first, axis=0), "query": inner[:, :WIDTH],
                "key": inner[:, WIDTH:2 * WIDTH], "value": inner[:, 2 * WIDTH:], "group": groups,
                "group_bias": group_bias, "member": members, "member_bias": member_bias,
                "near": np.bincount(gap[~later], moved.reshape(gap.shape)[~later], WINDOW).astype(np.float32)}
    return loss, {k: g / np.float32(size) for k, g in gradient.items()}, met


def _descend(w: dict[str, np.ndarray],
             batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> dict[str, np.ndarray]:
    """The parameters after one Adam step for each batch of windows, their targets and a learning rate.

    A step moves the embeddings of the pieces it met and no others.
    """
    w = {k: v.copy() for k, v in w.items()}
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    for step, (ids, targets, pace) in enumerate(batches, 1):
        _, gradient, met = _gradients(w, ids, targets)
        for name, g in gradient.items():
            rows = met if name == "embed" else slice(None)
            m = 0.9 * first[name][rows] + np.float32(0.1) * g
            s = 0.99 * second[name][rows] + np.float32(0.01) * g * g
            first[name][rows], second[name][rows] = m, s
            w[name][rows] -= np.float32(pace / (1 - 0.9**step)) * m / (np.sqrt(s / np.float32(1 - 0.99**step)) + np.float32(1e-6))
    return w


def fit_attention(texts: list[np.ndarray], size: int, spaced: np.ndarray, steps: int = 1200, batch: int = 96,
                  rate: float = 0.02, counts: np.ndarray | None = None) -> AttentionModel:
    """Train on texts given as piece ids below ``size``; without texts the model stays as drawn.

    ``counts`` has the frequency of every piece, of beginnings (0) and of ends where ``texts``
    are only some of the texts.
    """
    random = np.random.default_rng(11)
    begin, end = size, size + 1
    if counts is None:
        counts = np.bincount(np.concatenate([np.empty(0, np.int64), *texts]), minlength=size + 2).astype(np.float64)
        counts[end] = len(texts)
    classes, share = piece_classes(counts, spaced)

    def draw(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    mass = (np.bincount(classes, counts, GROUPS * MEMBERS) + 1).reshape(GROUPS, MEMBERS).astype(np.float32)
    w = {"embed": draw(size + 2, WIDTH), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
         "value": draw(WIDTH, WIDTH), "near": np.zeros(WINDOW, np.float32),
         "group": draw(WIDTH, GROUPS), "group_bias": np.log(mass.sum(axis=1)),
         "member": draw(GROUPS, WIDTH, MEMBERS), "member_bias": np.log(mass)}
    stream = np.concatenate([np.empty(0, np.int64), *(np.concatenate(([begin], t, [end])) for t in texts)])
    if len(stream) > WINDOW + 1:
        def drawn() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            for step in range(1, steps + 1):
                at = random.integers(0, len(stream) - WINDOW, batch)[:, None] + np.arange(WINDOW)
                yield stream[at], classes[stream[at + 1]], rate * min(1.0, 2 * (1 - step / (steps + 1)))

        w = _descend(w, drawn())
    return AttentionModel(w, classes, share)


def all_windows(model: AttentionModel, lists: Iterable[Iterable[np.ndarray]],
                batch: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of windows and the piece after each position, which cover every piece and end once.

    Only a last stretch shorter than a window is repeated to fill one.
    """
    random = np.random.default_rng(12)
    rest = np.empty(0, np.int32)
    begins, ends = np.array([model.begin], np.int32), np.array([model.end], np.int32)
    for texts in lists:
        stream = np.concatenate([rest, *(x for t in texts for x in (begins, t, ends))], dtype=np.int32)
        whole = max(len(stream) - 1, 0) // WINDOW
        begin = random.permutation(whole) * WINDOW
        for low in range(0, whole, batch):
            at = begin[low:low + batch, None] + np.arange(WINDOW)
            yield stream[at], stream[at + 1]
        rest = stream[whole * WINDOW:]
    if len(rest) > 1:
        last = np.resize(rest, WINDOW + 1)[None, :]
        yield last[:, :-1], last[:, 1:]


def _sum_of(rows: Iterable[bytes]) -> tuple | None:
    """The sum of pickled changes of weights, pieces met and windows, read one at a time."""
    total = None
    for row in rows:
        moved, met, windows = pickle.loads(row)
        if total is None:
            total = moved, met, windows
        else:
            total = {k: v + moved[k] for k, v in total[0].items()}, total[1] + met, total[2] + windows
    return total


def fit_on_all(model: AttentionModel, encoded: DataFrame, batch: int = 1024, rate: float = 0.004) -> AttentionModel:
    """Train ``model`` further on all texts of ``encoded``, whose column ``pieces`` has their piece ids.

    Every task starts from the same weights. An embedding is averaged by how often the tasks
    met its piece, the other weights by the tasks' numbers of windows.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        met, windows = np.zeros(len(model.piece_class), np.float32), np.float32(0)

        def batches() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            nonlocal met, windows
            lists = (frame["pieces"].iloc[block] for frame in frames
                     for block in text_blocks(frame["pieces"].str.len().to_numpy(np.int64), BLOCK))
            for ids, after in all_windows(model, lists, batch):
                met += np.bincount(ids.ravel(), minlength=len(met)).astype(np.float32)
                windows += len(ids)
                yield ids, model.piece_class[after], rate * len(ids) / batch

        w = _descend(model.weights, batches())
        if windows:
            moved = {k: (v - model.weights[k]) * (met[:, None] if k == "embed" else windows) for k, v in w.items()}
            yield pd.DataFrame({"moved": [pickle.dumps((moved, met, windows))]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = _sum_of(row for frame in frames for row in frame["moved"])
        if total:
            yield pd.DataFrame({"moved": [pickle.dumps(total)]})

    # Stored, so that the tasks which train and those which add up don't hold their memory at once.
    moves = stored(encoded.select("pieces").mapInPandas(train, "moved binary"), "moved-weights")
    while (parts := moves.count()) > _TOGETHER:
        moves = stored(moves.coalesce(-(-parts // _TOGETHER)).mapInPandas(add, "moved binary"), "moved-weights")
    total = _sum_of(row["moved"] for row in moves.toLocalIterator())
    if not total:
        return model
    moved, met, windows = total
    return replace(model, weights={
        k: v + moved[k] / (np.maximum(met, 1)[:, None] if k == "embed" else windows) for k, v in model.weights.items()})


def log_chance(model: AttentionModel, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 of the model's probability of each text, its end included."""
    w, n = model.weights, len(bounds) - 1
    lengths = np.diff(bounds) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    stream = np.empty(ends[-1] if n else 0, np.int64)
    inner = np.ones(len(stream), bool)
    inner[starts] = False
    stream[starts], stream[inner] = model.begin, ids
    targets = np.append(stream[1:], model.end)
    targets[ends - 1] = model.end
    scale = np.float32(WIDTH**-0.5)
    query, key, value = (w["embed"] @ w[k] for k in ("query", "key", "value"))
    query *= scale
    gap, later = _distance()
    near = np.where(later, _HIDDEN, w["near"][gap])
    stride = WINDOW - CONTEXT
    windows = -(-lengths // stride)
    owner = np.repeat(np.arange(n), windows)
    begin = starts[owner] + spread(np.zeros(n, np.int64), windows) * stride - CONTEXT
    classes, share = model.piece_class[targets], model.share[targets]
    out = np.zeros(len(stream), np.float32)
    for low in range(0, len(owner), _CHUNK):
        own = owner[low:low + _CHUNK]
        at = begin[low:low + _CHUNK, None] + np.arange(WINDOW)
        outside = at < starts[own][:, None]
        x = stream[np.clip(at, 0, len(stream) - 1)]
        a = query.take(x[:, CONTEXT:], axis=0) @ key.take(x, axis=0).transpose(0, 2, 1)
        a += near[CONTEXT:]
        if outside.any():
            a += np.where(outside, _HIDDEN, np.float32(0))[:, None, :]
        scored = at[:, CONTEXT:]
        inside = np.flatnonzero(scored < ends[own][:, None])
        h = _softmax(a) @ value.take(x, axis=0)
        h += w["embed"].take(x[:, CONTEXT:], axis=0)
        places = scored.ravel()[inside]
        group, member = np.divmod(classes[places], MEMBERS)
        order = np.argsort(group.astype(np.int8), kind="stable")
        places, group, member = places[order], group[order], member[order]
        h = h.reshape(-1, WIDTH).take(inside[order], axis=0)
        z = h @ w["group"]
        z += w["group_bias"]
        chance = _log_softmax_at(z, group)
        cuts = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[g], cuts[g + 1])
            z = h[own] @ w["member"][g]
            z += w["member_bias"][g]
            chance[own] += _log_softmax_at(z, member[own])
        out[places] = chance
    return np.add.reduceat(out / np.log(10) + share, starts, dtype=np.float64) if n else np.empty(0)


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> pd.DataFrame:
    """All words from some count upwards, at most ``most``, sorted by ``word``."""
    spectrum = counts.groupBy("n").agg(F.count("*").alias("words"))
    # The distinct counts of rare words are few, and few words have any other count.
    upward = Window.partitionBy(F.lit(1)).orderBy(F.desc("n"))
    least = (spectrum.withColumn("upto", F.sum("words").over(upward)).filter(F.col("upto") <= most)
             .agg(F.min("n")).first()[0])
    found = counts.filter(F.col("n") >= F.lit(least)) if least is not None else counts.limit(0)
    return found.toPandas().sort_values("word")


def encoded_texts(texts: DataFrame, pieces: Pieces) -> DataFrame:
    """The stored ``texts`` (id, text, learned, order) with their piece ids in ``pieces``."""
    shared = texts.sparkSession.sparkContext.broadcast(pieces)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in text_blocks(frame["text"].str.len().fillna(0).to_numpy(np.int64), BLOCK // 2):
                part = frame.iloc[block]
                ids, bounds = pieces_of(shared.value, part["text"].tolist())
                yield part.assign(pieces=np.split(ids, bounds[1:-1]))

    return stored(texts.mapInPandas(encode, f"{texts.schema.simpleString()[7:-1]}, pieces array<int>"), "text-pieces")


def piece_counts(encoded: DataFrame, size: int, texts: int) -> np.ndarray:
    """How often each of ``size`` pieces occurs in all of ``encoded``, then 0 beginnings and ``texts`` ends."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for frame in frames:
            total += np.bincount(np.concatenate([np.empty(0, np.int32), *frame["pieces"]]), minlength=size)
        met = np.flatnonzero(total)
        yield pd.DataFrame({"piece": met, "n": total[met]})

    found = (encoded.select("pieces").mapInPandas(count, "piece long, n long").groupBy("piece")
             .agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size + 2)
    counts[found["piece"].to_numpy(np.int64)] = found["n"]
    counts[-1] = texts
    return counts


def score_texts(docs: DataFrame, learned: Column, pieces: Pieces, sample: int = 3000, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every text of ``docs`` by a model learned from those rows for which ``learned`` is true.

    Returns one row per row of ``docs``: the id, ``n_tokens`` (words and one end), ``n_known``
    (those that the learned texts have), ``train_tokens``, ``base_score`` (log10 probability by
    add-one word counts over all learned texts) and ``score`` (by the attention model, learned
    from all of them too; about ``sample`` texts chosen by a hash of the id give its first
    weights). Null texts count as empty; other columns are ignored.
    """
    with batches_of(docs.sparkSession, "8m"):
        return _scores(docs, learned, pieces, sample, id_column, text_column)


def _scores(docs: DataFrame, learned: Column, pieces: Pieces, sample: int, id_column: str, text_column: str) -> DataFrame:
    spark = docs.sparkSession
    encoded = encoded_texts(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"),
                                        F.coalesce(learned, F.lit(False)).alias("learned"),
                                        F.xxhash64(docs[id_column]).alias("order")), pieces)
    train = encoded.filter("learned")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            (words,), _ = word_hashes(frame["text"].tolist())
            found, n = np.unique(words, return_counts=True)
            yield pd.DataFrame({"word": found.view(np.int64), "n": n})

    counts = stored(train.select("text").mapInPandas(count, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    texts = train.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = total[0] + texts, total[1] + (texts > 0)
    top = frequent_words(counts)
    spaced = (pieces.lengths > 0) & (pieces.data[np.minimum(pieces.starts, len(pieces.data) - 1)] == 32)
    start = train.filter(drawn(F.col("order"), sample / max(texts, 1)))
    sampled = [np.array(r["pieces"], np.int64) for r in start.select("pieces").toLocalIterator()]
    model = fit_attention(sampled, len(pieces.lengths), np.append(spaced, [False, False]),
                          counts=piece_counts(train, len(pieces.lengths), texts))
    if texts:
        model = fit_on_all(model, train)
    shared = spark.sparkContext.broadcast((model, top["word"].to_numpy(), top["n"].to_numpy()))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, words, n = shared.value
        row = TaskContext.get().partitionId() << 33
        for frame in frames:
            for block in text_blocks(frame["text"].str.len().fillna(0).to_numpy(np.int64), _BLOCK):
                part = frame.iloc[block]
                own = part["text"].tolist()
                ends = np.concatenate(([0], np.cumsum(part["pieces"].str.len().to_numpy(np.int64))))
                (hashes,), bounds = word_hashes(own)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                hit = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                owner = np.repeat(np.arange(len(part)), np.diff(bounds))
                gain = np.bincount(owner[hit], np.log10(n[at[hit]] + 1.0), len(part)) + np.log10(texts + 1.0)
                rest = np.split(hashes[~hit], np.searchsorted(owner[~hit], np.arange(1, len(part))))
                yield pd.DataFrame({
                    "row": row + np.arange(len(part)), "id": part["id"].to_numpy(), "n_tokens": np.diff(bounds) + 1,
                    "known": np.bincount(owner[hit], minlength=len(part)) + (texts > 0), "gain": gain,
                    "score": log_chance(model, np.concatenate([np.empty(0, np.int32), *part["pieces"]]), ends), "rest": rest})
                row += len(part)

    id_type = docs.schema[id_column].dataType.simpleString()
    scored = stored(encoded.select("id", "text", "pieces").mapInPandas(
        score, f"row long, id {id_type}, n_tokens long, known long, gain double, score double, rest array<long>"),
        "text-scores")
    rare = (scored.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_gain")))
    base = (F.col("gain") + F.coalesce("more_gain", F.lit(0.0))
            - F.col("n_tokens") * float(np.log10(tokens + distinct + 1)))
    return (scored.drop("rest").join(rare, "row", "left")
            .select(F.col("id").alias(id_column), "n_tokens",
                    (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"))
