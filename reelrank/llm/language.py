"""Languages of a text as a mixture, inferred from character n-grams.

Each language has a smoothed distribution over hashed three-byte grams. A text is modelled
as draws from a mixture of languages. Expectation-maximisation finds the proportions for a
given set of languages. The set starts with the likeliest single language and grows by the
language that raises the likelihood most, as long as the gain exceeds a penalty that rises
with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import NOT_LETTERS, text_blocks

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Log-likelihood that a further language must gain per logarithm of the number of grams.
PENALTY = 4.0
_BLOCK = 1 << 21
_KEPT = np.arange(256, dtype=np.uint8)
_KEPT[list(NOT_LETTERS)] = 0


@dataclass
class LanguageModel:
    languages: list[str]
    gram_chance: np.ndarray  #: (buckets, languages)


def gram_ids(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed grams of the lower-cased texts, whose runs of non-letters count as one space,
    and pairs of positions (first, behind last) of each text's own grams."""
    coded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = _KEPT[np.frombuffer(b"\0" + b"\0\0\0".join([*coded, b""]), np.uint8)]
    starts = np.cumsum([0, *(len(c) + 3 for c in coded)])
    keep = data != 0
    keep[1:] |= keep[:-1]
    keep[starts] = True
    place = np.cumsum(keep) - 1
    data = data[keep].astype(np.uint32)
    grams = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    ids = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    first = place[starts[:-1]]
    return ids, np.stack((first, np.maximum(place[starts[1:]] - 2, first)), axis=1)


def _sums(values: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Sums of the rows in each span; 0 for an empty one."""
    padded = np.concatenate((values, np.zeros((1, values.shape[1]), values.dtype)))
    out = np.add.reduceat(padded, spans.ravel(), axis=0, dtype=np.float64)[::2]
    out[spans[:, 0] == spans[:, 1]] = 0
    return out


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                  id_column: str = "doc_id", sample_per_language: int = 4000) -> LanguageModel:
    """Learn from about ``sample_per_language`` texts of each language, chosen by a hash of the id.

    Rows without text or language teach nothing; without any such row the model knows no language.
    """
    rows = docs.select(docs[text_column].alias("text"), docs[language_column].cast("string").alias("lang"),
                       F.xxhash64(docs[id_column]).alias("order")).filter("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, sample_per_language / counts[lang]))])
    sample = rows.filter(F.col("order") / 2.0**64 + 0.5 < share[F.col("lang")])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, part in frame.groupby("lang"):
                for block in text_blocks(part["text"].str.len().to_numpy(), _BLOCK):
                    ids, _ = gram_ids(part["text"].iloc[block].tolist())
                    totals[lang] = totals.get(lang, 0) + np.bincount(ids, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": used, "n": total[used]})

    found = (sample.select("lang", "text").mapInPandas(count, "lang string, gram int, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[found["gram"], found["lang"].map({x: i for i, x in enumerate(languages)})] += found["n"]
    return LanguageModel(languages, (table / table.sum(axis=0)).astype(np.float32))


def mixture(chance: np.ndarray, counts: np.ndarray, shares: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: the shares of ``chance``'s columns and the log-likelihood."""
    total = counts.sum()
    for _ in range(rounds):
        new = shares * ((counts / (chance @ shares)) @ chance) / total
        moved = np.abs(new - shares).max()
        shares = new
        if moved < 1e-4:
            break
    return shares, float(counts @ np.log(chance @ shares))


def _choose(ids: np.ndarray, model: LanguageModel, best: int, alone: float) -> tuple[list[int], np.ndarray]:
    """Grow the language set from ``best`` while the penalised likelihood rises."""
    grams, counts = np.unique(ids, return_counts=True)
    chance = model.gram_chance[grams].astype(np.float64)
    penalty = PENALTY * np.log(len(ids) + 1)
    chosen, shares, value = [best], np.ones(1), alone
    while len(chosen) < len(model.languages):
        mixed = chance[:, chosen] @ shares
        # The likelihood is concave in the shares, so its slope bounds what a language can gain.
        slope = (counts / mixed) @ chance - counts.sum()
        tried = [(*mixture(chance[:, [*chosen, i]], counts, np.append(shares * 0.8, 0.2)), i)
                 for i in np.flatnonzero(slope > penalty) if i not in chosen]
        if not tried:
            break
        new, likelihood, i = max(tried, key=lambda t: t[1])
        if likelihood - value <= penalty:
            break
        chosen, shares, value = [*chosen, int(i)], new, likelihood
    return chosen, shares


def infer(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    """``lang``, its share ``score``, and the chosen ``languages`` with their ``shares``."""
    ids, spans = gram_ids(texts)
    out = []
    if model.languages:
        own = model.gram_chance[ids]
        alone = _sums(np.log(own), spans)
        best = alone.argmax(axis=1)
        # A language whose slope at the best single language is below the penalty can't be added.
        owner = np.repeat(np.arange(len(texts)), np.diff(np.append(spans[:, 0], len(ids))))
        slopes = _sums(own / own[np.arange(len(ids)), best[owner]][:, None], spans)
        lengths = np.diff(spans, axis=1)[:, 0]
        mixed = (slopes - lengths[:, None] > PENALTY * np.log(lengths + 1)[:, None]).any(axis=1)
    for i, text in enumerate(texts):
        if not model.languages or not text or not any(map(str.isalpha, text)):
            out.append((UNKNOWN, 0.0, [], []))
            continue
        chosen, shares = [int(best[i])], np.ones(1)
        if mixed[i]:
            chosen, shares = _choose(ids[slice(*spans[i])], model, chosen[0], float(alone[i, best[i]]))
        order = np.argsort(-shares, kind="stable")
        names = [model.languages[chosen[k]] for k in order]
        out.append((names[0], float(min(1.0, shares[order[0]])), names, shares[order].tolist()))
    return pd.DataFrame(out, columns=["lang", "score", "languages", "shares"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct column (lang, score, languages, shares) for a text column.

    ``lang`` is the language with the largest share and ``score`` that share. A text that is
    null or has no letters gets ``und`` with score 0 and empty lists.
    """
    @F.pandas_udf("lang string, score double, languages array<string>, shares array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [infer(texts.iloc[block].tolist(), model)
                     for block in text_blocks(texts.str.len().fillna(0).to_numpy(np.int64), _BLOCK)]
            yield pd.concat(parts, ignore_index=True) if parts else infer([], model)

    return run(text)
