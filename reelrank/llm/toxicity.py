"""Toxicity scores from confirmed toxic examples and unlabelled text.

Texts nobody marked may still be toxic, so they are not taken as clean. The classifier
minimises the non-negative positive-unlabelled risk: the loss of unlabelled texts as if
clean, less the part that toxic texts contribute by their share of the corpus (the class
prior). Where that difference turns negative the model has begun to memorise the examples,
and the step is reversed.

Features are the presence of words and word beginnings, hashed. Only those that are clearly
more frequent in toxic examples than in clean text enter the model: where toxic texts are longer
or more often in one language, every common word is slightly more frequent in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import drawn
from reelrank.llm.words import NOT_LETTERS, text_blocks, word_hashes

#: Whole words, and beginnings of so many bytes.
BEGINNINGS = (None, 5, 6, 7)
#: How many times as frequent as in clean text a feature is in toxic examples, at least.
LIFT = 1.5
_KINDS = np.arange(1, len(BEGINNINGS) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    features: np.ndarray  #: sorted hashes
    weights: np.ndarray
    bias: float


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes as a (kinds, words) array, and the texts' bounds on the second axis."""
    hashes, bounds = word_hashes([t and t.lower() for t in texts], NOT_LETTERS, BEGINNINGS)
    return np.stack(hashes) ^ _KINDS[:, None], bounds


def presence(texts: list[str | None], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text number, feature number) of the features that each text contains, once each."""
    found, bounds = _features(texts)
    if not len(features) or not found.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    kind, word = np.nonzero(features[at] == found)
    owner = np.searchsorted(bounds, word, side="right") - 1
    pairs = np.unique(owner * len(features) + at[kind, word])
    return pairs // len(features), pairs % len(features)


def nonnegative_pu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 150,
                   rate: float = 0.2, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier under the non-negative risk with sigmoid loss."""
    def sigmoid(x):
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    w = np.zeros(toxic.shape[1] + 1, np.float32)
    w[-1] = -1
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = sigmoid(toxic @ w[:-1] + w[-1]), sigmoid(unlabelled @ w[:-1] + w[-1])
        slope_p, slope_u = p * (1 - p) / len(p), u * (1 - u) / len(u)
        toxic_part = np.append(slope_p @ toxic, slope_p.sum())
        clean_part = np.append(slope_u @ unlabelled, slope_u.sum()) - prior * toxic_part
        negative = u.mean() - prior * p.mean() < 0
        gradient = -clean_part if negative else clean_part - prior * toxic_part
        gradient = gradient + decay * np.append(w[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                 label_column: str = "toxic", toxic_sample: int = 4000, unlabelled_sample: int = 12000,
                 feature_count: int = 1000) -> ToxicityModel:
    """Learn from about ``toxic_sample`` texts labelled 1 and ``unlabelled_sample`` texts of ``docs``.

    Both samples are chosen by a hash of the id; the labels of the second are not looked at.
    The class prior is the share of 1 among the labels. Without toxic examples every score
    is near 0.
    """
    marks = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic"))
    share = marks.agg(F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
                      F.count("toxic").alias("all")).first()
    if not share["toxic"]:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -5.0)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).filter("text is not null")

    def sample(df: DataFrame, size: int, total: int) -> DataFrame:
        return df.filter(drawn(F.xxhash64("id"), size / max(total, 1)))

    # About toxic_sample ids at any size of the input: sent to the texts, which then stay where they are.
    examples = F.broadcast(sample(marks.filter("toxic = 1"), toxic_sample, share["toxic"]).select("id").distinct())
    toxic = rows.join(examples, "id", "left_semi").withColumn("toxic", F.lit(True))
    texts = (toxic.unionByName(sample(rows, unlabelled_sample, rows.count()).withColumn("toxic", F.lit(False)))
             .select("toxic", "text").persist())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in text_blocks(frame["text"].str.len().to_numpy(), 1 << 22):
                part = frame.iloc[block]
                for mark, own in part.groupby("toxic"):
                    found, bounds = _features(own["text"].tolist())
                    once = [np.unique(found[:, a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                    hashes, n = np.unique(np.concatenate([np.empty(0, np.uint64), *once]), return_counts=True)
                    yield pd.DataFrame({"feature": hashes.view(np.int64), "toxic": n * mark, "other": n * (not mark)})

    try:
        sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
        if not sizes.get(True) or not sizes.get(False):
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -5.0)
        prior = share["toxic"] / share["all"]
        in_toxic, in_other = F.col("toxic") / sizes[True], F.col("other") / sizes[False]
        gap = in_toxic - in_other
        # Unlabelled texts less their toxic part; (1 - prior) times the frequency in clean text.
        in_clean = in_other - prior * in_toxic
        spread = F.sqrt((F.col("toxic") + F.col("other") + 1.0) / (sizes[True] + sizes[False]) / sizes[True])
        chosen = (texts.mapInPandas(count, "feature long, toxic long, other long")
                  .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                  .filter((F.col("toxic") >= 3) & ((1 - prior) * in_toxic > LIFT * in_clean))
                  .select("feature", (gap / spread).alias("strength"))
                  .filter("strength > 3").orderBy(F.desc("strength"), "feature").limit(feature_count).collect())
        features = np.sort(np.array([r["feature"] for r in chosen], np.int64).view(np.uint64))

        def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for block in text_blocks(frame["text"].str.len().to_numpy(), 1 << 22):
                    part = frame.iloc[block]
                    text, feature = presence(part["text"].tolist(), features)
                    own = np.split(feature, np.searchsorted(text, np.arange(1, len(part))))
                    yield pd.DataFrame({"toxic": part["toxic"].to_numpy(), "own": own})

        seen = texts.mapInPandas(mark, "toxic boolean, own array<int>").toPandas()
    finally:
        texts.unpersist()
    matrix = np.zeros((len(seen), len(features)), np.float32)
    for row, own in zip(matrix, seen["own"]):
        row[np.asarray(own, np.int64)] = 1
    mask = seen["toxic"].to_numpy(bool)
    weights, bias = nonnegative_pu(matrix[mask], matrix[~mask], prior)
    return ToxicityModel(features, weights, bias)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for a text column; 0.5 or more means toxic. Null counts as empty."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = [np.empty(0)]
            for block in text_blocks(texts.str.len().fillna(0).to_numpy(np.int64), 1 << 22):
                part = texts.iloc[block].tolist()
                owner, feature = presence(part, model.features)
                total = model.bias + np.bincount(owner, model.weights[feature], len(part))
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pd.Series(np.concatenate(scores))

    return run(text)
