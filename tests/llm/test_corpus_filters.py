"""Languages, toxicity, near duplicates and source mixing on small tables built here."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from reelrank.llm import language, minhash, mixing, toxicity
from reelrank.llm.tables import drawn
from reelrank.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, size int, keys string"


def _components(pairs):
    root = {}

    def find(i):
        root.setdefault(i, i)
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in list(root)}


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(1)
    pairs = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (300, 299), (299, 300)]
    pairs += [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == _components([p for p in pairs if p[0] != p[1]])


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  \n", "one two", "One  two", "one two three"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randrange(20, 150))
        for _ in range(6):
            copy = [draw.choice(words) if draw.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper())
    rows = [(i, t, None, None, 1, "x") for i, t in enumerate(texts)]
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _components(links)
    got = minhash.near_duplicate_documents(spark.createDataFrame(rows, DOCS), 85).collect()
    assert len(got) == len(texts)
    for r in got:
        component = expected.get(r["doc_id"], r["doc_id"])
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (
            len(sets[r["doc_id"]]), component, component == r["doc_id"])


def test_languages_of_mixed_and_odd_texts(spark):
    draw = random.Random(3)
    english, german = "the that with thing other there".split(), "der schon nicht zwei ueber gross".split()

    def text(words, n):
        return " ".join(draw.choices(words, k=n))

    rows = [(i, text(w, 80), lang, "s", 0, "") for i, (w, lang) in enumerate([(english, "en"), (german, "de")] * 30)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS))
    asked = [None, "", "123 -- !", text(english, 50).upper(), text(german, 300) + " " + text(english, 100)]
    got = (spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string")
           .withColumn("r", language.language_of(F.col("text"), model)).orderBy("i").collect())
    assert [r["r"]["lang"] for r in got] == ["und", "und", "und", "en", "de"]
    assert sorted(got[4]["r"]["languages"]) == ["de", "en"] and 0.65 < got[4]["r"]["score"] < 0.85
    nothing = language.fit_languages(spark.createDataFrame([], DOCS))
    assert language.infer(["some text"], nothing)["lang"].tolist() == ["und"]


def test_toxicity_is_learned_from_positive_and_unlabelled_texts(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("lo", "ma", "ti", "ren") for b in ("ka", "su", "pel", "dor")]
    # The insult is made up for the test.
    rows = [(i, " ".join(draw.choices(words, k=30) + ["grubnik"] * (i % 5 == 0)), "en", "s", 0, "") for i in range(400)]
    labels = [(i, int(i % 5 == 0)) for i in range(0, 400, 2)] + [(900, None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, DOCS),
                                  spark.createDataFrame(labels, "doc_id long, toxic int"))
    asked = [None, "", "maka suti", "maka Grubnik! suti"]
    got = [r["s"] for r in spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string")
           .select("i", toxicity.toxicity_of(F.col("text"), model).alias("s")).orderBy("i").collect()]
    assert max(got[:3]) < 0.5 <= got[3]
    empty = toxicity.fit_toxicity(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, toxic int"))
    assert len(empty.features) == 0


def test_toxic_words_count_where_toxic_texts_prefer_a_language(spark):
    # Words made up for the test: two languages, of which toxic texts use the first more often.
    random = np.random.default_rng(4)
    common = [[f"{'kl'[side]}{chr(97 + i % 26)}{chr(97 + i // 26)}ora" for i in range(100)] for side in (0, 1)]
    insults = [["zonk", "blarg", "fnurd", "quaxo"], ["wibbeg", "drommo", "snirf", "plotch"]]

    def text(toxic):
        side = int(random.random() > (0.65 if toxic else 0.5))
        words = list(random.choice(common[side], 80)) + toxic * list(random.choice(insults[side], 2, replace=False))
        return " ".join(random.permutation(words))

    marks = [int(i % 10 == 0) for i in range(8000)]
    texts = [text(m) for m in marks]
    model = toxicity.fit_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                  spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int"))
    new = [text(int(i < 100)) for i in range(200)]
    got = [r["s"] >= 0.5 for r in spark.createDataFrame(list(enumerate(new)), "i long, text string")
           .select("i", toxicity.toxicity_of(F.col("text"), model).alias("s")).orderBy("i").collect()]
    assert sum(got[:100]) >= 95 and not any(got[100:])


def _targets(sizes, weights):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        rest = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 3 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 3.0 * sizes[s]
            left -= full[s]


def test_mix_takes_each_source_to_its_target(spark):
    draw = random.Random(5)
    sources = [None, "a", "b", "c", "d", "e"]
    rows = [(i, " ".join(["w"] * draw.randrange(0, 40)), "en", draw.choices(sources, [9, 1, 30, 9, 2, 40])[0], 7, "")
            for i in range(3000)] + [(5000, None, None, "a", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    for source, target in _targets(sizes, (5, 2, 1)).items():
        own = [r for r in got if r["source"] == source]
        assert np.isclose(own[0]["target"], target) and own[0]["source_size"] == sizes[source]
        assert abs(sum(r["taken"] for r in own) - target) <= 40
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_samples_are_drawn_at_any_size(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("order"))
    assert rows.filter(drawn(F.col("order"), 1.0)).count() == 200_000
    assert abs(rows.filter(drawn(F.col("order"), 0.1)).count() - 20_000) < 600
    # At 50 billion rows a sample of 12,000 still has a bound above the smallest hash.
    smallest = spark.range(1).select(F.lit(-2**63 + 10**12).alias("order"))
    assert smallest.filter(drawn(F.col("order"), 12_000 / 50e9)).count() == 1


def test_signs_that_are_no_letters_have_no_language(spark):
    # Made-up texts: two "languages" of their own words.
    texts = [("wolo mabu ", "x"), ("kirr strek ", "y")] * 40
    docs = spark.createDataFrame([(i, t * 20, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    got = spark.createDataFrame([("½ ② ² Ⅳ 12",), (None,), ("",), ("wolo",)], "text string").select(
        language.language_of(F.col("text"), model)["lang"].alias("lang")).collect()
    assert [r["lang"] for r in got] == ["und", "und", "und", "x"]
