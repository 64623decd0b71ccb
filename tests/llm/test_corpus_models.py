"""Subword encoding, text likelihood, vector search, archives and URL rules."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from reelrank.llm import archives, attention, subwords, top_products, urls, vectors
from reelrank.llm.tables import batches_of

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return subwords.load_pieces(MODEL)


def _texts():
    draw = random.Random(6)
    letters = "aaabcdehtinors  \n\t\réßñ中文😀=-_/\\\"'()012"
    return ["", " ", "\n", "a" * 700, "中文" * 300, "hello  world"] + [
        "".join(draw.choices(letters, k=draw.randrange(80))) for _ in range(400)]


def test_pieces_equal_the_library_and_decode_losslessly(spark, pieces):
    texts = [*_texts(), "a ▁ b", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    decode = subwords.decoder(spark, pieces)
    plain = rows.withColumn("p", subwords.encoder(spark, pieces)(F.col("text"), F.col("i")))
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in plain.collect():
        if r["text"] is not None and "▁" not in r["text"]:
            assert r["p"] == model.encode(r["text"]), r["text"]
    cut = rows.withColumn("p", subwords.encoder(spark, pieces, 0.3, seed=5)(F.col("text"), F.col("i")))
    back = cut.withColumn("back", decode(F.col("p"))).orderBy("i").collect()
    assert [r["back"] for r in back] == texts
    assert sum(len(r["p"] or []) for r in back) > sum(len(r["p"] or []) for r in plain.collect())


def test_dropout_cuts_every_occurrence_on_its_own(spark, pieces):
    word = "internationalization"
    rows = spark.createDataFrame([(i, f"{word} {word}") for i in range(200)], "i long, text string")
    encode = subwords.encoder(spark, pieces, 0.3)
    got = [r["p"] for r in rows.select(encode(F.col("text"), F.col("i")).alias("p")).collect()]
    assert len({tuple(p) for p in got}) > 50
    assert any(p[:len(p) // 2] != p[len(p) // 2:] for p in got)
    again = rows.repartition(3).orderBy("i").select(encode(F.col("text"), F.col("i")).alias("p")).collect()
    assert [r["p"] for r in again] == got


def test_attention_gradient_and_windows():
    draw = np.random.default_rng(1)
    texts = [draw.integers(0, 20, 60) for _ in range(8)]
    model = attention.fit_attention(texts, 20, np.zeros(22, bool), steps=3, batch=4)
    ids, targets = draw.integers(0, 20, (2, attention.WINDOW)), draw.integers(1, 20, (2, attention.WINDOW))
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}
    _, gradient, met = attention._gradients(w, ids, targets)
    whole = np.zeros_like(w["embed"])
    whole[met] = gradient["embed"]
    gradient["embed"] = whole
    for name in ("query", "key", "value", "near", "group", "member", "embed"):
        at = np.unravel_index(np.abs(gradient[name]).argmax(), gradient[name].shape)
        moved = []
        for step in (1e-4, -1e-4):
            other = w | {name: w[name].copy()}
            other[name][at] += step
            moved.append(attention._gradients(other, ids, targets)[0])
        assert np.isclose((moved[0] - moved[1]) / 2e-4, gradient[name][at], rtol=0.02, atol=1e-6), name
    # A text's score does not depend on the texts beside it, and every piece costs something.
    together = attention.log_chance(model, np.concatenate(texts), np.arange(0, 481, 60))
    alone = [attention.log_chance(model, t, np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(together, alone, rtol=1e-4) and (together < -60 * math.log10(2)).all()


def test_attention_works_on_few_windows_at_a_time():
    draw = np.random.default_rng(3)
    model = attention.fit_attention([], 3000, np.zeros(3002, bool))
    ids = draw.integers(0, 3000, (1000, attention.WINDOW))
    targets = draw.integers(0, attention.GROUPS * attention.MEMBERS, ids.shape)
    tracemalloc.start()
    loss, gradient, met = attention._gradients(model.weights, ids, targets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1000 * ids.size
    # The windows' own gradients add up to that of all of them.
    halves = [attention._gradients(model.weights, ids[i::2], targets[i::2]) for i in (0, 1)]
    assert np.isclose(loss, sum(h[0] for h in halves) / 2, rtol=1e-5)
    for name in gradient:
        whole, parts = np.zeros((2, *model.weights[name].shape))
        whole[met if name == "embed" else ...] = gradient[name]
        for _, half, own in halves:
            parts[own if name == "embed" else ...] += half[name] / 2
        assert np.allclose(whole, parts, rtol=1e-3, atol=1e-6), name


def test_softmax_of_very_large_and_very_small_values():
    x = np.array([[900, 899, -1e9], [-900, -901, -1e9], [1, 0, -1e9]], np.float32)
    want = np.tile([1 / (1 + math.exp(-1)), 1 / (1 + math.e), 0], (3, 1))
    assert np.allclose(attention._softmax(x.copy()), want, atol=1e-6)
    assert np.allclose(attention._log_softmax_at(x.copy(), np.array([1, 1, 1])), np.log(want[:, 1]), atol=1e-4)


def test_attention_learns_from_all_texts(spark, pieces):
    # Made-up texts; with a sample of none only what is gathered from all of them can tell words apart.
    texts = ["river stone river stone"] * 300 + ["river", "mountain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in attention.score_texts(
        docs, F.col("doc_id") < 300, pieces, sample=0).filter("doc_id >= 300").collect()}
    assert got[300] > got[301] + 1

    size = 20
    lists = [np.array([1, 2, 3, 4] * 5) for _ in range(200)]
    encoded = spark.createDataFrame([(x.tolist(),) for x in lists], "pieces array<int>").repartition(3)
    counts = attention.piece_counts(encoded, size, len(lists))
    assert counts.tolist() == [0, *[1000] * 4, *[0] * 16, 200]
    start = attention.fit_attention([], size, np.zeros(size + 2, bool), counts=counts)
    ids, bounds = np.concatenate(lists), np.arange(0, 4001, 20)
    before = attention.log_chance(start, ids, bounds).mean()
    learned = attention.fit_on_all(start, encoded, batch=4, rate=0.02)
    assert attention.log_chance(learned, ids, bounds).mean() > before / 2


def test_training_windows_cover_every_piece_once():
    draw = np.random.default_rng(4)
    model = attention.fit_attention([], 50, np.zeros(52, bool))
    lists = [[draw.integers(0, 50, n) for n in draw.integers(0, 40, 9)] for _ in range(5)]
    after = np.concatenate([b.ravel() for _, b in attention.all_windows(model, lists, 3)])
    expected = Counter(int(i) for texts in lists for t in texts for i in t)
    found = Counter(after.tolist())
    assert all(0 <= found[i] - n for i, n in expected.items())
    assert len(after) - sum(map(len, sum(lists, []))) - 2 * 45 + 1 < attention.WINDOW


def test_batch_settings_are_put_back_after_an_error(spark):
    names = ["spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
    before = [spark.conf.get(n) for n in names]
    with pytest.raises(ValueError), batches_of(spark, "8m"):
        assert spark.conf.get(names[0]) == "8m" and int(spark.conf.get(names[1])) < 4096
        raise ValueError
    assert [spark.conf.get(n) for n in names] == before


def test_word_count_baseline(spark, pieces):
    texts = ["a b a", "B c", None, "", "d d d x"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["doc_id"]: r for r in attention.score_texts(docs, F.col("doc_id") < 4, pieces).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for t in tokens[:4] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_vector_links_equal_all_cosines(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 24))
    near = base[:20].repeat(4, axis=0) + draw.normal(size=(80, 24)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate((base, near, base[:5], base[5:8] * 1e30)))]
    rows += [(900, None), (901, []), (902, [0.0] * 24), (903, [None] + [1.0] * 23), (904, [float("nan")] * 24)]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95, recall=0.9999).collect()}
    x = np.array([v for i, v in rows if i < 900])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    assert [got[i]["n_links"] for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_top_products_with_ties_and_large_numbers(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-3, 4, (400, 6))
    x[7] = 2**30
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (600, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    got = top_products.top_products(df, F.col("vec_id") % 100 == 0, k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in (0, 100, 200, 300):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(400) if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected


def _arc(version: bytes, records: list[tuple[str, bytes]]) -> bytes:
    more = b"" if version == b"1" else b"200 - - 0 f "
    block = version + b" 0 test\nfields\n"
    out = b"filedesc://f 0.0.0.0 20200101000000 text/plain " + more + b"%d\n" % len(block) + block + b"\n"
    for url, body in records:
        out += url.encode() + b" 1.2.3.4 20200203040506 text/html " + more + b"%d\n" % len(body) + body + b"\n"
    return out


def test_arc_records_survive_conversion(spark, scratch_dir):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    same = b"WARC/1.0\r\n\r\n" + b"x" * 1200
    bodies = [http + same, http, http + b"\nlines\n\n", b"no http \xff\x00", http + same]
    os.makedirs(f"{scratch_dir}/arc")
    for i, version in enumerate((b"1", b"2")):
        with open(f"{scratch_dir}/arc/part-{i}", "wb") as f:
            f.write(_arc(version, [(f"http://h/{version.decode()}/{n}", b) for n, b in enumerate(bodies)]))
    key = F.regexp_extract("url", "([12])/", 1).cast("long") * 10 + F.substring("url", -1, 1).cast("long")
    archives.convert_arc(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc", key)
    got = {r["key"]: r for r in archives.read_warc(spark, f"{scratch_dir}/warc").withColumns(
        {"key": archives.key_of(F.col("record_id")), "of": archives.key_of(F.col("refers_to"))}).collect()}
    assert sorted(got) == [10, 11, 12, 13, 14, 20, 21, 22, 23, 24]
    assert {k: r["of"] for k, r in got.items() if r["record_type"] == "revisit"} == {10: 24, 14: 24, 20: 24}
    assert bytes(got[24]["payload"]) == same and bytes(got[13]["payload"]) == bodies[3]
    assert got[13]["record_type"] == "resource" and got[10]["payload_bytes"] == len(same)
    assert got[12]["date"] == "2020-02-03T04:05:06Z"
    with pytest.raises(ValueError):
        list(archives.parse_arc(_arc(b"1", []) + b"not a header line\n"))


def test_url_rules_and_trees(spark):
    rules = [urls.Rule("net", "/", urls.BLOCK), urls.Rule("a.net", "/en/", urls.ALLOW), urls.Rule("org", "/x", urls.ALLOW)]
    cases = {"http://A.Net/en/1": ("a.net", "/en/1", "a.net/en/", "allow"), "https://b.a.net/EN/": ("b.a.net", "/EN/", "net/", "block"),
             "http://net?x/": ("net", "", None, None), "http://banet.com/a?b#c": ("banet.com", "/a", None, None),
             "no scheme": ("", "", None, None), None: ("", "", None, None), "x://y.org/xy#/z": ("y.org", "/xy", "org/x", "allow")}
    rows = [(i, u) for i, u in enumerate(cases)] + [(100 + i, f"http://s{i}.{'net' if i % 2 else 'org'}/x{i}") for i in range(60)]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
