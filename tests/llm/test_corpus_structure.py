"""Word runs, Merkle proofs and sequence packing against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import manifest, packing, runs

ODD_TEXTS = [None, "", "  \t ", "one", "a a a a a", "a a a a a a", "x " + "b c " * 9 + "y", "A a A a A a A a",
             "p q r s t u v w x y " * 5, "           "]


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods at all places."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(draw: random.Random) -> str:
    """Words made up for the test, with some stretches that repeat."""
    letters = draw.choice([1, 2, 3, 40])
    words = [f"w{draw.randrange(letters)}" for _ in range(draw.choice([0, 5, 60, 300]))]
    for _ in range(draw.randrange(4)):
        period = [f"w{draw.randrange(letters)}" for _ in range(draw.randrange(1, 70))]
        at = draw.randrange(len(words) + 1)
        words[at:at] = (period * 6)[:draw.randrange(3 * len(period), 6 * len(period))]
    return " ".join(words)


def test_runs_equal_a_search_of_all_periods(spark):
    draw = random.Random(4)
    texts = ODD_TEXTS + [looping_text(draw) for _ in range(150)]
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int, collapsed string").repartition(3)
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"])
                 for r in runs.find_runs(docs).select("doc_id", "runs", "collapsed").collect())
    want = []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        found = all_runs(words)
        dropped = {j for a, n, p in found for j in range(a + p, a + n)}
        want.append((i // 2, found, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    assert got == sorted(want)


def test_runs_of_an_empty_table(spark):
    assert runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the leaves, and the left and right siblings of each leaf level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(h for h, _ in run[:i]), "".join(h for h, _ in run[i + 1:])))
            above.append((digest(*[h for h, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], paths


def test_proofs_equal_trees_built_by_hand(spark):
    sizes = {None: 1, "": 16, "a": 17, "b": 257, "é": 2, "Z": 4100, **{f"s{i}": 1 for i in range(14)}}
    rows = [(i if i % 7 else i // 7 * 7, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = (spark.createDataFrame(rows, "doc_id long, source string").repartition(5)
            .withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"))).withColumn("root", F.lit("clash")))
    got = manifest.prove_rows(docs, carried=["root"]).toDF("doc_id", "leaf", "subroot", "root", "path", "carried")
    found = {(r["leaf"]): r for r in got.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()}
    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(i for i, s in rows if s == source)
        name = "-" if source is None else f"{len(source.encode())}:{source}"
        leaves = [digest(f"{len(str(i))}:{i}", name) for i in own]
        trees[source] = (leaves, *proofs(leaves))
    root, upper = proofs([t[1] for t in trees.values()])
    assert got.count() == len(rows)
    for (leaves, subroot, paths), above in zip(trees.values(), upper):
        for leaf, path in zip(leaves, paths):
            row = found[leaf]
            assert (row["subroot"], row["root"], row["folded"], row["carried"]) == (subroot, root, root, "clash")
            assert [tuple(p) for p in row["path"]] == path + above


def test_repeated_and_null_rows_have_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(None, None)] * 3 + [(1, "a")] * 18, "doc_id long, source string").withColumn(
        "leaf", manifest.row_digest(F.col("doc_id"), F.col("source")))
    rows = manifest.prove_rows(docs).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == 21 and len({r["root"] for r in rows}) == 1
    assert all(r["folded"] == r["root"] for r in rows)
    changed = manifest.folded_root(F.lit(digest("other")), F.col("path")) == F.col("root")
    assert manifest.prove_rows(docs).filter(changed).count() == 0
    assert manifest.prove_rows(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def ranks():
    return packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_public_tokenizer(ranks, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "_SLICE", 9)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoder, draw = packing.Encoder(ranks), random.Random(5)
    signs = " \t\n\r\x0b\x1c\x85  　ab1'slé,.·½\U0001f600"
    for _ in range(3000):
        text = "".join(draw.choice(signs) for _ in range(draw.randrange(30))) + draw.choice(["", "  'll", "<|endoftext|>"])
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_are_cut_into_full_pieces_after_the_first(spark, ranks):
    texts = [None, "", "a", "a b c d e f g", "a b c d e f g h", "a b c d e f g h i " * 3, "a"]
    docs = spark.createDataFrame([(i % 6, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    encoder, want = packing.Encoder(ranks), []
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "").tolist(), 7]
        first = (len(ids) - 1) % 8 + 1
        cuts = [0, *range(first, len(ids) + 1, 8)]
        want += [(i % 6, n, a, b - a, ids[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = [(*r[:4], memoryview(bytes(r["ids"])).cast("I").tolist())
           for r in packing.cut_documents(docs, ranks, 8, end_id=7).collect()]
    assert sorted(got) == sorted(want)


def test_packing_leaves_no_gap_and_hardly_any_slack(spark):
    draw = random.Random(6)
    lengths = [100] * 700 + [min(int(draw.lognormvariate(3, 1)) + 1, 100) for _ in range(1300)]
    pieces = spark.createDataFrame([(n, "x") for n in lengths], "length int, sequence_id string").repartition(5)
    places: dict[int, list[tuple[int, int]]] = {}
    rows = packing.pack_pieces(pieces, 100).collect()
    for row in rows:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 100
    assert len(places) <= -(-sum(lengths) // 100) + 1


def test_packing_few_pieces_takes_the_fewest_sequences():
    for counts, fewest in (({}, 0), ({10: 1}, 1), ({6: 2, 4: 2}, 2), ({5: 3, 3: 2, 2: 2}, 3), ({7: 1, 3: 1, 5: 2}, 2)):
        plan = packing.plan_sequences(counts, 10)
        ends = [s + -(-(counts[n] - first) // each) for n, first, each, s, _ in plan.tolist()]
        assert max(ends, default=0) == fewest


def test_a_piece_that_fits_no_sequence_is_an_error(spark):
    for length in (0, 11, None):
        with pytest.raises(Exception, match="not from 1 to 10"):
            packing.pack_pieces(spark.createDataFrame([(length,)], "length int"), 10).collect()
    assert packing.pack_pieces(spark.createDataFrame([], "length int"), 10).collect() == []
