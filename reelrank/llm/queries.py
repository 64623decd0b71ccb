"""The operators applied to the tables of a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import attention, language, minhash, mixing, packing, subwords, top_products, toxicity, urls, vectors
from reelrank.sources.tables import read_table

URL_RULES = [
    urls.Rule("net", "/", urls.BLOCK),
    urls.Rule("example.net", "/en/", urls.ALLOW),
    urls.Rule("example.com", "/de/", urls.BLOCK),
    urls.Rule("org", "/fr/", urls.ALLOW),
]
DROPOUT = 0.1
#: Tokens of a training sequence.
SEQUENCE = 2048


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's main language and its share; one fold is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.languages", "found.shares"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity; one fold is held out from learning."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"), 0.95)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, in fixed point."""
    rows = read_table(spark, sf_dir, "embeddings")
    return top_products.top_products(
        rows.select("vec_id", top_products.fixed_point(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to crawl, by their URLs."""
    return urls.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped at a similarity of 0.85 or more on five-word shingles."""
    return minhash.near_duplicate_documents(read_table(spark, sf_dir, "documents"), 85)


def score_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's likelihood by word counts and by attention; one fold is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scores = attention.score_texts(docs, ~held_out, subwords.load_pieces(piece_model(tokenizer_dir)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's pieces under merge-dropout, and whether they decode to its text."""
    pieces = subwords.load_pieces(piece_model(tokenizer_dir))
    encode, decode = subwords.encoder(spark, pieces, DROPOUT), subwords.decoder(spark, pieces)
    docs = read_table(spark, sf_dir, "documents")
    return (docs.select("doc_id", "text", encode(F.col("text"), F.col("doc_id")).alias("pieces"))
            .select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                    F.col("text").eqNullSafe(decode(F.col("pieces"))).alias("restored")))


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    ranks = packing.load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.cut_documents(read_table(spark, sf_dir, "documents"), ranks, SEQUENCE)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)
