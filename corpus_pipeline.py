"""From raw documents to training data: filter by language and toxicity, remove near
duplicates, mix the sources and encode the texts.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns
they were given, whatever these are besides doc_id, text, lang and source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import language, minhash, mixing, subwords, toxicity
from reelrank.llm.queries import DROPOUT, piece_model
from reelrank.sources.storage import stored
from reelrank.sources.tables import read_table

#: A text belongs to a language that makes up at least half of it.
LEAST_SHARE = 0.5
_KEY, _TEXT, _COPY = "_document_key", "_document_text", "_document_copy"


def _key(docs: DataFrame) -> Column:
    """The document's id; without one, a hash of its text."""
    return F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters (null and empty ones too) or without a main language.

    The languages are learned from the documents' own labels; if none has any, all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    found = language.language_of(docs["text"], model)
    return docs.filter((found["lang"] != language.UNKNOWN) & (found["score"] >= LEAST_SHARE))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic; the score is learned from the table ``labels``."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_of(docs["text"], model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Repeated rows count as one document; different texts under one id are each kept or dropped
    with it. Texts without words are no duplicates.
    """
    keyed = docs.withColumn(_KEY, _key(docs))
    groups = minhash.near_duplicate_documents(keyed, id_column=_KEY)
    return (keyed.join(groups.filter("kept").select(_KEY), _KEY, "left_semi")
            .withColumn(_TEXT, F.xxhash64("text")).dropDuplicates([_KEY, _TEXT]).drop(_KEY, _TEXT))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of its sources does, up to three times or never."""
    keyed = docs.withColumn(_KEY, _key(docs))
    taken = (mixing.mix_sources(keyed, id_column=_KEY).filter("copies > 0")
             .groupBy(_KEY).agg(F.max("copies").alias(_COPY)))
    return (keyed.join(taken, _KEY).withColumn(_COPY, F.explode(F.sequence(F.lit(1), F.col(_COPY))))
            .select(*[keyed[f"`{c}`"] for c in docs.columns]))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, source and SentencePiece ids under merge-dropout (null for a null text)."""
    encode = subwords.encoder(spark, subwords.load_pieces(piece_model()), DROPOUT)
    return docs.select("doc_id", "source", encode(docs["text"], docs["doc_id"]).alias("pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("subwords", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
