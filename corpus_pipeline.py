"""From raw documents to token ids, in stages that each build on what the one before kept.

A stage takes the session, the documents so far and the folder of tables, and returns documents with
the same columns; the last one returns token ids.  ``run`` writes every stage's result to the shared
folder, so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.llm import bpe, language, toxicity
from dropline.llm.mixing import mixed_documents
from dropline.llm.near_dedup import near_duplicates
from dropline.llm.storage import table, written

#: A text is dropped for its language only if its label claims another one with this certainty.
CERTAIN = 0.99
#: Percentage of shared shingles from which two documents are near duplicates.
SIMILAR = 80


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that only equal rows share, so a decision on one never meets another with its id."""
    return docs.withColumn("_key", F.xxhash64(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a network trained on the labelled ones doesn't find toxic."""
    labelled = table(spark, folder, "documents").select("doc_id", "text").join(
        table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    rows = _keyed(docs)
    scores = toxicity.score(rows.select(F.col("_key").alias("doc_id"), "text"), toxicity.train(labelled))
    toxic = scores.where(F.col("score") >= toxicity.THRESHOLD).select(F.col("doc_id").alias("_key"))
    return rows.join(toxic, "_key", "left_anti").select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language; if they claim one, it holds a fair share of their words.

    A claim of a language that could not be learned can't be checked and is believed.
    """
    labelled = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(labelled, language.read_pieces())
    if not model.languages:
        return docs
    rows = _keyed(docs)
    found = language.identify(rows.select(F.col("_key").alias("doc_id"), "text"), model).select(
        F.col("doc_id").alias("_key"), "lang_pred", F.col("score").alias("_score"), "languages")
    wrong = (F.col("lang_pred") == language.UNDETERMINED) | (
        (F.col("lang_pred") != F.col("lang")) & (F.col("_score") >= CERTAIN)
        & F.col("lang").isin(model.languages)
        & ~F.array_contains("languages", F.col("lang")))
    rejected = rows.select("_key", "lang").join(found, "_key").where(wrong)
    return rows.join(rejected.select("_key"), "_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    copies = near_duplicates(docs, percent=SIMILAR).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, ids, n_tokens)`` of every document."""
    return bpe.encode(docs).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents in ``folder`` after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
