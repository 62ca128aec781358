"""The operators applied to whole tables.

Each function takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.llm import bpe, html_text, language, quality_rules, toxicity
from dropline.llm.licences import scan_licences
from dropline.llm.mixing import mix
from dropline.llm.near_dedup import near_duplicates
from dropline.llm.nearest import nearest
from dropline.llm.repeated_passages import remove_repeated_passages
from dropline.llm.sharding import shard_documents
from dropline.llm.storage import table
from dropline.llm.whitening import whiten


def remainder(divisor: int) -> Column:
    """A fixed split of documents: the remainder of the checksum of ``doc_id`` as text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(divisor))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one that stays."""
    return near_duplicates(table(spark, folder, "documents"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the default policy."""
    rows = quality_rules.ledger(table(spark, folder, "documents").select("doc_id", "text"))
    base = ~quality_rules.passes(quality_rules.BASE)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"),
                       (~base & quality_rules.passes(quality_rules.DEFAULT)).alias("kept"), "failed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "turns")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_shards(spark: SparkSession, folder: str, map_path: str | None = None) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes, rebalanced from the map in ``map_path`` if given."""
    return shard_documents(table(spark, folder, "documents"), map_path=map_path).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    rows = bpe.encode(table(spark, folder, "documents"), decoded=True)
    return rows.select("doc_id", bpe.token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a network that never saw a third of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(remainder(3) != 1)
    scored = toxicity.score(docs, toxicity.train(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw a quarter of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(remainder(4) != 2), language.read_pieces())
    return language.identify(docs, model).select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document's text names or holds."""
    return scan_licences(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinates of every vector in the 16 directions of largest variance, scaled to unit variance."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "removed")
