"""Text jobs as ``(spark, source_dir) -> DataFrame`` with production parameters.

``source_dir`` holds one Parquet table per name: ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import contamination, html_text, language, licenses, line_rules, nearest, packing, quality, simhash


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents cut into pieces and packed into sequences of 4096 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), word_tokenizer()).withColumnRenamed("doc", "doc_id")


def _id_remainder(divisor: int) -> Column:
    """The checksum of a document's id by which rows are set aside for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_model(docs: DataFrame, source_dir: str) -> quality.RuleEnsemble:
    """Quality rules learned from the labelled documents, less a third that is held out."""
    labels = _table(docs.sparkSession, source_dir, "labels").where(_id_remainder(3) != 1)
    return quality.fit_on_labels(docs, labels)


def language_model(docs: DataFrame) -> language.Centroids:
    """Language centroids learned from the documents, less a quarter that is held out."""
    return language.fit(docs.where(_id_remainder(4) != 2))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out."""
    docs = _table(spark, source_dir, "documents")
    model = quality_model(docs, source_dir)
    return quality.with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, and whether its row was held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_model(docs)
    return language.identify(docs, model).select(
        "doc_id", (_id_remainder(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected"
    )


def benchmark_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a test item, as it is or edited, with the item and how much of it."""
    found = contamination.find_copies(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and the verdict of the line rules for every document."""
    found = line_rules.clean_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a common licence, whole or by its notice, and which."""
    docs = _table(spark, source_dir, "documents")
    return licenses.scan_licenses(docs, licenses.common_notices(spark), licenses.common_texts(spark)).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_text(_table(spark, source_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 rows of highest inner product with every twentieth embedding."""
    found = nearest.top_k(_table(spark, source_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
