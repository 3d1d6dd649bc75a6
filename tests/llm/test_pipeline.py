from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf0001, data_dir):
    for source in (sf0001, f"{data_dir}/odd"):
        first = docs = spark.read.parquet(f"{source}/documents.parquet")
        kept = [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, source), "test")
            assert docs.columns == first.columns, name
            kept.append(docs.count())
        assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 3
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, source)
        assert pieces.where("start = 0").count() == kept[-1]


def test_stages_take_no_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_stages_pass_any_column(spark, sf0001):
    """Columns that a stage might use for itself come out as they went in."""
    names = ["_id", "_key", "_key_here", "_keep_id", "_text_key", "_stats", "_score", "_row", "_found", "lang_pred", "lang_rejected", "id", "score", "component_id"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("doc_id % 2 = 0")
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name


def test_documents_of_unknown_language_stay_if_none_was_learned(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, sf0001).count() == docs.count()
