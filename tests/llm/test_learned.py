"""Accuracy on held-out rows of the learned jobs, and their behaviour on odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import jobs, language, quality

# Nested conditions as a decision tree prints them.
TREE = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 0 <= 0.5)
   Predict: 0.0
  Else (feature 0 > 0.5)
   If (feature 1 <= 2.0)
    Predict: 1.0
   Else (feature 1 > 2.0)
    Predict: 0.0
"""


def test_rules_are_the_paths_of_a_tree():
    a, b = "_stats.a", "_stats.b"
    assert quality.path_rules(TREE, ["a", "b"]) == {
        f"{a} <= 0.5D", f"{a} > 0.5D", f"{a} > 0.5D AND {b} <= 2.0D", f"{a} > 0.5D AND {b} > 2.0D",
    }


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = jobs.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert min(np.mean(v) for v in right.values()) > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "word " * 50_000, 5.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, "x"), (1, None, "x"), (9, 0, "x")], "doc_id long, quality int, text string")
    for model in (quality.fit_on_labels(docs, labels), quality.fit_on_labels(docs, labels.limit(0))):
        rows = quality.with_score(docs, model).collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert quality.with_score(docs.limit(0), model).columns == docs.columns


def test_language_on_held_out_rows(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf001).join(langs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


@pytest.mark.parametrize("left_out", ["fr", "en"])
def test_unlearned_languages_are_rejected(spark, sf001, left_out):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 200")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out & (F.col("lang") != left_out)))
    short = docs.withColumn("text", F.expr("substring(text, 100, 40)"))
    for texts, least in ((docs, 0.97), (short, 0.85)):
        rows = language.identify(texts.where(held_out), model).collect()
        assert np.mean([r.lang_rejected for r in rows if r.lang == left_out]) > least
        assert np.mean([r.lang_rejected for r in rows if r.lang != left_out]) < 0.04


def test_far_and_odd_texts(spark):
    rows = [("the cat and the hat", "en"), ("der Hund und das Haus", "de"), (None, "de"), ("12 %", "en"), ("the end", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("lang_score", F.lit("old"))
    model = language.fit(docs)
    assert set(model.languages) == {"en", "de"}
    got = {r.text: r for r in language.identify(docs.union(docs.selectExpr("'Жук' AS text", "lang", "lang_score")), model).collect()}
    assert got["the end"].lang_pred == "en" and not got["the end"].lang_rejected
    assert (got[None].lang_pred, got["12 %"].lang_pred) == ("und", "und") and got[None].lang_rejected
    assert got["Жук"].lang_rejected
    signs = spark.createDataFrame([("\U0001f600\U0001f600 12",), ("\U00010400\U00010401",)], "text string")
    assert [r.lang_pred == "und" for r in language.identify(signs, model).collect()] == [True, False]
    assert language.identify(docs, language.fit(docs.limit(0))).where("lang_pred = 'und'").count() == 5


def test_compiled_rules_equal_plain_evaluation(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = jobs.quality_model(docs, sf001)
    rows = quality.with_score(docs.withColumn("stats", quality.statistics(F.col("text"))), model).select("stats", "score").collect()
    compare = {"<=": lambda a, b: a <= b, ">": lambda a, b: a > b}
    assert model.weights
    for r in rows:
        total = model.intercept
        for rule, weight in model.weights.items():
            parts = [part.split() for part in rule.split(" AND ")]
            total += weight * all(compare[sign](r.stats[name.removeprefix("_stats.")], float(bound.rstrip("D"))) for name, sign, bound in parts)
        assert r.score == pytest.approx(1 / (1 + np.exp(-total)))
