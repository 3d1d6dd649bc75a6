"""Text quality scored by a sparse ensemble of readable rules.

Small decision trees are grown over text statistics.  Every path through them
becomes a rule such as ``sign_share <= 0.08 AND distinct_share > 0.4``; a
lasso-penalised logistic regression gives most rules no weight at all, and the
remaining ones are compiled into one Spark column that scores any table.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.rows import free_name, once


def statistics(text: Column) -> Column:
    """Measures of a whole text as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def measures(x: Column) -> Column:
        text, words = x["text"], x["words"]
        chars = F.greatest(F.length(text), F.lit(1))
        share = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / chars
        return F.struct(
            F.log10(chars).alias("log_chars"),
            (F.length(text) / F.size(words)).alias("word_chars"),
            (F.size(F.array_distinct(words)) / F.size(words)).alias("distinct_share"),
            share(r"\p{Lu}+").alias("capital_share"),
            share(r"[#*$%&|<>!?=+~^_]+").alias("sign_share"),
            share(r"[0-9]+").alias("digit_share"),
        )

    return once(F.struct(text.alias("text"), F.split(F.trim(text), r"\s+").alias("words")), measures)


@dataclass
class RuleEnsemble:
    """Weighted rules over the fields of ``_stats``."""

    intercept: float
    weights: dict[str, float]

    def score(self, stats: str) -> Column:
        """Probability of good quality, 0 to 1, from the column of statistics ``stats``.

        The rules stand in a lambda over it, whose variable is ``_stats``, so
        that the measures are taken once a row even where a filter on the
        score is pushed down.
        """
        terms = [f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()]
        total = " + ".join([f"{self.intercept!r}D", *terms])
        return F.expr(f"get(transform(array(`{stats}`), _stats -> 1 / (1 + exp(-({total})))), 0)")


def path_rules(tree_text: str, names: list[str]) -> set[str]:
    """Every path from the root of a printed decision tree, as a SQL condition."""
    path: list[str] = []
    rules = set()
    for line in tree_text.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"_stats.{names[int(found[2])]} {found[3]} {float(found[4])!r}D")]
            rules.add(" AND ".join(sorted({p[1] for p in path})))
    return rules


def fit(labelled: DataFrame, text_col: str, label_col: str, trees: int = 12, depth: int = 3, penalty: float = 0.01) -> RuleEnsemble:
    """Rules learned from texts labelled 0 or 1; rows without a label are ignored.

    With one kind of label, or none, the ensemble has no rules and gives every
    text that label's side (a half for none).
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    rows = rows.select(statistics(F.col(text_col)).alias("_stats"), F.col(label_col).cast("double").alias("label")).persist()
    try:
        share = rows.agg(F.avg("label")).first()[0]
        if share is None or share in (0.0, 1.0):
            return RuleEnsemble(0.0 if share is None else math.copysign(3.0, share - 0.5), {})
        names = rows.schema["_stats"].dataType.names
        flat = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select("_stats.*", "label"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7).fit(flat)
        rules = sorted(set().union(*(path_rules(t.toDebugString, names) for t in forest.trees)))
        if not rules:
            return RuleEnsemble(math.log(share / (1 - share)), {})
        held = rows.select("label", *[F.expr(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
        held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held.select("features", "label"))
        weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6}
        return RuleEnsemble(float(lasso.intercept), weights)
    finally:
        rows.unpersist()


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality", max_rows: int = 20_000
) -> RuleEnsemble:
    """``fit`` on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    The bound keeps the chosen labels small enough to send to every task, so
    that only labelled texts are measured and no text is shuffled.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return fit(texts.join(F.broadcast(chosen), "_id"), "_text", "_label")


def with_score(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good in column ``name``, in place of one it may have."""
    stats = free_name(docs, "_stats")
    return docs.withColumn(stats, statistics(F.col(text_col))).withColumn(name, model.score(stats)).drop(stats)
