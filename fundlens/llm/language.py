"""Language identification by the nearest centroid of character n-grams.

A text is the TF-IDF vector of its hashed character pairs and triples.  Every
language has several centroids, found by clustering, since texts of one
language come in different styles.  The most similar centroid by cosine names
the language.  A text is rejected if it is further from that centroid than
learned texts of the language are that have about its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.rows import free_name, slices

DIMENSIONS = 4096
LEAST_TEXTS = 20  # texts that show how far from its centroids a language reaches


@cache
def _letters() -> np.ndarray:
    """Which characters of the basic plane are letters."""
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter pairs and triples of a whole text; None without a letter.

    Case is ignored, and any run of other characters counts as one gap.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    known = _letters()[np.minimum(codes, 0xFFFF)]
    for rare in np.unique(codes[codes > 0xFFFF]):
        known[codes == rare] = chr(rare).isalpha()
    if not known.any():
        return None
    codes = np.where(known, codes, 32)
    codes = codes[known | np.roll(known, 1)].astype(np.uint32)
    codes = np.pad(codes, 1, constant_values=32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    return np.bincount(np.concatenate((pairs, triples)) >> np.uint32(20), minlength=DIMENSIONS)


@dataclass
class Centroids:
    """Unit vectors of all clusters, the language of each, and the term weights.

    ``limits`` has the least usual similarity of each language's texts by
    ``size_class``.
    """

    languages: list[str]
    vectors: np.ndarray
    idf: np.ndarray
    limits: dict[str, dict[int, float]] = field(default_factory=dict)

    def nearest(self, counts: np.ndarray) -> tuple[str, float]:
        weighted = counts * self.idf
        size = np.linalg.norm(weighted)
        if not self.languages or not size:
            return UNKNOWN, 0.0
        similar = self.vectors @ (weighted / size)
        best = int(similar.argmax())
        return self.languages[best], float(min(1.0, max(0.0, similar[best])))

    def limit(self, language: str, counts: np.ndarray) -> float:
        """The least similarity usual for texts of this length; 0 where too few were learned."""
        own, size = self.limits.get(language, {}), size_class(counts)
        return own[max(k for k in own if k <= size)] if own and min(own) <= size else 0.0


def size_class(counts: np.ndarray) -> int:
    """The power of two that a text's number of pairs and triples reaches."""
    return int(counts.sum()).bit_length() - 1


def pieces(text: str) -> Iterator[str]:
    """A text and, from its middle, one piece of each shorter length class."""
    yield text
    length = 10
    while length < len(text):
        at = (len(text) - length) // 2
        yield text[at : at + length]
        length *= 2


UNKNOWN = "und"


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors by spherical k-means, started far apart.

    Clusters of less than a twentieth of the vectors are left out: a few texts
    under a wrong label would else stand for their true language.
    """
    centres = [vectors.mean(axis=0)]
    for _ in range(min(clusters, len(vectors)) - 1):
        centres.append(vectors[(vectors @ np.array(centres).T).max(axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[own == k].sum(axis=0) for k in range(len(centres))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.maximum(sizes, 1e-12))[sizes[:, 0] > 0]
    held = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[held >= min(len(vectors) / 20, held.max())]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", clusters: int = 3, sample_rows: int = 300) -> Centroids:
    """Centroids of every language found in ``lang_col``.

    Term weights count all texts given.  Clusters are found on a sample of
    about ``sample_rows`` texts a language, chosen by a hash of the text.  The same texts, whole and
    in pieces, show how similar texts of each length are to their own language.
    The limit is three quarters of what all but a twentieth of them reach, so
    that a few broken texts do not set it.  Rows without text, letters or
    language teach nothing.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS + 1, dtype=np.int64)
        for part in slices(batches):
            for text in part["text"].to_pylist():
                if (counts := ngram_counts(text)) is not None:
                    found[:-1] += counts > 0
                    found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(DIMENSIONS + 1), pa.int32()), pa.array(found)], ["term", "docs"])

    sums = rows.select("text").mapInArrow(presence, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    found = np.zeros(DIMENSIONS + 1)
    for row in sums.collect():  # one row a dimension
        found[row.term] = row.docs
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counted = [(lang, c) for lang, c in zip(part["lang"].to_pylist(), map(ngram_counts, part["text"].to_pylist())) if c is not None]
            packed = [(c * idf / np.linalg.norm(c * idf)).astype("<f4").tobytes() for _, c in counted]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in counted], pa.string()), pa.array(packed, pa.binary())], ["lang", "vector"])

    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(F.broadcast(sizes), "lang").where(place < sample_rows / F.col("n"))  # sizes: one row a language
    by_language: dict[str, dict[bytes, None]] = {}
    for row in sample.select("lang", "text").mapInArrow(vectors, "lang string, vector binary").collect():
        by_language.setdefault(row.lang, {})[bytes(row.vector)] = None
    names, centres = [], [np.zeros((0, DIMENSIONS))]
    for lang, packed in sorted(by_language.items()):
        centres.append(cluster(np.array([np.frombuffer(v, "<f4") for v in sorted(packed)], dtype=np.float64), clusters))
        names += [lang] * len(centres[-1])
    model = Centroids(names, np.concatenate(centres), idf)

    def similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {lang: model.vectors[[n == lang for n in names]] for lang in set(names)}
        for part in slices(batches):
            found = []
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                for counts in map(ngram_counts, pieces(text)):
                    if counts is not None and lang in own:
                        weighted = counts * idf
                        found.append((lang, size_class(counts), float((own[lang] @ weighted).max() / np.linalg.norm(weighted))))
            langs, classes, scores = zip(*found) if found else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(classes, pa.int32()), pa.array(scores, pa.float64())], ["lang", "size", "score"])

    measured = sample.select("lang", "text").mapInArrow(similarities, "lang string, size int, score double").groupBy("lang", "size")
    limits = measured.agg((0.75 * F.percentile("score", F.lit(0.05))).alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TEXTS)
    for row in limits.collect():  # a few rows a language
        model.limits.setdefault(row.lang, {})[row["size"]] = row.least
    return model


NAMES = ["lang_pred", "lang_score", "lang_rejected"]


def language_of(text: Column, model: Centroids, min_similarity: float = 0.02) -> Column:
    """A struct of ``lang_pred``, its cosine ``lang_score`` (0 to 1) and ``lang_rejected``.

    Texts that are null or have no letter are ``und`` and rejected, as are
    texts less similar to their nearest language than its learned limit for
    their length, or than ``min_similarity``; the latter still name that language.
    """

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            counts = ngram_counts(text)
            name, score = (UNKNOWN, 0.0) if counts is None else model.nearest(counts)
            found.append((name, score, name == UNKNOWN or score < max(min_similarity, model.limit(name, counts))))
        return pd.DataFrame(found, columns=NAMES)

    return nearest(text)


def identify(docs: DataFrame, model: Centroids, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the fields of :func:`language_of`, in place of columns it has under their names."""
    found = free_name(docs, "_found")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in NAMES]
    return docs.withColumn(found, language_of(F.col(text_col), model, **options)).select(*kept, f"{found}.*")


def drop_unknown_languages(docs: DataFrame, model: Centroids, text_col: str = "text") -> DataFrame:
    """The documents in a learned language; all of them if none was learned."""
    return docs.where(~language_of(F.col(text_col), model)["lang_rejected"]) if model.languages else docs
