"""Test items copied into training documents, word for word or edited.

Word n-grams of the items that are rare in the corpus serve as seeds: a
document that holds one may hold the item.  The words around the seed are then
aligned with the item (Smith-Waterman), which forgives replaced, added and
dropped words, and the alignment's share of a perfect one is the score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.rows import free_name, slices

#: A run of letters and digits, or one character of a script that sets no spaces between words.
WORD = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]|[^\W_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]+")
MATCH, MISS, GAP = 2, -1, -1
STRETCH = 24  # n-grams of an item among which the rarer half are seeds


def align(item: np.ndarray, words: np.ndarray) -> int:
    """Best local alignment score of two sequences of word numbers."""
    best, above, steps = 0, np.zeros(len(words) + 1, dtype=np.int64), -GAP * np.arange(len(words) + 1)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(words == word, MATCH, MISS))
        above = np.maximum.accumulate(row + steps) - steps  # words left out of the item
        best = max(best, int(above.max()))
    return best


class Items:
    """Word numbers of test items and the number of every n-gram in them."""

    def __init__(self, texts: list[tuple[object, str]], size: int):
        self.size, self.words, self.ids, self.sequences = size, {}, [], []
        for item_id, text in texts:
            found = WORD.findall(text.lower())
            if found:
                self.ids.append(item_id)
                self.sequences.append(np.array([self.words.setdefault(w, len(self.words) + 1) for w in found]))
        grams = [self._codes(s) for s in self.sequences]
        self.grams = np.unique(np.concatenate([*grams, np.zeros(0, dtype=np.uint64)]))
        self.places = [(i, at, int(np.searchsorted(self.grams, g))) for i, codes in enumerate(grams) for at, g in enumerate(codes)]

    def _codes(self, numbers: np.ndarray) -> np.ndarray:
        """A hash of the n-gram that starts at each word."""
        count = len(numbers) - self.size + 1
        codes = np.zeros(max(0, count), dtype=np.uint64)
        for k in range(self.size if count > 0 else 0):
            codes = (codes ^ numbers[k : k + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            codes ^= codes >> np.uint64(29)
        return codes

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of a text (0: in no item), the places of known n-grams and their numbers."""
        get = self.words.get
        numbers = np.array([get(w, 0) for w in WORD.findall((text or "").lower())], dtype=np.int64)
        if len(numbers) < self.size or not len(self.grams):
            return numbers, numbers[:0], numbers[:0]
        count = len(numbers) - self.size + 1
        full = np.flatnonzero(np.logical_and.reduce([numbers[k : k + count] > 0 for k in range(self.size)]))
        codes = self._codes(numbers)[full]
        at = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        known = self.grams[at] == codes
        return numbers, full[known], at[known]


def _copies_of(docs: DataFrame, items: Items, least: float, least_seeds: int, passage_words: int) -> DataFrame:
    """Copies of one block of items, found in two passes over the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(items.grams), dtype=np.int64)
        for part in slices(batches):
            for text in part["text"].to_pylist():
                found[np.unique(items.read(text)[2])] += 1
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["gram", "docs"])

    in_docs = np.zeros(len(items.grams), dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs")).collect():
        in_docs[row.gram] = row.docs
    own = defaultdict(list)
    for item, at, gram in items.places:
        own[item].append((in_docs[gram], at, gram))
    seeds = defaultdict(list)
    for item, grams in own.items():
        for start in range(0, len(grams), STRETCH):
            stretch = sorted(grams[start : start + STRETCH])
            for _, at, gram in stretch[: max(least_seeds, ceil(len(stretch) / 2))]:
                seeds[gram].append((item, at))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for row, text in enumerate(part["text"].to_pylist()):
                numbers, at, grams = items.read(text)
                best: dict[int, tuple[float, int, int]] = {}
                windows = {(i, int(p) - q) for p, g in zip(at, grams) for i, q in seeds.get(int(g), ())}
                reached: dict[int, int] = {}
                for item, start in sorted(windows):
                    sequence = items.sequences[item]
                    slack = len(sequence) // 2
                    if start < reached.get(item, -(1 << 60)):
                        continue  # the window before has it
                    reached[item] = start + slack // 2
                    low, high = max(0, start - slack), start + len(sequence) + slack + slack // 2
                    words = numbers[low:high]
                    enough = least * min(len(sequence), passage_words)
                    if np.isin(sequence, words).sum() < enough:
                        continue  # no alignment can reach the score
                    aligned = align(sequence, words) / MATCH
                    share = aligned / len(sequence)
                    if aligned >= enough and share > best.get(item, (0,))[0]:
                        best[item] = (share, low, min(high, len(numbers)))
                out += [(row, i, *b) for i, b in sorted(best.items())]
            rows, found, shares, low, high = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(rows, pa.int64())), pa.array([items.ids[i] for i in found], item_type), pa.array(shares, pa.float64()), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                ["id", "item_id", "score", "from_word", "to_word"],
            )

    item_type = pa.int64() if all(isinstance(i, int | None) for i in items.ids) else pa.string()
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"id {kind}, item_id {'long' if item_type == pa.int64() else 'string'}, score double, from_word long, to_word long")


def find_copies(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    seed_words: int = 3,
    least: float = 0.6,
    least_seeds: int = 12,
    passage_words: int = 100,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """(id, item_id, score, from_word, to_word) of every document and the items it holds a copy of.

    ``score`` is the best alignment over a perfect one, ``least`` at least; of
    items longer than ``passage_words`` a passage that has this share of so
    many words is enough.  The words of that part of the document lie between
    the last two columns.  All
    items are sought in all documents, in blocks of about ``block_bytes`` of
    item text, so that what a task holds is bounded.  Each item's seeds are the
    rarer half of its n-grams, stretch by stretch (``least_seeds`` at least),
    counted over all documents.  Items of fewer words than a seed are sought
    whole, in passes of their own.  Null texts, and texts without a word, match
    nothing; repeated rows are reported one by one.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = items.where("text IS NOT NULL").select(F.col(item_col).alias("item"), "text")
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(total / block_bytes) or 1
    found = []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        by_size = defaultdict(list, {seed_words: []})
        for r in rows:
            by_size[max(1, min(seed_words, len(WORD.findall(r.text.lower()))))].append((r.item, r.text))
        for size, texts in by_size.items():
            found.append(_copies_of(source, Items(texts, size), least, least_seeds, passage_words))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no copy of any item; rows without an id are judged by their text as well."""
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, F.struct(F.col(id_col), F.xxhash64(text_col)))
    copies = find_copies(keyed, items, id_col=row, text_col=text_col, **options).select(F.col("id").alias(row)).distinct()
    return keyed.join(copies, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
