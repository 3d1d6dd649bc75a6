"""Packing of tokenized documents into training sequences of one length.

Documents are cut into pieces of at most one sequence.  Which pieces share a
sequence is settled on counts alone: the number of pieces of every length is
a table of at most ``capacity`` rows, whatever the size of the corpus.  A
subset-sum over a bitset picks the mix of remaining lengths that leaves the
least slack, the mix is used as often as the counts allow, and each piece then
works out its own place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm.rows import slices, stored

SPACE = b" \t\n\r\v\f"

#: Kinds of bytes: 4 white space, 1 ASCII letters, 2 other visible ASCII, 0 the apostrophe and all the rest.
KINDS = bytes(
    4 if b in SPACE else 1 if chr(b).isalpha() else 2 if 32 < b < 127 and b != ord("'") else 0 for b in range(128)
) + bytes(128)


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    For lower-casing tokenizers that keep words and signs apart and never join
    text across white space.  They always cut where an ASCII letter meets an
    ASCII sign that is no apostrophe, so texts are cut there and at white space,
    and each distinct part is encoded once and remembered.  Past a bound that
    keeps a worker's memory small, parts that were met only once are forgotten.
    """

    def __init__(self, path: str, parts: int = 650_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(re.escape(t.encode()) for t in special) or b"(?!)")
        # A special token becomes a part of its own, named with a byte that no text holds.
        self.names = {t.encode(): b"\xff%d" % n for n, t in enumerate(special)}
        self.named = {name: t.decode() for t, name in self.names.items()}
        self.limit = parts
        self._keep([], np.empty(0, dtype="<u4"), np.zeros(1, dtype=np.int64))

    def _keep(self, parts: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Remembers these parts only: their ids stand one after the other, each part's up to its end."""
        self.slots = {part: slot for slot, part in enumerate(parts)}
        self.ids, self.ends, self.met = ids, ends, np.ones(len(parts), dtype=np.int64)

    def _ids_of(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the parts in these slots, one after the other, and their ends after a zero."""
        counts = self.ends[slots + 1] - self.ends[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.repeat(self.ends[slots] - ends[:-1], counts) + np.arange(ends[-1])], ends

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        if len(self.slots) > self.limit:
            known, again = list(self.slots), np.flatnonzero(self.met > 1)
            self._keep([known[slot] for slot in again.tolist()], *self._ids_of(again))
        raw = [self.special.sub(lambda m: b" %b " % self.names[m[0]], (t or "").encode()) for t in texts]
        starts, parts = self._cut(b" ".join([b"", *raw, b""]))
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        slots = np.array([self.slots.get(p, -1) for p in distinct], dtype=np.int64)
        unknown = np.flatnonzero(slots < 0)
        new = [distinct[i] for i in unknown.tolist()]
        self._learn(new)
        slots[unknown] = [self.slots[p] for p in new]
        self.met[slots] += 1
        ids, ends = self._ids_of(slots[parts.indices.to_numpy()])
        ends = ends[np.searchsorted(starts, np.cumsum([len(t) + 1 for t in raw]))].tolist()
        for start, end in zip([0, *ends], ends):
            yield ids[start:end].tobytes()

    @staticmethod
    def _cut(text: bytes) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Where each part starts, and the parts in lower case, of a text that starts and ends with a space."""
        kinds = np.frombuffer(text.translate(KINDS), dtype=np.uint8)
        edges = np.flatnonzero(kinds[1:] ^ kinds[:-1] >= 3) + 1
        solid = kinds[edges[:-1]] != 4
        offsets = np.concatenate([[0], np.cumsum(np.diff(edges)[solid])]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text.lower().translate(None, SPACE))]
        parts = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return edges[:-1][solid], parts.dictionary_encode()

    def _learn(self, new: list[bytes]) -> None:
        """Encodes new parts: plain words many to a text, told apart by the tokens that end a word."""
        texts = {part: self.named.get(part) or part.decode() for part in new}
        words = [part for part, text in texts.items() if text.lower().isalpha()]
        groups = [words[at : at + 200] for at in range(0, len(words), 200)]
        groups += [[part] for part, text in texts.items() if not text.lower().isalpha()]
        learned, ids, ends, total = [], [self.ids], [self.ends], len(self.ids)
        while groups:
            joined = [" ".join([texts[part] for part in group]) for group in groups]
            encoded, alone = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), []
            for group, found in zip(groups, encoded):
                of_group = np.array(found.ids, dtype="<u4")
                last = np.flatnonzero(self.ends_word[of_group]) if len(group) > 1 else np.array([len(of_group) - 1])
                if len(last) == len(group):
                    learned += group
                    ids.append(of_group)
                    ends.append(last + (total + 1))
                    total += len(of_group)
                else:  # the tokenizer cuts one of these words in two
                    alone += [[part] for part in group]
            groups = alone
        self.slots.update(zip(learned, range(len(self.slots), len(self.slots) + len(learned))))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)
        self.met = np.concatenate([self.met, np.zeros(len(learned), dtype=np.int64)])


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's pieces with their checksums, and their rank among the task's pieces of that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = shared_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], dtype="<u4").tobytes()
        for rows in slices(batches, 2 << 20):
            out = []
            for row, ids in enumerate(encoder.encode(rows["text"].to_pylist())):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    length = len(piece) // 4
                    out.append((row, start // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length]))
                    seen[length] += 1
            row, *columns = (pa.array(c, pa.int64()) for c in zip(*out))
            yield pa.RecordBatch.from_arrays([rows["doc"].take(row), *columns], names)

    names = ["doc", "start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"]
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    types = [source.schema["doc"].dataType.simpleString()] + ["long"] * 6
    return source.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def fullest_mix(lengths: list[int], counts: dict[int, int], capacity: int) -> Counter:
    """Copies of each length that fill one sequence best, the longest piece among them.

    ``lengths`` ascend and have a positive count.  Bit ``n`` of ``reach`` says
    that some mix has ``n`` tokens; the bitset before each length is kept, and
    going back through them tells how many copies of each length were taken.
    """
    longest = lengths[-1]
    reach, steps, all_bits = 1 << longest, [], (2 << capacity) - 1
    for i in range(bisect_left(lengths, capacity - longest + 1) - 1, -1, -1):
        length = lengths[i]
        copies = min(counts[length] - (length == longest), (capacity - longest) // length)
        steps.append((length, reach))
        power = 1
        while copies > 0:
            reach |= reach << length * min(power, copies) & all_bits
            copies -= power
            power *= 2
        if reach >> capacity & 1:
            break
    mix, left = Counter({longest: 1}), reach.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> left & 1:
            mix[length] += 1
            left -= length
    return mix


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for the pieces of every length: (length, first rank, copies, repeats, first sequence, offset).

    ``repeats`` sequences from ``first sequence`` on hold ``copies`` pieces of
    that length each, one after the other from ``offset``.
    """
    counts, used, sequence, places = dict(counts), defaultdict(int), 0, []
    lengths = sorted(counts)
    while lengths:
        mix = fullest_mix(lengths, counts, capacity)
        repeats, offset = min(counts[n] // copies for n, copies in mix.items()), 0
        for length, copies in sorted(mix.items(), reverse=True):
            places.append((length, used[length], copies, repeats, sequence, offset))
            used[length] += copies * repeats
            counts[length] -= copies * repeats
            offset += copies * length
            if not counts[length]:
                lengths.remove(length)
        sequence += repeats
    return sorted(places)


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = 4096,
) -> DataFrame:
    """One row per piece: doc, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    ``tokenizer`` is a tokenizer file present on every machine.  Rows that
    repeat an id are packed like any others, and no rows give no pieces.
    """
    rows = stored(pieces(docs, id_col, text_col, tokenizer, end_id, capacity), "pieces")
    by_task = rows.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    totals = {r.length: r.n for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = np.array(plan_sequences(totals, capacity), dtype=np.int64).reshape(-1, 6)
    ranked = rows.join(by_task.drop("n"), ["length", "task"]).select(
        "doc", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("task_rank")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high = np.int64(1) << 48  # above any rank
        keys = places[:, 0] * high + places[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, copies, _, sequence, offset = places[np.searchsorted(keys, length * high + rank, "right") - 1].T
            turn, slot = np.divmod(rank - first, copies)
            found = [pa.array(sequence + turn), pa.array(offset + slot * length)]
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + found, names)

    names = ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [rows.schema["doc"].dataType.simpleString()] + ["long"] * 6
    return ranked.mapInArrow(place, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
