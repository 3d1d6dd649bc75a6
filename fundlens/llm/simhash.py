"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles.  Two fingerprints
that differ in few bits must agree on several whole blocks of bits
(pigeonhole), so close pairs are found by equality joins on combinations of
blocks and then verified by counting differing bits.  Linked fingerprints form
components; each document gets the smallest id of its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundlens.llm.rows import free_name, slices, stored
from fundlens.operators.components import connected_components

BITS = 64


def simhash(text: str | None, shingle: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased and words are split at ASCII white space.  A text of
    fewer words than a shingle counts as one shingle; no word gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    size = min(shingle, len(words))
    hashes = np.array(
        [xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(ends, ends[size:])], dtype="<u8"
    )
    set_bits = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        rows = hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, text_key, fingerprint) of every row; fingerprints are signed longs, ``text_key`` hashes the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([simhash(t, shingle) for t in part["text"].to_pylist()], dtype="<u8")
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["text_key"], pa.array(prints.view("<i8"))], ["id", "text_key", "fingerprint"]
            )

    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text_key long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_links(prints: DataFrame, max_bits: int, blocks: int, bucket_rows: int = 2000) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other, directly or by a chain.

    Of ``blocks`` blocks of bits, two close fingerprints share
    ``blocks - max_bits`` at least, so one bucket for each choice of that many
    blocks finds every pair.  Pairs are formed in buckets of up to
    ``bucket_rows`` distinct fingerprints.  Larger buckets would grow with the
    square of their size; their members are linked, just as completely,
    through the values half-way between them (``_midpoint_links``).

    Every fingerprint enters dozens of buckets, which Spark's size estimate
    leaves out, so joins of buckets are merge joins: none is broadcast.
    """
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [_signed(sum(c)) for c in combinations(block, blocks - max_bits)]
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])).alias("k"),
    ).select("fingerprint", "k.i", "k.bits")
    sizes = keyed.groupBy("i", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes.hint("merge"), ["i", "bits"]), "simhash-buckets")
    few = shared.where(F.col("n") <= bucket_rows)
    a, b = few.select("i", "bits", F.col("fingerprint").alias("a")), few.select("i", "bits", F.col("fingerprint").alias("b"))
    pairs = a.join(b.hint("merge"), ["i", "bits"]).where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    many = shared.where(F.col("n") > bucket_rows).select("fingerprint").distinct()
    return pairs.select("a", "b").union(_midpoint_links(many, max_bits)).distinct()


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, at a cost in proportion to their number.

    Two values differ in at most ``max_bits`` bits exactly if some value lies
    within half of that from one and the rest from the other.  Every
    fingerprint names the values around it, and those that name one value in
    ways that add up are linked to the smallest of them.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(_signed(sum(1 << i for i in c)), n) for n in range(far + 1) for c in combinations(range(BITS), n)]
    table = prints.sparkSession.createDataFrame(flips, "flip long, n int")
    around = prints.join(F.broadcast(table)).select(
        "fingerprint", "n", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    closest = around.where(F.col("n") <= near).groupBy("middle").agg(F.min("fingerprint").alias("b"))
    return around.join(closest, "middle").select(F.col("fingerprint").alias("a"), "b").where("a != b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_bits: int = 4,
    blocks: int = 7,
) -> DataFrame:
    """(id, text_key, fingerprint, component_id, component_print) of every row.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, ``component_print`` the smallest fingerprint
    there.  Null and empty texts have fingerprint 0 and
    link like any other; repeated rows get one row each; a row without an id
    links others but never names a component unless no member has an id.
    Joins grow with the documents, so all are merge joins.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    groups = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(close_links(groups.select("fingerprint"), max_bits, blocks))
    groups = groups.join(linked.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(groups.join(named.hint("merge"), "component").drop("least").hint("merge"), "fingerprint").select(
        "id", "text_key", "fingerprint", "component_id", F.col("component").alias("component_print")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps one.

    The row with the smallest id stays, or any one where no row has an id; of
    rows that repeat both id and text, one.  All columns pass unchanged.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_key"))
    keep_id, keep_key, key = (free_name(docs, n) for n in ("_keep_id", "_keep_key", "_text_key"))
    keep = found.groupBy("component_print").agg(first.alias("row")).select(
        F.col("row.id").alias(keep_id), F.col("row.text_key").alias(keep_key)
    )
    kept = docs.withColumn(key, F.xxhash64(text_col)).join(
        keep.hint("merge"), F.col(id_col).eqNullSafe(F.col(keep_id)) & (F.col(key) == F.col(keep_key)), "left_semi"
    )
    return kept.dropDuplicates([id_col, key]).drop(key)
