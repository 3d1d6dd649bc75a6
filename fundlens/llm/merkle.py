"""Merkle manifest of a dataset: a digest for every row, and proof that a row belongs to the root.

Rows are leaves of one tree per ``tree`` value; the trees' tops are leaves of
the tree above them, whose top is the dataset's root.  In a tree every run of
eight neighbours is hashed to their parent, until one node is left.

Nodes are handled in aligned blocks of 512.  A block keeps each of its levels
as one string of hex digests: fixed-width substrings are the runs to hash, and
what flanks a node in its run are its siblings.  The tops of the blocks are
the nodes of the next round, so a billion rows take four rounds and no task
ever holds more than some blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.rows import stored
from fundlens.session import with_position

RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS
DIGEST = 64
_SPAN = RUN * DIGEST


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (hex) of a row's values: ``-`` for null, else UTF-8 length, ``:`` and the text."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _parents(level: Column) -> Column:
    """The digests of a level's runs, in one string like the level itself."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / _SPAN).cast("int"))
    hashed = F.transform(runs, lambda run: F.sha2(F.substring(level, run * _SPAN + 1, F.lit(_SPAN)), 256))
    return F.array_join(hashed, "").cast("binary")


def _siblings(level: Column, node: Column) -> Column:
    """What stands before and after a node in its run."""
    place = node % RUN
    return F.struct(
        F.substring(level, (node - place) * DIGEST + 1, place * DIGEST).alias("left"),
        F.substring(level, (node + 1) * DIGEST + 1, (RUN - 1 - place) * DIGEST).alias("right"),
    )


def _paths(nodes: DataFrame, above_trees: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(item, digest, tree, pos, steps, subroot, root) of nodes (tree, pos from 0, digest, item).

    ``steps`` are the siblings on each level up to the root.  ``above_trees``
    gives the same for the trees' tops.
    """
    block = F.floor(F.col("pos") / BLOCK)
    members = F.sort_array(F.collect_list(F.struct("pos", "digest", "item")))
    rows = nodes.groupBy("tree", block.alias("block")).agg(members.alias("members"))
    rows = rows.select(
        "tree", "block", F.transform("members", lambda m: m["item"]).alias("items"),
        F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary").alias("level0"),
    )
    for i in range(LEVELS):
        rows = rows.withColumn(f"level{i + 1}", _parents(F.col(f"level{i}")))
    # A block that is not full and has none before it is a whole tree, which may end on a lower level.
    n = F.size("items")
    height = F.when((F.col("block") > 0) | (n == BLOCK), LEVELS).otherwise(
        sum((n > RUN**i).cast("int") for i in range(LEVELS))
    )
    rows = stored(rows.withColumn("height", height), "merkle-blocks")

    top = F.get(F.array(*[f"level{i}" for i in range(LEVELS + 1)]), F.col("height")).cast("string")
    tops = rows.select("tree", F.col("block").alias("pos"), top.alias("digest"), F.lit(None).cast("string").alias("item"))
    above = above_trees(tops) if rows.where("block > 0").isEmpty() else _paths(tops, above_trees)
    above = above.select("tree", F.col("pos").alias("block"), F.col("steps").alias("above"), "subroot", "root")

    def node(item: Column, i: Column) -> Column:
        own = F.array(*[_siblings(F.col(f"level{k}"), F.floor(i / RUN**k).cast("int")) for k in range(LEVELS)])
        return F.struct(
            item.alias("item"),
            F.substring(F.col("level0"), i * DIGEST + 1, F.lit(DIGEST)).cast("string").alias("digest"),
            (F.col("block") * BLOCK + i).alias("pos"),
            F.concat(F.slice(own, F.lit(1), F.col("height")), F.col("above")).alias("steps"),
        )

    joined = rows.join(above, ["tree", "block"])
    return joined.select("tree", "subroot", "root", F.inline(F.transform("items", node)))


def _at_root(top: DataFrame) -> DataFrame:
    none = F.array().cast("array<struct<left:binary,right:binary>>")
    return top.select("tree", "pos", none.alias("steps"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _over_trees(tops: DataFrame) -> DataFrame:
    """The tree over the trees' tops, in the order of ``tree``."""
    placed = with_position(tops.select("tree", "digest"), [F.col("tree")], kind="long")
    nodes = placed.select(F.lit("").alias("tree"), (F.col("pos") - 1).alias("pos"), "digest", F.col("tree").alias("item"))
    return _paths(nodes, _at_root).select(
        F.col("item").alias("tree"), F.lit(0).alias("pos"), "steps", F.col("digest").alias("subroot"), "root"
    )


def manifest(
    rows: DataFrame, id_col: str, tree_col: str, digest: Column, copy_digest: Column | None = None
) -> DataFrame:
    """Every row's place in the dataset's Merkle tree: id, digest, subroot, root, proof_sha256, folded_root, verified.

    ``digest`` is each row's own, as :func:`row_digest` makes it.
    ``copy_digest`` is that of a copy of the row which is to be verified, null
    where the copy is known to be equal.  ``folded_root`` is the root that the
    copy's digest gives with the siblings of the row, and the copy is verified
    if that is the root.  ``proof_sha256`` is the digest of all siblings.

    In a tree rows ascend by id, nulls first, then by digest, so repeated rows
    and ids have a defined place; trees ascend by the bytes of their value,
    null first.  Other columns have no say.  No rows give no rows.
    """
    # The sign keeps a null tree apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    copy = F.lit(None).cast("string") if copy_digest is None else copy_digest
    leaves = stored(
        rows.select(F.col(id_col).alias("id"), tree.alias("tree"), digest.alias("digest"), copy.alias("copy")), "merkle-leaves"
    )
    placed = with_position(leaves, [F.col("id"), F.col("digest")], within=["tree"], kind="long")
    nodes = placed.select("tree", (F.col("pos") - 1).alias("pos"), "digest", F.struct("id", "copy").alias("item"))
    found = _paths(nodes, _over_trees)

    text = F.lit("").cast("binary")
    proof = F.aggregate("steps", text, lambda seen, s: F.concat(seen, s["left"], s["right"]))
    start = F.coalesce("item.copy", "digest")
    folded = F.aggregate("steps", start, lambda h, s: F.sha2(F.concat(s["left"], h.cast("binary"), s["right"]), 256))
    return found.select(
        F.col("item.id").alias("id"), "digest", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
