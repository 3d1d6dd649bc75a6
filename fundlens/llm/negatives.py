"""Hard negatives for contrastive training, mined from lists that clusters of anchors share.

Anchors of one direction form a cluster.  No candidate can come closer to a
member than its angle to the cluster's centre less the widest member's, which
bounds its score.  A cell's candidates are sorted by that bound once for each
cluster; all members walk the same list, and one leaves it when no later
candidate can change its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.rows import stored
from fundlens.llm.vectors import SLICE, Best, alike, cells_for, exact_type, matrix, meet, usable

#: What a member looks for: positives of its own label, or negatives of others with scores from low to high.
WINDOWS = "array<struct<positive_id: bigint, positive_score: bigint>>"


def anchor_centres(sample: np.ndarray, count: int, turns: int = 5) -> np.ndarray:
    """Unit vectors around which the sample's directions gather."""
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-9)
    centres = unit[:count]
    for _ in range(turns if len(sample) else 0):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.stack([unit[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _angles(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    lengths = np.maximum(np.linalg.norm(rows, axis=1), 1e-9)
    return np.arccos(np.clip(rows @ centre / lengths, -1, 1))


def walk_lists(
    anchors: pa.Table, candidates: pa.Table, centres: np.ndarray, scale: float, k: int, share: tuple[int, int] | None
) -> pa.Table:
    """The ``k`` best candidates of one cell for every anchor, or for each of its positives.

    Without ``share`` candidates have the anchor's label.  With it they have
    another one, and score between these percentages of the positive's score.
    """
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    if not anchors.num_rows or not candidates.num_rows:
        return pa.table([pa.array([], pa.int64())] * 5, names)
    members, rows = alike(matrix(anchors["vector"], scale), matrix(candidates["vector"], scale))
    members_of, centres = alike(members, centres)
    member_ids, ids = anchors["id"].to_numpy(), candidates["id"].to_numpy()
    member_labels, labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    kind = exact_type(members, rows)

    windows = anchors["windows"].combine_chunks()
    sizes = np.diff(windows.offsets.to_numpy())
    owner = np.repeat(np.arange(len(members)), sizes)
    positive_id, positive = (windows.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
    if share:
        low, high = -(-share[0] * positive // 100), share[1] * positive // 100
    else:
        low, high = np.full(len(owner), -np.inf), np.full(len(owner), np.inf)
    # A list that is not full yet still asks for no less than its lower end.
    best = Best(len(owner), k, low)

    lengths, longest = np.linalg.norm(rows, axis=1), np.linalg.norm(members, axis=1)
    cluster = (members_of @ centres.T).argmax(1)
    for c in np.unique(cluster[owner]):
        centre = centres[c, : members.shape[1]]
        widest = _angles(members[cluster == c], centre).max()
        bound = lengths * np.cos(np.maximum(_angles(rows, centre) - widest, 0))
        order = np.argsort(-bound)
        walking = np.flatnonzero((cluster[owner] == c) & (low <= high))
        for start in range(0, len(order), SLICE):
            at_most = longest[owner[walking]] * bound[order[start]]
            at_most += 1e-6 * (1 + np.abs(at_most))  # more than rounding can hide
            walking = walking[np.minimum(at_most, high[walking]) >= best.least[walking]]
            if not len(walking):
                break
            some = order[start : start + SLICE]
            block = rows[some].astype(kind).T
            for part in range(0, len(walking), SLICE):
                lists = walking[part : part + SLICE]
                who, back = np.unique(owner[lists], return_inverse=True)
                scores = (members[who].astype(kind) @ block)[back]
                same = member_labels[owner[lists]][:, None] == labels[some]
                fits = (scores <= high[lists][:, None]) & (~same if share else same & (member_ids[owner[lists]][:, None] != ids[some]))
                q, r = np.nonzero(fits & best.beaten_by(scores, ids[some], lists))
                best.add(lists[q], scores[q, r], ids[some][r])
    q, score, found = best.hits
    return pa.table([member_ids[owner[q]], positive_id[q], positive[q], found, score], names)


def hard_negatives(
    rows: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column, n_positives: int = 5,
    n_negatives: int = 10, share: tuple[int, int] = (30, 90), scale: float = 256, clusters: int = 16, sample_rows: int = 2048,
    cell_rows: int = 2048,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of vectors whose components count as
    floor(scale * x); higher ones come first, ties by smaller id.  An anchor's
    positives are its ``n_positives`` best other rows of the same label.  The
    negatives of each are the best rows of other labels that score from
    ``share[0]`` to ``share[1]`` percent of what the positive scores, so
    positives of negative score have none.

    Rows without an id or a label, or whose vector is null or holds null or
    non-finite components, take no part.  A shorter vector counts as one that
    ends in zeros.  Rows of equal id are never each other's positive, and are
    one anchor, that of the greatest vector.  The anchors' directions are
    learned from ``sample_rows`` of them; every row is a candidate.
    """
    label = F.col(label_col).cast("string")
    keyed = usable(rows.where(label.isNotNull()), id_col, vector_col, F.xxhash64(label).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    n, n_anchors = keyed.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    cells = cells_for(n, cell_rows)
    candidates = keyed.select("id", "vector", "label", F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell"))
    anchors = keyed.where("asks").groupBy("id").agg(F.max(F.struct("vector", "label")).alias("a"))
    anchors = stored(anchors.select("id", "a.*"), "anchors")
    sample = anchors.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
    centres = anchor_centres(matrix(sample["vector"], scale), clusters)

    def mine(anchors: DataFrame, k: int, share: tuple[int, int] | None) -> DataFrame:
        compare = lambda a, c: walk_lists(a, c, centres, scale, k, share)
        asked = anchors.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)).cast("array<long>")))
        hits = meet(asked, candidates, compare, "anchor_id long, positive_id long, positive_score long, id long, score long", n_anchors)
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    nothing = F.array(F.struct(F.lit(-1).alias("positive_id"), F.lit(0).alias("positive_score"))).cast(WINDOWS)
    positives = mine(anchors.withColumn("windows", nothing), n_positives, None)
    windows = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).cast(WINDOWS).alias("windows"))
    seeking = stored(anchors.join(windows, anchors.id == windows.anchor_id).drop("anchor_id"), "anchor-windows")
    return mine(seeking, n_negatives, share).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
