"""Exact top-k search by inner product with a pivot-distance index.

A vector of length r gets one more component, sqrt(m^2 - r^2) with m the
greatest length, and a query a zero.  Their distance then falls as their
inner product rises, so the search for the highest products may use the
triangle inequality.  Every row is keyed by its nearest pivot and its distance
to it.  A query expands from the annuli of its own distance outward and stops
where no row can reach its k-th best score any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.rows import stored
from fundlens.llm.vectors import SLICE, Best, alike, cells_for, exact_type, matrix, meet, usable

#: The result of the search with the default options, for tables of moderate size.
NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_sum(list_transform(list_zip(q.v, r.v), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM whole q JOIN whole r ON q.vec_id % 20 = 0 AND q.vec_id != r.vec_id
)
SELECT query_id, CAST(row_number() OVER w AS INTEGER) AS rank, vec_id, score
FROM scored
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER w <= 20
"""


class Pivots:
    """Reference vectors and the distances of others to them."""

    def __init__(self, sample: np.ndarray, length: float, count: int):
        """Picks each pivot as far as possible from those before it."""
        self.length = length
        chosen, far = [], np.full(len(sample), np.inf)
        extra = self._extra(sample)
        for _ in range(min(count, len(sample))):
            chosen.append(int(far.argmax()))
            far = np.minimum(far, self._distance(sample, extra, sample[chosen[-1:]], extra[chosen[-1:]])[:, 0])
        self.vectors, self.extra = sample[chosen], extra[chosen]

    def _extra(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.length**2 - (rows**2).sum(1), 0))

    @staticmethod
    def _distance(a, extra_a, b, extra_b) -> np.ndarray:
        squares = ((a**2).sum(1) + extra_a**2)[:, None] + (b**2).sum(1) + extra_b**2
        return np.sqrt(np.maximum(squares - 2 * (a @ b.T + np.outer(extra_a, extra_b)), 0))

    def to_rows(self, rows: np.ndarray) -> np.ndarray:
        rows, pivots = alike(rows, self.vectors)
        return self._distance(rows, self._extra(rows), pivots, self.extra)

    def to_queries(self, queries: np.ndarray) -> np.ndarray:
        queries, pivots = alike(queries, self.vectors)
        return self._distance(queries, np.zeros(len(queries)), pivots, self.extra)

    def highest_score(self, queries: np.ndarray, near: np.ndarray, far: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """What rows at ``near`` to ``far`` from a pivot can score at most with queries at ``distance`` from it."""
        gap = np.maximum(np.maximum(near - distance, distance - far), 0)
        squares = (queries**2).sum(1).reshape(-1, *[1] * (gap.ndim - 1)) + self.length**2
        return (squares - gap**2) / 2 + 1e-6 * (1 + squares)  # more than rounding can hide


def _keyed(rows: DataFrame, pivots: Pivots, scale: float, width: float) -> DataFrame:
    """Rows with their nearest pivot, the distance to it, and the number of that distance's ring."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = pivots.to_rows(matrix(batch["vector"], scale))
            nearest = apart.argmin(1)
            distance = apart[np.arange(len(apart)), nearest]
            columns = [pa.array(nearest.astype(np.int32)), pa.array(distance), pa.array((distance / width).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "pivot", "distance", "ring"])

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(key, f"id long, vector {kind}, asks boolean, pivot int, distance double, ring int")


def top_k(
    rows: DataFrame, id_col: str, vector_col: str, asks: Column, k: int = 20, scale: float = 64,
    n_pivots: int = 32, rings: int = 32, sample_rows: int = 2048, cell_rows: int = 2048,
) -> DataFrame:
    """(query_id, rank, id, score): for rows where ``asks`` holds, the ``k`` others of highest inner product.

    Components count as floor(scale * x), so scores are whole numbers and
    exact; ties go to the smaller id.  Rows without an id, or whose vector is
    null or holds null or non-finite components, take no part.  A shorter
    vector counts as one that ends in zeros.  Rows of equal id are never each
    other's result, and ask once, with the greatest of their vectors.  With
    fewer than ``k`` others all are returned.

    Pivots, and the score that a query's k-th best is sure to reach, come from
    ``sample_rows`` rows; the index holds every row.
    """
    spark = rows.sparkSession
    clean = usable(rows, id_col, vector_col, F.coalesce(asks, F.lit(False)).alias("asks"))
    whole = lambda x: F.floor(x.cast("double") * scale).cast("double")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + whole(x) * whole(x))
    longest, n, n_queries = clean.agg(F.max(square), F.count(F.lit(1)), F.count_if("asks")).first()
    sample = clean.orderBy(F.xxhash64("id"), "vector").limit(sample_rows).toArrow()
    sampled, sample_ids = matrix(sample["vector"], scale), sample["id"].to_numpy()
    length = float(np.sqrt(longest or 0)) or 1.0
    pivots = Pivots(sampled, length, n_pivots)

    # No distance exceeds 2 * length.
    index = stored(_keyed(clean, pivots, scale, width=2.001 * length / rings), "pivot-index")
    annuli = index.groupBy("pivot", "ring").agg(
        F.count(F.lit(1)).alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far")
    ).toPandas().sort_values(["pivot", "ring"], ignore_index=True)  # at most n_pivots * rings rows
    # Neighbouring annuli share a cell, and one that would overfill it is spread over several.
    size = max(1, n // cells_for(n, cell_rows))
    annuli["first"] = (annuli.n.cumsum() - annuli.n) // size
    annuli["spread"] = np.maximum(1, annuli.n // size)
    table = spark.createDataFrame(annuli[["pivot", "ring", "first", "spread"]], "pivot int, ring int, first long, spread long")
    cell = F.col("first") + F.pmod(F.xxhash64("id"), F.col("spread"))
    offered = index.join(F.broadcast(table), ["pivot", "ring"]).select(cell.alias("cell"), "id", "vector", "pivot", "distance")

    queries = index.where("asks").groupBy("id").agg(F.max("vector").alias("vector"))
    asked = _ask_cells(queries, annuli, pivots, scale, k, sampled, sample_ids)
    compare = lambda asked, offered: _expand(asked, offered, pivots, scale, k)
    hits = meet(asked, offered, compare, "query_id long, id long, score long", n_queries)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _ask_cells(
    queries: DataFrame, annuli: pd.DataFrame, pivots: Pivots, scale: float, k: int, sampled: np.ndarray, sample_ids: np.ndarray
) -> DataFrame:
    """Each query once for every cell that can hold one of its ``k`` best, with a score these are sure to reach."""
    near, far, pivot = (annuli[c].to_numpy() for c in ("near", "far", "pivot"))
    first, spread = (annuli[c].to_numpy() for c in ("first", "spread"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                vectors = matrix(part["vector"], scale)
                a, b = alike(vectors, sampled)
                scores = a @ b.T
                scores[part["id"].to_numpy()[:, None] == sample_ids] = -np.inf
                enough = scores.shape[1] >= k
                least = np.partition(scores, -k, axis=1)[:, -k] if enough else np.full(len(a), -np.inf)
                reach = pivots.highest_score(vectors, near, far, pivots.to_queries(vectors)[:, pivot])
                query, annulus = np.nonzero(reach >= least[:, None])
                again = spread[annulus]
                query, cells = np.repeat(query, again), np.repeat(first[annulus] - np.cumsum(again) + again, again)
                pairs = np.unique(np.stack([query, cells + np.arange(len(cells))]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[1]), *[c.take(pa.array(pairs[0])) for c in part.columns], pa.array(least[pairs[0]])],
                    ["cell", "id", "vector", "least"],
                )

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.mapInArrow(ask, f"cell long, id long, vector {kind}, least double")


def _expand(asked: pa.Table, offered: pa.Table, pivots: Pivots, scale: float, k: int) -> pa.Table:
    """The ``k`` best rows of one cell for each query, found from the nearest annulus outward."""
    names = ["query_id", "id", "score"]
    if not asked.num_rows or not offered.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names)
    offered = offered.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    queries, rows = alike(matrix(asked["vector"], scale), matrix(offered["vector"], scale))
    query_ids, ids = asked["id"].to_numpy(), offered["id"].to_numpy()
    distance, pivot = offered["distance"].to_numpy(), offered["pivot"].to_numpy()
    kind = exact_type(queries, rows)
    typed = queries.astype(kind)

    starts = np.flatnonzero(np.diff(pivot, prepend=-1))
    annuli = [(a, min(a + SLICE, end)) for start, end in zip(starts, [*starts[1:], len(rows)]) for a in range(start, end, SLICE)]
    at, to = np.array(annuli).T
    reach = pivots.highest_score(queries, distance[at], distance[to - 1], pivots.to_queries(queries)[:, pivot[at]])
    best = Best(len(queries), k, asked["least"].to_numpy())
    outward = np.argsort(-reach.mean(0))
    still = np.maximum.accumulate(reach[:, outward[::-1]], axis=1)[:, ::-1]  # what this annulus and those after it can reach
    for step, annulus in enumerate(outward):
        if (still[:, step] < best.least).all():
            break
        a, b = annuli[annulus]
        block = rows[a:b].astype(kind).T
        for part in range(0, len(queries), SLICE):
            open_ = part + np.flatnonzero(reach[part : part + SLICE, annulus] >= best.least[part : part + SLICE])
            scores = typed[open_] @ block
            wanted = best.beaten_by(scores, ids[a:b], open_) & (query_ids[open_][:, None] != ids[a:b])
            q, r = np.nonzero(wanted)
            best.add(open_[q], scores[q, r], ids[a:b][r])
    q, score, found = best.hits
    return pa.table([query_ids[q], found, score], names)
