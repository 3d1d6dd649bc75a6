"""Embedding vectors as whole numbers: cleaning, exact products, and how queries meet all rows.

Both vector searches compare a set of queries with every row.  Rows are dealt
to cells and queries to groups, each of bounded size, and one task compares
one group with one cell; the best of all cells are then merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a cell that are compared with queries at a time.
SLICE = 1024

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def usable(rows: DataFrame, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """(id, vector, others) of the rows that have an id and a vector of finite components."""
    vector = F.col(vector_col)
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.where(F.col(id_col).isNotNull() & vector.isNotNull() & ~odd)
    return kept.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), *others)


def matrix(column: pa.ChunkedArray | pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x); shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), max(sizes, default=0)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which inner products of the rows of ``a`` and ``b`` are exact.

    No partial sum of a product exceeds the product of both lengths.
    """
    most = np.linalg.norm(a, axis=1).max(initial=1) * np.linalg.norm(b, axis=1).max(initial=1)
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object


class Best:
    """The ``k`` best (score, id) of each of ``n`` queries so far: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int, least: np.ndarray | None = None):
        """``least``: a score that each query's k-th best is known to reach."""
        self.k = k
        self.hits: Hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        self.least = np.full(n, -np.inf) if least is None else least.astype(np.float64)
        self.last_id = np.full(n, np.iinfo(np.int64).max)

    def beaten_by(self, scores: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Which of ``scores`` (queries x ids) would enter their query's list."""
        least = self.least[queries][:, None]
        return (scores > least) | ((scores == least) & (ids < self.last_id[queries][:, None]))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        q, s, i = (np.concatenate([old, new.astype(np.int64)]) for old, new in zip(self.hits, (queries, scores, ids)))
        order = np.lexsort((i, -s, q))
        q, s, i = q[order], s[order], i[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.hits = q, s, i = tuple(x[rank < self.k] for x in (q, s, i))
        full = rank[rank < self.k] == self.k - 1
        self.least[q[full]], self.last_id[q[full]] = s[full], i[full]


def cells_for(rows: int, cell_rows: int, most_cells: int = 16_384) -> int:
    """Into how many cells rows are dealt: ``cell_rows`` each, or more once there are ``most_cells``."""
    return max(1, min(most_cells, rows // cell_rows))


def meet(
    queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
    n_queries: int, group_size: int = 32_768,
) -> DataFrame:
    """``compare`` for each group of queries and each cell it asks for.

    ``rows`` and ``queries`` have a ``cell``.  Groups are dealt by a hash of
    the query's id, so that none outgrows a task, whatever the queries share.
    """
    groups = 1 + n_queries // group_size
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)))
    offered = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    return asked.groupBy("cell", "part").cogroup(offered.groupBy("cell", "part")).applyInArrow(compare, schema)
