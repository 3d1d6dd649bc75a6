from __future__ import annotations

import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from fundlens.llm.jobs import nearest_vectors
from fundlens.llm.nearest import NEAREST_VECTORS_SQL, top_k
from fundlens.llm.negatives import hard_negatives

SCHEMA = "id long, vector array<float>, label int, cell int, part string, score double"


def made_up_rows(n: int, spread: float, seed: int, step: float = 1 / 8):
    """Vectors around a few centres on a coarse grid, so that scores tie; a third are one vector, and some are odd."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(n):
        centre = centres[0 if i % 3 == 0 else rng.randrange(5)]
        noise = 0 if i % 3 == 0 else spread
        rows.append((i, [round((x + rng.gauss(0, noise)) / step) * step for x in centre], rng.randrange(3), 1, "x", 2.0))
    odd = [None, [], [1.0], [None, 1.0], [math.nan] * 6, [math.inf] * 6, [0.0] * 6, [3000.0] * 6, [-1.0] * 9]
    rows += [(n + i, v, 1, 1, "x", 2.0) for i, v in enumerate(odd)] + [(None, [1.0] * 6, 1, 1, "x", 2.0), (n, [1.0] * 6, None, 1, "x", 2.0)]
    rng.shuffle(rows)
    return rows


def whole(rows, scale: int):
    fine = [(r[0], r[1], r[2]) for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label in fine]


def ranked(query, rows):
    """(score, id, label) of all other rows, best first."""
    scored = [(sum(a * b for a, b in zip(query[1], v)), i, label) for i, v, label in rows if i != query[0]]
    return sorted(scored, key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_search_equals_comparing_all(spark, spread):
    data = made_up_rows(400, spread, 1)
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    found = top_k(df, "id", "vector", F.col("id") % 7 == 0, k=9, n_pivots=8, sample_rows=60, cell_rows=50)
    rows = whole(data, 64)
    expected = [(q[0], n, i, s) for q in rows if q[0] % 7 == 0 for n, (s, i, _) in enumerate(ranked(q, rows)[:9], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_of_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, None)], "id long, vector array<double>")
    found = top_k(df, "id", "vector", F.lit(True))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 64 * 128), (2, 1, 1, 64 * 128)]
    for none in (df.limit(0), df.where("id = 3")):
        assert top_k(none, "id", "vector", F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_negatives_equal_comparing_all(spark, spread):
    data = made_up_rows(300, spread, 2)
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    found = hard_negatives(df, "id", "vector", "label", F.col("id") % 5 == 0, n_positives=3, n_negatives=4, clusters=4, cell_rows=40)
    rows, expected = [r for r in whole(data, 256) if r[2] is not None], []
    for a in (r for r in rows if r[0] % 5 == 0):
        others = ranked(a, rows)
        for p, positive, _ in [x for x in others if x[2] == a[2]][:3]:
            fit = [(s, i) for s, i, label in others if label != a[2] and 30 * p <= 100 * s <= 90 * p]
            expected += [(a[0], positive, n, i, p, s) for n, (s, i) in enumerate(fit[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_no_anchors(spark):
    df = spark.createDataFrame(made_up_rows(20, 1, 3), SCHEMA)
    assert hard_negatives(df, "id", "vector", "label", F.lit(False)).count() == 0
    assert hard_negatives(df.limit(0), "id", "vector", "label", F.lit(True)).count() == 0


def test_nearest_embeddings_equal_sql(spark, data_dir):
    source = f"{data_dir}/odd"
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{source}/embeddings.parquet'")
    assert sorted(map(tuple, nearest_vectors(spark, source).collect())) == sorted(duck.execute(NEAREST_VECTORS_SQL).fetchall())
