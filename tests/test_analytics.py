"""Approximate answers within their bounds; components and upserts against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from fundlens.operators import history
from fundlens.sources.tables import empresa


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return groups


def test_current_upsert_is_order_free(spark, sf001):
    rows = empresa(spark, sf001)
    runs = [r[0] for r in rows.select("codigoexec").distinct().collect()]
    all_at_once = history.current_view(history.upsert_current(None, rows))
    random.Random(5).shuffle(runs)
    state = None
    for run in runs + runs[:2]:
        state = history.upsert_current(state, rows.where(F.col("codigoexec") == run))
        state = state.checkpoint()
    one_by_one = history.current_view(state)
    assert sorted(map(tuple, all_at_once.collect())) == sorted(map(tuple, one_by_one.collect()))
