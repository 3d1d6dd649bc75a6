from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fundlens.llm.merkle import manifest, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and each leaf's siblings level by level, by plain loops."""
    steps, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for leaf, at in enumerate(places):
            run = runs[at // 8]
            steps[leaf].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
            places[leaf] = at // 8
        level = [digest(*run) for run in runs]
    return level[0], steps


def expected(rows):
    """Rows (id, tree, text, copy) -> sorted results."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, t, x: digest(field(i), field(t), field(x))
    order = lambda v: (v is not None, v or 0)
    trees = {}
    for i, t, x, copy in rows:
        trees.setdefault(t, []).append((order(i), leaf(i, t, x), i, leaf(i, t, copy)))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops = {t: climb([r[1] for r in sorted(trees[t])]) for t in names}
    root, upper = climb([tops[t][0] for t in names])
    out = []
    for t, above in zip(names, upper):
        for (_, own, i, copy), steps in zip(sorted(trees[t]), tops[t][1]):
            steps, folded = steps + above, copy
            for left, right in steps:
                folded = digest(left, folded, right)
            out.append((i, own, tops[t][0], root, digest(*[a + b for a, b in steps]), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5, None: 1, "": 9}, {"a": 513, "b": 512, "é": 65, None: 64, "z": 8}, {"a": 4700, **{f"t{i}": 1 for i in range(9)}}])
def test_manifest_equals_plain_trees(spark, sizes):
    rng = random.Random(3)
    rows = [(n, tree, rng.choice(["Some text", "", None, "é"]), None) for tree, size in sizes.items() for n in range(size)]
    rows = [(i, t, x, x.lower() if x and i % 3 == 0 else x) for i, t, x, _ in rows]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, tree string, text string, digest string").repartition(5)
    found = manifest(df, "id", "tree", row_digest("id", "tree", "text"), row_digest("id", "tree", "digest"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a", "x", "x"), (None, "a", "x", "x"), (7, "a", "y", "y"), (7, "a", "x", "x")] + [(None, None, None, None)] * 9
    df = spark.createDataFrame(rows, "id long, tree string, text string, pos string")
    found = manifest(df, "id", "tree", row_digest("id", "tree", "text"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert manifest(df.where(F.lit(False)), "id", "tree", row_digest("id")).count() == 0
