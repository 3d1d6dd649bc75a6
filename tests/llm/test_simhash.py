from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from fundlens.llm import simhash as module
from fundlens.llm.simhash import close_links, drop_near_duplicates, near_duplicates, simhash
from fundlens.operators.components import connected_components

WORDS = [f"w{i}" for i in range(300)]


def slow_simhash(text: str, size: int = 4) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text)) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "  \n", "One", "a b c d", "A b ÀÉ c\x1cd e f g a b c d e", " x  y\tz " * 9])
def test_fingerprint_matches_bit_by_bit_count(text):
    assert simhash(text) == slow_simhash(text)


def groups_of(pairs_within: int, values: dict) -> dict:
    """Component of every id by comparing all pairs."""
    root = {i: i for i in values}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in values:
        for j in values:
            if bin(values[i] ^ values[j]).count("1") <= pairs_within:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in values}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for i in range(0, 120, 3):
        base = [rng.choice(WORDS) for _ in range(rng.choice([3, 40, 200]))]
        texts[i] = " ".join(base)
        base[rng.randrange(len(base))] = "edited"
        texts[i + 1] = " ".join(base)
        texts[i + 2] = texts[i].upper() if i % 2 else None
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == groups_of(4, {i: simhash(t) for i, t in texts.items()})
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted(set(got.values()))


def test_crowded_buckets_link_the_same(spark):
    rng = random.Random(5)
    prints = {0}
    while len(prints) < 80:
        value = rng.choice(sorted(prints))
        for bit in rng.sample(range(63), rng.randint(1, 6)):
            value ^= 1 << bit
        prints.add(value)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = groups_of(4, {p: p for p in prints})
    for limit in (2000, 2):
        found = connected_components(close_links(table, 4, 7, bucket_rows=limit)).collect()
        got = {p: p for p in prints} | {r.node: r.component for r in found}
        assert got == want


def test_odd_rows(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (5, "other words here now"), (None, "a b c d e"), (None, "lone row"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS fingerprint")
    assert near_duplicates(docs).count() == 6
    kept = sorted(drop_near_duplicates(docs).collect(), key=str)
    assert len(kept) == 4 and {r.text for r in kept} == {"a b c d e", "other words here now", "lone row", None}
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).columns == docs.columns


def test_rows_are_not_broadcast(spark, monkeypatch, capsys):
    plans = []

    def planned(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return df

    kept, linked = module.stored, module.connected_components
    monkeypatch.setattr(module, "stored", lambda df, name: kept(planned(df), name))
    monkeypatch.setattr(module, "connected_components", lambda links: linked(planned(links)))
    docs = spark.createDataFrame([(i, f"a b c d {i % 7}") for i in range(50)], "doc_id long, text string")
    assert planned(near_duplicates(docs)).count() == 50
    assert len(plans) == 4 and "SortMergeJoin" in plans[1]
    assert not [p for p in plans if "BroadcastHashJoin" in p]


def test_kept_rows_are_not_broadcast(spark, capsys):
    docs = spark.createDataFrame([(i, f"a b c d {i % 7}") for i in range(50)], "doc_id long, text string")
    kept = drop_near_duplicates(docs)
    assert len(kept.collect()) == len({r.component_id for r in near_duplicates(docs).collect()})
    capsys.readouterr()
    kept.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
