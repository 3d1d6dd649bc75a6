from __future__ import annotations

import random

import numpy as np

from fundlens.llm.contamination import GAP, MATCH, MISS, align, drop_contaminated, find_copies


def slow_align(a, b) -> int:
    table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (MATCH if x == y else MISS), table[i - 1, j] + GAP, table[i, j - 1] + GAP)
    return int(table.max())


def test_alignment_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(150):
        a, b = ([rng.randint(1, 4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert align(np.array(a), np.array(b)) == slow_align(a, b)


def prose(rng, words, n):
    return [rng.choice(words) for _ in range(n)]


def test_finds_edited_copies_only(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]  # few words, so that chance matches are common
    items = {i: prose(rng, words, rng.choice([12, 30, 60])) for i in range(8)}
    docs, planted = [], set()
    for doc in range(90):
        text = prose(rng, words, rng.choice([5, 200, 900]))
        if doc % 3 == 0:
            item = rng.randrange(8)
            copy = list(items[item])
            for at in range(3, len(copy), 7):
                copy[at] = rng.choice(["new", "", "two more"])
            at = rng.randrange(len(text))
            text[at:at] = copy
            planted.add((doc, item))
        docs.append((doc, " ".join(text).upper(), 1))
    table = spark.createDataFrame(docs, "doc_id long, text string, id int")
    wanted = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(98, None), (99, " . ")], "item_id long, text string")
    for block in (8 << 20, 300):
        found = find_copies(table, wanted, block_bytes=block).collect()
        assert {(r.id, r.item_id) for r in found} == planted
    kept = drop_contaminated(table, wanted)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _, _ in docs} - {d for d, _ in planted}


def test_odd_rows(spark):
    item = "one two three four five six seven"
    rows = [(1, None), (1, ""), (1, item), (1, item), (None, f"a {item} b"), (None, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (5, item), (None, item)], "item_id long, text string")
    assert find_copies(docs, items).count() == 9
    assert sorted(str(r.text) for r in drop_contaminated(docs, items).collect()) == ["", "None", "clean"]
    assert find_copies(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 6


def test_every_item_is_sought(spark):
    """Items of one or two words, texts without spaces, and long passages of long items."""
    rng = random.Random(5)
    long_item = [f"x{i}" for i in range(400)]
    chinese = "".join(rng.sample([chr(c) for c in range(0x4E00, 0x4F00)], 30))
    items = [(1, "Zanzibar"), (2, "blue whale"), (3, chinese), (4, " ".join(long_item))]
    docs = [(1, "from zanzibar, with love"), (2, "the Blue Whale sings"), (3, f"甲乙{chinese[:25]}丙"), (4, "so " + " ".join(long_item[200:270]))]
    docs += [(5, "blue is the whale"), (6, " ".join(long_item[10:50])), (7, chinese[:12])]
    found = find_copies(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_search_equals_aligning_all_pairs(spark):
    """Every document against every item, without seeds or windows."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    items = [prose(rng, words, rng.choice([8, 20, 45])) for _ in range(12)]
    docs = []
    for _ in range(150):
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(len(copy))):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        docs.append(prose(rng, words, 30) + copy + prose(rng, words, 30))
    number = {w: i for i, w in enumerate(words)}
    coded = lambda text: np.array([number[w] for w in text])
    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if align(coded(item), coded(text)) >= 0.6 * MATCH * len(item)}
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string")
    got = {(r.id, r.item_id) for r in find_copies(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got <= want and len(got) >= 0.9 * len(want) and len(want) > 20
