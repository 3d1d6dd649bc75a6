from __future__ import annotations

import random
import re
from collections import Counter

from fundlens.llm.line_rules import clean_lines


def counts(text: str | None) -> tuple:
    """The counts over a whole text, in plain Python."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_plain_python(spark, data_dir):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "a b c d e", "a a a a a a", "a\x1cb \xa0 c\x0bd 𝒳 e.\n" * 3, "x y z v w " * 2]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "# ", "\t"]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text"))
    for r in clean_lines(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text), r.text
        assert not (r.kept and r.base_failed)


def test_lines_are_judged_one_by_one(spark):
    prose = "A first sentence of plain words that nobody would mistake for a menu."
    rows = [
        (1, f"Home | News | Sport | Contact\n{prose}\nAll rights reserved.\nThe end (really).\n\nshort bit", 0),
        (2, "Home\nLogin\nAbout the site\nNews of today\nMore of that\nImprint", 0),
        (2, "it*** has### signs$$$ all&&& over%%% the*** place### and$$$ more&&& of%%% them***.", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = clean_lines(docs).collect()
    assert [r.kept for r in got] == [True, False, False]
    assert got[0].clean_text == f"{prose}\nThe end (really)."
    assert clean_lines(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "'a b' AS text")
    plan = clean_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
