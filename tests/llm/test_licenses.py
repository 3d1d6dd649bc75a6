from __future__ import annotations

import random
import re
from pathlib import Path

import pytest

from fundlens.llm.licenses import NOTICES, common_notices, common_texts, scan_licenses


def slow_scan(text: str | None) -> set[str]:
    """Licences whose notice has four fifths of its shingles in one stretch of the text."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    found = set()
    for name, notice in NOTICES:
        own = re.findall(r"[^\W_]+", notice.lower())
        size = min(5, len(own))
        sought = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        length = len(own) - size + 1
        if any(len(sought & set(runs[i : i + length])) >= 0.8 * len(sought) for i in range(len(runs))):
            found.add(name)
    return found


def test_scan_matches_slow_scan(spark, data_dir):
    rng = random.Random(1)
    rows = [(0, None), (1, ""), (2, "All rights"), (3, "ALL\nrights -- reserved")]
    for i in range(4, 150):
        parts = ["word " * rng.randint(0, 40) for _ in range(3)]
        notice = rng.choice(NOTICES)[1].split()
        if rng.random() < 0.4:
            notice[rng.randrange(len(notice))] = "changed"
        rows.append((i, parts[0] + " ".join(notice) + " " + parts[1] + rng.choice(NOTICES)[1] * (i % 2) + parts[2]))
    docs = spark.createDataFrame(rows, "id long, text string")
    odd = spark.read.parquet(f"{data_dir}/odd/documents.parquet").selectExpr("doc_id + 1000 AS id", "text")
    docs = docs.union(odd)
    want = {(r.id, name) for r in docs.collect() for name in slow_scan(r.text)}
    for block in (500, 5):
        got = scan_licenses(docs, common_notices(spark), id_col="id", block_notices=block).collect()
        assert {(r.id, r.license) for r in got} == want and len(got) == len(want)


GNU = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" """
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def test_licences_that_share_sentences(spark):
    rows = [
        ("GPL-2.0", GNU.format("General", 2)),
        ("GPL-3.0", GNU.format("General", 3)),
        ("LGPL-2.1", GNU.format("Lesser General", 2.1)),
        ("LGPL-3.0", GNU.format("Lesser General", 3)),
        ("AGPL-3.0", GNU.format("Affero General", 3)),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("AGPL-3.0", "Released under the GNU Affero General Public License v3.0"),
        ("BSD BSD-2-Clause", BSD.format("")),
        ("BSD BSD-3-Clause", BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse products.\n")),
        ("ISC", f"{ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
        ("0BSD", f'{ISC}.\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'),
        ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0 which is available at"),
        ("EPL-1.0", "are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = scan_licenses(docs, common_notices(spark)).collect()
    assert [" ".join(sorted(r.license for r in found if r.id == i)) for i in range(len(rows))] == [names for names, _ in rows]


def test_no_rows_and_no_python(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.", "x")], "doc_id long, text string, license string")
    notices = common_notices(spark)
    found = scan_licenses(docs, notices)
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and found.count() == 1
    assert scan_licenses(docs.limit(0), notices).count() == scan_licenses(docs, notices.limit(0)).count() == 0


SYSTEM_TEXTS = Path("/usr/share/common-licenses")  # whole licences, as Debian installs them
NAMES = {"Artistic": "Artistic-1.0", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-3": "LGPL-3.0"}


@pytest.mark.skipif(not SYSTEM_TEXTS.exists(), reason="needs the system's licence texts")
def test_whole_licences(spark):
    files = sorted(f for f in SYSTEM_TEXTS.iterdir() if not f.is_symlink() and f.name != "BSD")
    rows = [(i, f.read_text(errors="replace")) for i, f in enumerate(files)]
    mozilla = next(text for (_, text), f in zip(rows, files) if f.name == "MPL-2.0")
    rows += [(100, f"Released under the MIT License. {mozilla} Licensed under the ISC License."), (100, "Licensed under CC0 1.0."), (None, mozilla)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_licenses(docs, common_notices(spark), common_texts(spark)).collect()
    names = lambda i: sorted(r.license for r in found if r.id == i)
    assert {f.name: names(i) for i, f in enumerate(files)} == {f.name: [NAMES.get(f.name, f.name)] for f in files}
    assert names(100) == ["CC0-1.0", "ISC", "MIT", "MPL-2.0"] and names(None) == ["MPL-2.0"]
