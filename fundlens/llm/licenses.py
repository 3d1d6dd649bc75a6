"""Licence notices inside texts, found with column functions only.

Overlapping windows of a text are compared with licence templates by MinHash:
every band is a single minimum, and there are enough of them that a window
that holds a template agrees with it in one band almost surely.  What the
bands retrieve is then verified by counting the template's word shingles in
the window.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.rows import once, stored

GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices in common use, with SPDX names where the licence has one.  Licences
#: that share sentences are told apart by a word that over a fifth of a
#: notice's shingles hold; "BSD" is the sentence that all BSD licences begin with.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "materials provided with the distribution. 3. Neither the name of"),
    ("BSD-3-Clause", "materials provided with the distribution. Neither the name of"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    *[(f"EPL-{v}.0", f"terms of the Eclipse Public License {mark}{v}.0") for v in (1, 2) for mark in ("", "v", "v. ")],
    *[(name, f"{start} GNU {kind} Public License, version {v}") for name, kind, v in GNU for start in (("under the", "of the") if kind == "General" else ("the",))],
    *[(name, f"the GNU {kind} Public License v{v}") for name, kind, v in GNU],
    *[
        (name, f"terms of the GNU {kind} Public License as published by the Free Software Foundation, {version.format(v)}")
        for name, kind, v in GNU
        for version in ("either version {} of the License", "version {} of the License", "version {}. This program is distributed")
    ],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in CREATIVE_COMMONS],
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in CREATIVE_COMMONS.items()],
    ("all-rights-reserved", "All rights reserved."),
]

#: Whole licence texts, known by their first and last words.
TEXTS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "See the License for the specific language governing permissions and limitations under the License."),
    ("Artistic-1.0", 'The "Artistic License" Preamble The intent of this document', "AND FITNESS FOR A PARTICULAR PURPOSE. The End"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", "no duty or obligation with respect to this CC0 or use of the Work."),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002", "such as the GNU General Public License, to permit their use in free software."),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008", "such as the GNU General Public License, to permit their use in free software."),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989", "END OF TERMS AND CONDITIONS"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991", "END OF TERMS AND CONDITIONS"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June", "END OF TERMS AND CONDITIONS"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999", "END OF TERMS AND CONDITIONS"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007", "permanent authorization for you to choose that version for the Library."),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions.", "rather than the text found in the Original Code Source Code for Your Modifications."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions", '"Incompatible With Secondary Licenses", as defined by the Mozilla Public License, v. 2.0.'),
]

SHINGLE = 5


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, case ignored."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) >= size, hashes).otherwise(F.array().cast("array<bigint>"))

    return once(words, runs)


def minima(hashes: Column, bands: int) -> Column:
    """One row per band: the band's number and the least of the rehashed shingles."""
    least = lambda own, band: F.array_min(F.transform(own, lambda h: F.xxhash64(h, band)))
    numbers = F.sequence(F.lit(0), F.lit(bands - 1))
    return F.inline(once(hashes, lambda own: F.transform(numbers, lambda b: F.struct(b.alias("band"), least(own, b).alias("least")))))


def templates_of(notices: DataFrame, shingle: int) -> DataFrame:
    """(license, part, size, span, grams): every notice's shingles, their size, and the power of two that covers them.

    A notice of fewer words than a shingle is one shingle of its own length.
    """
    words = notices.where("text IS NOT NULL").select("license", "part", word_hashes(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    sized = words.withColumn("size", F.least(F.lit(shingle), F.size("_words")))
    cases = [F.when(F.col("size") == n, shingles(F.col("_words"), n)) for n in range(1, shingle + 1)]
    return sized.select("license", "part", "size", F.array_distinct(F.coalesce(*cases)).alias("grams")).withColumn(
        "span", F.pow(2, F.ceil(F.log2(F.size("grams")))).cast("int")
    )


def _matches(words: DataFrame, templates: DataFrame, size: int, least: float, bands: int) -> DataFrame:
    """Matches of the templates whose shingles have ``size`` words."""
    rows = templates.select("span", "grams").collect()
    known = F.lit(sorted({g for r in rows for g in r.grams})).cast("array<bigint>")
    spans = F.array(*[F.lit(s) for s in sorted({r.span for r in rows})])
    # A text without a single template shingle cannot hold most of a template.
    texts = words.withColumn("_grams", shingles(F.col("_words"), size)).where(F.size(F.array_intersect("_grams", known)) > 0)
    windows = texts.select("id", "_grams", F.explode(spans).alias("span"))
    # Windows are twice as long as the templates and start every half of that, so one holds each occurrence whole.
    starts = lambda grams: F.sequence(F.lit(0), F.size(grams) - 1, F.col("span"))
    cut = lambda grams: F.transform(
        starts(grams), lambda at: F.struct(at.alias("from_word"), F.slice(grams, at + 1, 2 * F.col("span")).alias("window"))
    )
    some = F.filter(once(F.col("_grams"), cut), lambda w: F.size(F.array_intersect(w["window"], known)) > 0)
    windows = windows.select("id", "span", F.inline(some))
    sought = templates.select("license", "part", "span", "grams", minima(F.col("grams"), bands))
    found = windows.select("id", "span", "from_word", "window", minima(F.col("window"), bands))
    share = F.size(F.array_intersect("grams", "window")) / F.size("grams")
    # Two notices in one window may have a third one's shingles between them, so a stretch of the notice's length has to hold them.
    held = lambda at: F.size(F.array_intersect(F.slice("window", at, F.size("grams")), F.col("grams")))
    stretch = lambda at: F.struct(held(at).alias("held"), (-at).alias("before"))
    closest = F.array_max(F.transform(F.sequence(F.lit(1), F.size("window")), stretch))
    return (
        found.join(F.broadcast(sought), ["span", "band", "least"])
        .where(share >= least)
        .withColumn("closest", closest)
        .withColumn("contained", F.col("closest.held") / F.size("grams"))
        .where(F.col("contained") >= least)
        .select("id", "license", "part", "contained", (F.col("from_word") - F.col("closest.before") - 1).alias("from_word"))
    )


def _without_mentions(matches: DataFrame) -> DataFrame:
    """Matches less those that lie inside the whole text of another licence, which only mentions them.

    A text reaches from its last words back to the nearest first words.
    """
    ends = matches.where("part = 'last'").select("id", "license", F.col("from_word").alias("to_word"))
    starts = matches.where("part = 'first'").select("id", "license", "from_word")
    texts = starts.join(ends, ["id", "license"]).where("from_word < to_word").groupBy("id", "license", "to_word").agg(F.max("from_word").alias("start"))
    texts = texts.select("id", F.col("license").alias("whole"), "start", "to_word")
    inside = (F.col("whole") != F.col("license")) & F.col("from_word").between(F.col("start"), F.col("to_word"))
    found = matches.where("part != 'last'").alias("found")
    return found.join(texts.alias("texts"), (F.col("found.id") == F.col("texts.id")) & inside, "left_anti")


def scan_licenses(
    docs: DataFrame,
    notices: DataFrame,
    texts: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    least: float = 0.8,
    bands: int = 64,
    block_notices: int = 500,
) -> DataFrame:
    """(id, license, contained, from_word) of every document and licence whose notice or whole text it holds.

    ``contained`` is the share of the notice's shingles in one stretch of the
    document as long as the notice, ``least`` at least, and ``from_word`` where
    that stretch begins.  Whole licences are known by the first words of
    ``texts`` (license, opening, closing); what lies between those and the last
    words is the licence itself, so other licences that it mentions there are
    not reported.  A window shares a fifth of its shingles with a template
    that it holds, or more, so ``bands`` single-minimum bands miss it with a
    probability of at most 0.8 to that power.  ``notices`` (license, text) are
    sought in blocks of ``block_notices``, which bounds what is sent to every
    task.  Null and empty texts or notices match nothing; rows that repeat an
    id are reported as one.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))  # ids may repeat
    words = docs.select(row.alias("id"), word_hashes(F.col(text_col)).alias("_words"))
    sought = notices.select("license", F.lit("notice").alias("part"), "text")
    if texts is not None:
        for part, column in (("first", "opening"), ("last", "closing")):
            sought = sought.union(texts.select("license", F.lit(part), column))
    templates = templates_of(sought, shingle)
    blocks = ceil(sought.count() / block_notices) or 1
    found = []
    for block in range(blocks):
        part = templates.where(F.pmod(F.xxhash64("grams"), F.lit(blocks)) == block)
        for row in part.select("size").distinct().orderBy("size").collect():
            found.append(_matches(words, part.where(F.col("size") == row.size), row.size, least, bands))
    if not found:
        return words.selectExpr("id.id", "'' AS license", "0D AS contained", "0 AS from_word").limit(0)
    best = F.max(F.struct("contained", -F.col("from_word")))
    matches = reduce(DataFrame.union, found)
    if texts is not None:
        matches = _without_mentions(stored(matches, "licenses"))
    matches = matches.groupBy("id.id", "license").agg(best.alias("best"))
    return matches.select("id", "license", "best.contained", (-F.col("best.col2")).alias("from_word"))


def common_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, text string")


def common_texts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEXTS, "license string, opening string, closing string")
