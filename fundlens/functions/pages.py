"""Page extraction that runs inside Arrow batches on the executors.

One pass over a page's tags keeps an outline: the texts in order, and for each
cell, row, table body and marked element where its text and its descendants
begin and end.  No element tree is built, and only the fields that a job asks
for are read from the outline and leave the Python worker.

Rendered text means: character references decoded, no-break spaces turned
into spaces, runs of white space collapsed to one space, trimmed; script and
style content is skipped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa

from fundlens.functions.values import canonical_label_text

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link",
    "meta", "source", "track", "wbr",
}
_CELL = {"td", "th"}
_SECTION = {"tbody", "thead", "tfoot"}
_KEPT = {"td", "tr", "tbody"}

# What holds each part of a table in markup that leaves nothing out.
_HOLDERS = dict.fromkeys(_CELL, {"tr"}) | {"tr": _SECTION} | dict.fromkeys(_SECTION, {"table"})

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
_TAG = re.compile(rf"(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

# A comment; an element without rendered text, whole; a tag; other markup; a tag that never ends.
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<skipped>(?i:script|style|template))(?=[\s/>]).*?(?:</(?i:(?P=skipped))(?=[\s/>])[^>]*>|\Z)
        |(?P<tag>/?[a-zA-Z][^\s/>]*{_ATTRIBUTES})>
        |[!?/][^>]*>
        |[a-zA-Z/!?].*\Z)""",
    re.DOTALL | re.VERBOSE,
)


class Marks(NamedTuple):
    """What an element's attributes say about its part on the page."""

    ident: str
    is_label: bool
    is_data: bool
    is_block: bool
    is_text: bool
    is_content: bool
    link: str | None


def read_marks(attributes: str) -> Marks | None:
    """The marks in a start tag's attributes, None if there are none."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        if value[:1] in ('"', "'"):
            value = value[1:-1]
        found.setdefault(name.lower(), unescape(value))
    text = found.get("class", "")
    classes = text.split()
    marks = Marks(
        found.get("id", ""), "label" in text, "data" in text, "w728" in classes, "txt" in classes, "conteudo" in classes,
        found.get("href") if "dh" in classes else None,
    )
    return marks if any(marks) or marks.link is not None else None


class Tag(NamedTuple):
    """What a tag says, which is read once for all pages that repeat it."""

    name: str
    is_end: bool
    is_empty: bool
    marks: Marks | None


def read_tag(markup: str) -> Tag:
    slash, name, attributes = _TAG.fullmatch(markup).groups()
    name = name.lower()
    return Tag(name, bool(slash), name in _VOID or attributes.endswith("/"), None if slash else read_marks(attributes))


class Span:
    """An element of the outline: its marks, its texts ``start:end`` and its descendants ``first:last``."""

    __slots__ = ("tag", "marks", "start", "end", "first", "last")

    def __init__(self, tag: str, marks: Marks | None, start: int, first: int):
        self.tag, self.marks, self.start, self.first = tag, marks, start, first
        self.end = self.last = 0


class Outline:
    """The texts and the elements of interest of one page, in document order."""

    def __init__(self, html: str, known: dict[str, Tag]):
        """``known`` remembers the tags seen before, which repeat from page to page."""
        self.texts: list[str] = []
        self.spans: list[Span] = []
        self._tags, self._open = ["#document"], [None]
        texts, tags, opened = self.texts, self._tags, self._open
        pieces = _MARKUP.split(html)  # a text, what is skipped, a tag, the next text and so on
        for text, markup in zip(pieces[::3], pieces[2::3]):
            if text:
                texts.append(unescape(text) if "&" in text else text)
            if markup is None:
                continue
            tag = known.get(markup)
            if tag is None:
                tag = known[markup] = read_tag(markup)
            name, is_end, is_empty, marks = tag
            if not is_end:
                if name in _HOLDERS and tags[-1] not in _HOLDERS[name]:
                    self._make_place(name)
                self._push(name, marks)
                if is_empty:
                    if name == "br":
                        texts.append(" ")
                    self._close(len(tags) - 1)
            elif tags[-1] == name:  # nearly all end tags close the innermost element
                tags.pop()
                span = opened.pop()
                if span is not None:
                    span.end, span.last = len(texts), len(self.spans)
            else:
                self._end(name)
        if pieces[-1]:
            texts.append(unescape(pieces[-1]))
        self._close(1)

    def _close(self, depth: int) -> None:
        for span in self._open[depth:]:
            if span is not None:
                span.end, span.last = len(self.texts), len(self.spans)
        del self._tags[depth:], self._open[depth:]

    def _close_to(self, tags: set[str], stop: set[str]) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``stop`` holds it."""
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in tags:
                return self._close(depth)
            if self._tags[depth] in stop:
                return None

    def _push(self, tag: str, marks: Marks | None) -> None:
        span = Span(tag, marks, len(self.texts), len(self.spans) + 1) if marks or tag in _KEPT else None
        if span:
            self.spans.append(span)
        self._tags.append(tag)
        self._open.append(span)

    def _make_place(self, tag: str) -> None:
        """Closes cells and rows that the markup leaves open before a part of a table, and adds those it leaves out."""
        if tag in _CELL:
            self._close_to(_CELL, {"tr", "table"})
            if self._tags[-1] == "table" or self._tags[-1] in _SECTION:
                self._push("tr", None)
        elif tag == "tr":
            self._close_to({"tr"}, _SECTION | {"table"})
            if self._tags[-1] == "table":
                self._push("tbody", None)
        else:
            self._close_to(_SECTION, {"table"})

    def _end(self, tag: str) -> None:
        """Closes an element further out; a stray end tag inside a cell closes nothing outside that cell."""
        self._close_to({tag}, {"table"} if tag in _HOLDERS else set() if tag == "table" else _CELL | {"table"})

    def text(self, span: Span) -> str:
        return " ".join("".join(self.texts[span.start : span.end]).split())

    def within(self, span: Span) -> list[Span]:
        """The span's descendants."""
        return self.spans[span.first : span.last]

    def first_marked(self, is_it: Callable[[Marks], bool]) -> Span | None:
        return next((s for s in self.spans if s.marks and is_it(s.marks)), None)


def pair_cells(cells: list[dict]) -> list[dict]:
    """The pairing rule over one page's cells, in (block, pos) order.

    A label cell sets the pending label (an empty one clears it); a data cell
    then emits (pending label, its text) and clears it.  A cell that is both
    pairs with itself.  Other cells leave the pending label alone; nothing
    carries across blocks.  A page with a label cell lacking label text gives
    no pairs (the ticker fails).
    """
    if any(c["is_label"] and c["label"] is None for c in cells):
        return []
    pairs: list[dict] = []
    pending = None
    block = None
    for c in cells:
        if c["block"] != block:
            block, pending = c["block"], None
        if c["is_label"]:
            pending = c["label"] or None
        if c["is_data"] and pending is not None:
            pairs.append(
                {"block": c["block"], "pos": c["pos"], "label": pending,
                 "key": canonical_label_text(pending), "value": c["text"]}
            )
            pending = None
    return pairs


def last_per_key(pairs: list[dict]) -> list[dict]:
    """Pairs with a non-empty key, keeping only the last pair of each key."""
    last = {p["key"]: i for i, p in enumerate(pairs) if p["key"]}
    return [p for i, p in enumerate(pairs) if p["key"] and last[p["key"]] == i]


def _table_rows(page: Outline, ident: str) -> list[list[str]] | None:
    """Cell texts of the first table body under the element ``ident``, None without one."""
    holder = page.first_marked(lambda m: m.ident == ident)
    body = next((s for s in page.within(holder) if s.tag == "tbody"), None) if holder else None
    if body is None:
        return None
    return [[page.text(c) for c in page.within(row) if c.tag == "td"] for row in page.within(body) if row.tag == "tr"]


def _cells(page: Outline, whole: bool = True) -> list[dict]:
    """Every td of every w728 block, with its place, flags, label text and text.

    Unless the cells are asked for as a ``whole``, only label cells get a label
    text and only data cells a text, which is what pairing them takes.
    """
    cells = []
    blocks = [s for s in page.spans if s.marks and s.marks.is_block]
    for b, block in enumerate(blocks, start=1):
        tds = [s for s in page.within(block) if s.tag == "td"]
        for pos, cell in enumerate(tds, start=1):
            is_label, is_data = (cell.marks.is_label, cell.marks.is_data) if cell.marks else (False, False)
            name = next((s for s in page.within(cell) if s.marks and s.marks.is_text), None) if whole or is_label else None
            cells.append({
                "block": b, "pos": pos, "is_label": is_label, "is_data": is_data,
                "label": page.text(name) if name else None, "text": page.text(cell) if whole or is_data else None,
            })
    return cells


def _dividend_url(page: Outline, url: str) -> str | None:
    link = page.first_marked(lambda m: m.link is not None and "proventos" in m.link)
    return urljoin(url, link.marks.link) if link else None


def _content(page: Outline) -> str | None:
    span = page.first_marked(lambda m: m.is_content)
    return page.text(span) if span else None


_ROWS = pa.list_(pa.list_(pa.string()))
_CELL_TYPE = pa.struct([
    ("block", pa.int32()), ("pos", pa.int32()), ("is_label", pa.bool_()), ("is_data", pa.bool_()), ("label", pa.string()), ("text", pa.string()),
])
_PAIR_TYPE = pa.struct([("block", pa.int32()), ("pos", pa.int32()), ("label", pa.string()), ("key", pa.string()), ("value", pa.string())])
_PAIRS_DDL = "array<struct<block:int,pos:int,label:string,key:string,value:string>>"

#: What can be asked of a page: the kinds of page that have it (None: all), its Arrow and its Spark type.
FIELDS: dict[str, tuple[str | None, pa.DataType, str]] = {
    "listing": ("listing", _ROWS, "array<array<string>>"),
    "n_blocks": ("detail", pa.int32(), "int"),
    "bad_label": ("detail", pa.bool_(), "boolean"),
    "cells": ("detail", pa.list_(_CELL_TYPE), "array<struct<block:int,pos:int,is_label:boolean,is_data:boolean,label:string,text:string>>"),
    "pairs": ("detail", pa.list_(_PAIR_TYPE), _PAIRS_DDL),
    "attrs": ("detail", pa.list_(_PAIR_TYPE), _PAIRS_DDL),
    "dividend_url": ("detail", pa.string(), "string"),
    "dividend_rows": (None, _ROWS, "array<array<string>>"),
    "no_dividends": (None, pa.bool_(), "boolean"),
    "content_digest": (None, pa.string(), "string"),
}

_BASE = [("capture_id", pa.int64()), ("run_id", pa.string()), ("url", pa.string()), ("kind", pa.string()), ("fetched_us", pa.int64())]


def parsed_ddl(fields: tuple[str, ...]) -> str:
    """Columns of parsed pages that hold ``fields``."""
    return "capture_id bigint, run_id string, url string, kind string, fetched_us bigint" + "".join(f", {f} {FIELDS[f][2]}" for f in fields)


def has_fields(kind: str, fields: tuple[str, ...]) -> bool:
    return any(FIELDS[f][0] in (None, kind) for f in fields)


def extract_page(kind: str, url: str, html: str, fields: tuple[str, ...] = tuple(FIELDS), known: dict | None = None) -> dict:
    """The asked fields of one page, those that pages of its kind have."""
    fields = [f for f in fields if FIELDS[f][0] in (None, kind)]
    page, out = Outline(html, {} if known is None else known), {}
    if not {"n_blocks", "bad_label", "cells", "pairs", "attrs"}.isdisjoint(fields):
        cells = _cells(page, whole="cells" in fields)
        pairs = pair_cells(cells) if "pairs" in fields or "attrs" in fields else []
        out = {
            "n_blocks": sum(s.marks is not None and s.marks.is_block for s in page.spans),
            "bad_label": any(c["is_label"] and c["label"] is None for c in cells),
            "cells": cells, "pairs": pairs, "attrs": last_per_key(pairs),
        }
    if "listing" in fields:
        out["listing"] = _table_rows(page, "test1")
    if "dividend_url" in fields:
        out["dividend_url"] = _dividend_url(page, url)
    if "dividend_rows" in fields:
        out["dividend_rows"] = _table_rows(page, "resultado")
    if "no_dividends" in fields:
        out["no_dividends"] = "nenhum provento encontrado" in (_content(page) or "").lower()
    if "content_digest" in fields:
        out["content_digest"] = sha256((_content(page) or "").encode("utf-8", "replace")).hexdigest()
    return {f: out[f] for f in fields}


def extractor(fields: tuple[str, ...], pages_at_once: int = 64) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body: (capture_id, run_id, url, kind, fetched_us, html) -> the same with ``fields`` in place of html.

    Works on a few pages at a time, so that a worker never holds a whole
    batch of pages and their parsed cells as Python objects.
    """
    schema = pa.schema(_BASE + [(f, FIELDS[f][1]) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Tag] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, pages_at_once):
                rows = batch.slice(start, pages_at_once).to_pylist()
                if len(known) > 10_000:
                    known.clear()
                for row in rows:
                    html = row.pop("html")
                    if html is not None:
                        row.update(extract_page(row["kind"], row["url"], html, fields, known))
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run
