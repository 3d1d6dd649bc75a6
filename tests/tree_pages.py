"""A plain page reader for tests: builds the whole element tree and walks it for every field."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

from fundlens.functions.pages import last_per_key, pair_cells
from fundlens.functions.values import canonical_label_text

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link",
    "meta", "source", "track", "wbr",
}
_SKIP_TEXT = {"script", "style", "template"}
_CELL = {"td", "th"}
_SECTION = {"tbody", "thead", "tfoot"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def walk(self) -> Iterator[Node]:
        """Descendant elements in document order (pre-order), excluding self."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def first(self, pred) -> Node | None:
        for node in self.walk():
            if pred(node):
                return node
        return None

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in _SKIP_TEXT:
                if item.tag == "br":
                    parts.append(" ")
                stack.extend(reversed(item.children))
        return " ".join("".join(parts).split())


class _TreeBuilder(HTMLParser):
    """Builds a :class:`Node` tree, closing table cells and rows the markup leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.open: list[Node] = [self.root]

    def _close_to(self, tags: set[str], stop: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CELL:
            self._close_to(_CELL, {"tr", "table"})
        elif tag == "tr":
            self._close_to({"tr"}, _SECTION | {"table"})
        elif tag in _SECTION:
            self._close_to(_SECTION, {"table"})
        if tag == "tr" and self.open[-1].tag == "table":
            self._push("tbody", {})
        elif tag in _CELL and self.open[-1].tag in {"table"} | _SECTION:
            self._push("tr", {})
        node = self._push(tag, {k: (v if v is not None else "") for k, v in attrs})
        if tag in _VOID:
            self.open.pop()
        return node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.open[-1].tag == tag:
            self.open.pop()

    def _push(self, tag: str, attrs: dict[str, str]) -> Node:
        parent = self.open[-1]
        node = Node(tag, attrs, parent)
        parent.children.append(node)
        self.open.append(node)
        return node

    def handle_endtag(self, tag):
        # A stray end tag inside a cell closes nothing outside that cell.
        in_table = _CELL | {"tr"} | _SECTION
        stop = {"table"} if tag in in_table else set() if tag == "table" else _CELL | {"table"}
        self._close_to({tag}, stop)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _by_id(root: Node, ident: str) -> Node | None:
    return root.first(lambda n: n.attrs.get("id") == ident)


def _by_class(root: Node, cls: str) -> Node | None:
    return root.first(lambda n: cls in n.classes())


def _rows(tbody: Node) -> list[list[str]]:
    return [
        [cell.text() for cell in tr.walk() if cell.tag == "td"]
        for tr in tbody.walk()
        if tr.tag == "tr"
    ]


def _first_tbody_rows(root: Node, ident: str) -> list[list[str]] | None:
    holder = _by_id(root, ident)
    if holder is None:
        return None
    tbody = holder.first(lambda n: n.tag == "tbody")
    if tbody is None:
        return None
    return _rows(tbody)


def _detail_cells(root: Node) -> tuple[int, list[dict]]:
    blocks = [n for n in root.walk() if "w728" in n.classes()]
    cells = []
    for b, block in enumerate(blocks, start=1):
        pos = 0
        for cell in block.walk():
            if cell.tag != "td":
                continue
            pos += 1
            cls = cell.attrs.get("class") or ""
            txt = cell.first(lambda n: "txt" in n.classes())
            label = txt.text() if txt is not None else None
            cells.append(
                {
                    "block": b,
                    "pos": pos,
                    "is_label": "label" in cls,
                    "is_data": "data" in cls,
                    "label": label,
                    "text": cell.text(),
                    "key": canonical_label_text(label),
                }
            )
    return len(blocks), cells


def _dividend_link(root: Node, page_url: str) -> str | None:
    for node in root.walk():
        if "dh" not in node.classes():
            continue
        href = node.attrs.get("href")
        if href is None:
            continue
        if "proventos" in href:
            return urljoin(page_url, href)
    return None


def read_page(kind: str, url: str, html: str) -> dict:
    """Every field of one page."""
    root = parse_html(html)
    content = _by_class(root, "conteudo")
    out = {"dividend_rows": _first_tbody_rows(root, "resultado"), "content": content.text() if content is not None else None}
    if kind == "listing":
        out["listing"] = _first_tbody_rows(root, "test1")
    elif kind == "detail":
        out["n_blocks"], out["cells"] = _detail_cells(root)
        out["pairs"] = pair_cells(out["cells"])
        out["attrs"] = last_per_key(out["pairs"])
        out["dividend_url"] = _dividend_link(root, url)
    return out
