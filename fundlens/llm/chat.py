"""Chats in mixed JSON layouts turned into one training format.

The nested field paths of a record are hashed into a fingerprint of its
layout, which selects a declared mapping to canonical turns.  The template
marks every turn and escapes its own control strings inside texts, so that the
formatted text can be read back exactly.  The loss mask covers what the
assistant says and nothing else.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha1
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame

from fundlens.llm.rows import slices

START, END = "### ", "</turn>"
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns.

    Either ``turns`` names a list whose entries have ``role`` and ``text``
    fields, or ``parts`` gives (role, field) pairs, one turn each; a pair with
    several fields joins those that are not empty by a blank line.
    ``optional`` fields may be missing from a record; ``ignored`` ones may
    stand there and are not used.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[frozenset[str]]:
        """All sets of field paths that records of this layout can have."""
        if self.turns:
            needed = {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
            yield frozenset({f"{self.turns}[]"})  # no turns at all
        else:
            needed = {f for _, fields in self.parts for f in fields} - set(self.optional)
        free = self.optional + self.ignored
        for n in range(len(free) + 1):
            for extra in combinations(free, n):
                yield frozenset(needed | set(extra))

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            entries = [(_string(t[self.role]), _string(t[self.text])) for t in record[self.turns]]
            return [(self.roles.get(role, role), text) for role, text in entries]
        found = [(role, [_string(record[f]) for f in fields if f in record]) for role, fields in self.parts]
        return [(role, "\n\n".join(t for t in texts if t)) for role, texts in found if texts]


SPOKEN = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("messages", "messages", "role", "content", ignored=("id", "messages[].name")),
    Layout("conversations", "conversations", "from", "value", roles=SPOKEN, ignored=("id", "system")),
    Layout("response", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",), ignored=("id",)),
    Layout("completion", parts=(("user", ("prompt",)), ("assistant", ("completion",))), ignored=("id",)),
    Layout("instruction", parts=(("user", ("instruction", "input")), ("assistant", ("output",))), optional=("input",), ignored=("id",)),
)


def _string(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves of a JSON value; list entries share the path with ``[]``."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return sha1("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    """Puts a backslash before every backslash and control string."""
    return text.replace("\\", "\\\\").replace(START, "\\" + START).replace(END, "\\" + END)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted chat, and where (in code points) each assistant text stands in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat."""
    turns, start, gap = [], len(START), None
    for mark in re.finditer(rf"\\.|: |{END}\n", formatted, flags=re.DOTALL):
        if mark[0] == ": " and gap is None:
            gap = mark.start()
        elif mark[0] == f"{END}\n":
            turns.append((unescape(formatted[start:gap]), unescape(formatted[gap + 2 : mark.start()])))
            start, gap = mark.end() + len(START), None
    return turns


def format_chats(records: DataFrame, id_col: str = "id", record_col: str = "record") -> DataFrame:
    """(id, layout, formatted, loss_spans) of JSON chat records, one row each.

    ``layout`` is the mapping's name.  A record whose layout no mapping
    declares, or that is no JSON object, keeps its row: ``layout`` is then the
    fingerprint (null for no object) and the other columns are null, which
    tells what mapping to add.  Null texts count as empty, and a chat without
    turns formats to an empty text.
    """
    known = {fingerprint(paths): layout for layout in reversed(LAYOUTS) for paths in layout.path_sets()}

    def convert(record: str | None) -> tuple[str | None, str | None, list | None]:
        try:
            value = json.loads(record or "null")
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return None, None, None
        print_ = fingerprint(field_paths(value))
        if print_ not in known:
            return print_, None, None
        return known[print_].name, *format_turns(known[print_].read(value))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            layouts, texts, spans = zip(*map(convert, part["record"].to_pylist()))
            spans = [s and [{"start": a, "stop": b} for a, b in s] if s else s for s in spans]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(layouts, pa.string()), pa.array(texts, pa.string()), pa.array(spans, SPANS)], ["id", "layout", "formatted", "loss_spans"])

    source = records.selectExpr(f"`{id_col}` AS id", f"`{record_col}` AS record")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, layout string, formatted string, loss_spans array<struct<start:long,stop:long>>")


def read_chats(chats: DataFrame) -> DataFrame:
    """(id, turns, loss_text, formatted_chars) read back from formatted chats.

    ``loss_text`` is all text under the loss mask, unescaped.  Chats that were
    not formatted have null columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, spans = part["formatted"].to_pylist(), part["loss_spans"].to_pylist()
            turns = [None if t is None else [{"role": r, "text": x} for r, x in parse_turns(t)] for t in texts]
            loss = [None if t is None else "".join(unescape(t[s["start"] : s["stop"]]) for s in own) for t, own in zip(texts, spans)]
            chars = [None if t is None else len(t) for t in texts]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(turns, TURNS), pa.array(loss, pa.string()), pa.array(chars, pa.int64())], ["id", "turns", "loss_text", "formatted_chars"])

    kind = chats.schema["id"].dataType.simpleString()
    return chats.select("id", "formatted", "loss_spans").mapInArrow(
        run, f"id {kind}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"
    )
