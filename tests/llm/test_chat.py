from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from fundlens.llm.chat import escape, fingerprint, field_paths, format_chats, format_turns, parse_turns, read_chats, unescape

PIECES = st.lists(st.sampled_from(["\\", "### ", "###", "</turn>", "\n", ": ", "Assistant", "a", "𝒳", "<", "/turn>"]), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system", "", "Tool: x", "### y"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(ROLES, PIECES), max_size=5))
def test_any_turns_round_trip(turns):
    formatted, spans = format_turns(turns)
    assert parse_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]
    assert all(unescape(escape(text)) == text for _, text in turns)


def test_paths_ignore_order_and_length():
    a, b = {"m": [{"r": 1, "t": "x"}], "id": 2}, {"id": None, "m": [{"t": "y", "r": 0}, {"r": 3, "t": ""}]}
    assert fingerprint(field_paths(a)) == fingerprint(field_paths(b)) != fingerprint(field_paths({"m": []}))


def test_layouts_become_the_same_turns(spark):
    # Chats made up for the test.
    pair = [{"role": "user", "text": "Why?"}, {"role": "assistant", "text": "So."}]
    records = [
        {"messages": [{"role": "user", "content": "Why?"}, {"role": "assistant", "content": "So."}]},
        {"id": 3, "conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "So."}]},
        {"prompt": "Why?", "response": "So."},
        {"prompt": "Why?", "completion": "So."},
        {"instruction": "Why?", "input": "", "output": "So."},
    ]
    rows = [(i, json.dumps(r), "x") for i, r in enumerate(records)]
    rows += [(10, None, "x"), (10, "[1", "x"), (12, '{"other": 1}', "x"), (13, '{"messages": []}', "x"), (None, '{"prompt": null, "response": null}', "x")]
    chats = format_chats(spark.createDataFrame(rows, "id long, record string, formatted string"))
    back = read_chats(chats).collect()
    assert [[t.asDict() for t in r.turns] for r in back[:5]] == [pair] * 5 and {r.loss_text for r in back[:5]} == {"So."}
    assert [r.turns for r in back[5:8]] == [None] * 3 and back[8].turns == []
    assert [t.text for t in back[9].turns] == ["", ""]
    assert [r.layout for r in chats.collect()][5:8] == [None, None, fingerprint({"other"})]
    assert read_chats(chats.limit(0)).count() == 0
