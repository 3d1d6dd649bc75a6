"""Page extraction: the pairing rule, last-wins attributes and a sample page set."""

from __future__ import annotations

from hashlib import sha256

import pytest
from tree_pages import read_page

from fundlens.functions import pages
from fundlens.functions.pages import FIELDS, extract_page, last_per_key, pair_cells
from fundlens.operators.captures import page_kind


def cell(block, pos, kind, text):
    is_label = "L" in kind
    is_data = "D" in kind
    label = text if is_label else None
    return {"block": block, "pos": pos, "is_label": is_label, "is_data": is_data, "label": label, "text": text}


def attrs(cells):
    return {p["key"]: p["value"] for p in last_per_key(pair_cells(cells))}


def test_pairing_rule():
    assert attrs([cell(1, 1, "L", "a"), cell(1, 2, "N", "x"), cell(1, 3, "D", "1")]) == {"a": "1"}
    assert attrs([cell(1, 1, "L", "a"), cell(1, 2, "L", "b"), cell(1, 3, "D", "1")]) == {"b": "1"}
    assert attrs([cell(1, 1, "L", "a"), cell(1, 2, "D", "1"), cell(1, 3, "D", "2")]) == {"a": "1"}
    assert attrs([cell(1, 1, "D", "1"), cell(1, 2, "L", "a")]) == {}
    assert attrs([cell(1, 1, "L", "a"), cell(1, 2, "L", ""), cell(1, 3, "D", "1")]) == {}
    assert attrs([cell(1, 1, "L", "a"), cell(2, 1, "D", "1")]) == {}
    assert attrs([
        cell(1, 1, "L", "a"), cell(1, 2, "D", "1"), cell(2, 1, "L", "a"), cell(2, 2, "D", "2"),
    ]) == {"a": "2"}
    assert attrs([cell(1, 1, "LD", "a"), cell(1, 2, "D", "1")]) == {"a": "a"}


def test_label_without_text_gives_no_pairs():
    broken = cell(1, 3, "L", "b")
    broken["label"] = None
    assert pair_cells([cell(1, 1, "L", "a"), cell(1, 2, "D", "1"), broken]) == []


# Invented markup shaped like the site's pages, made up for the test.
DETAIL = """
<div class="conteudo">
<a class="dh" href="cotacoes.php?papel=ABCD3">Grafico</a>
<a class="dh">no link</a>
<a class="dh" href="proventos.php?papel=ABCD3&amp;tipo=2">Proventos</a>
<table class="w728">
<tr><td class="label w1"><span class="help">?</span><span class="txt">Papel</span></td><td class="data w2">ABCD3</td></tr>
<tr><td class="label"><span class="txt">Cota&ccedil;&atilde;o</span></td><td class="data">12,50</td></tr>
<tr><td class="label"><span class="txt">Nro.&nbsp;A&ccedil;&otilde;es</span></td><td class="data">1.200.000</td></tr>
</table>
<table class="w728">
<tr><td class="label"><span class="txt">EBIT</span></td><td class="data">4.000</td>
    <td class="label"><span class="txt">EBIT</span></td><td class="data">1.000</td></tr>
</table></div>
"""

DIVIDENDS = """<div class="conteudo"><table id="resultado"><tbody>
<tr><td>15/05/2001</td><td>0,8750</td><td>JRS CAP PR&Oacute;PRIO</td><td>1</td></tr>
<tr><td>16/05/2001<td>1,0<td>DIVIDENDO<td>100
</tbody></table></div>"""

LISTING = """<table id="test1"><thead><tr><th>Papel</th></tr></thead>
<tbody><tr><td><a href="detalhes.php?papel=ABCD3">ABCD3</a></td><td>Abc</td><td>  Abc   S.A. </td></tr>
<tr><td>WXYZ4</td><td>Wxyz</td></tr></tbody></table>"""


def test_detail_page():
    out = extract_page("detail", "http://example.com/detalhes.php?papel=ABCD3", DETAIL)
    assert out["n_blocks"] == 2
    assert out["dividend_url"] == "http://example.com/proventos.php?papel=ABCD3&tipo=2"
    found = {a["key"]: a["value"] for a in out["attrs"]}
    assert found == {"papel": "ABCD3", "cotacao": "12,50", "nro.acoes": "1.200.000", "ebit": "1.000"}
    assert out["cells"][0]["text"] == "?Papel" and out["cells"][0]["label"] == "Papel"


def test_dividend_page_closes_open_cells():
    out = extract_page("dividend", "http://example.com/proventos.php?papel=ABCD3", DIVIDENDS)
    assert out["dividend_rows"] == [
        ["15/05/2001", "0,8750", "JRS CAP PRÓPRIO", "1"],
        ["16/05/2001", "1,0", "DIVIDENDO", "100"],
    ]


def test_implied_tbody_and_empty_notice():
    implied = extract_page("dividend", "http://x/proventos.php", '<table id="resultado"><tr><td>a</td></tr></table>')
    assert implied["dividend_rows"] == [["a"]]
    empty = extract_page("dividend", "http://x/proventos.php", '<div class="conteudo">Nenhum provento encontrado</div>')
    assert empty["dividend_rows"] is None and empty["no_dividends"]


def test_listing_rows():
    out = extract_page("listing", "http://example.com/detalhes.php", LISTING)
    assert out["listing"] == [["ABCD3", "Abc", "Abc S.A."], ["WXYZ4", "Wxyz"]]


def test_tags_are_read_once_for_all_pages(monkeypatch):
    seen, read_tag = [], pages.read_tag
    monkeypatch.setattr(pages, "read_tag", lambda markup: seen.append(markup) or read_tag(markup))
    known = {}
    first, second = (extract_page("detail", "http://example.com/", html, known=known) for html in (DETAIL, DETAIL.replace("12,50", "13,00")))
    assert len(seen) == len(set(seen))
    assert [a["value"] for a in first["attrs"]] == ["ABCD3", "12,50", "1.200.000", "1.000"]
    assert [a["value"] for a in second["attrs"]] == ["ABCD3", "13,00", "1.200.000", "1.000"]


# Markup with faults, made up for the test.
FAULTY = [
    DETAIL, DIVIDENDS, LISTING, "", "text < 3 & more", "<td>a<td>b</table><td>c",
    '<table class="w728"><td class=label><span class=txt>A<td class="data">1<table><tr><td>x</table></div></td><tr><td class="data label">&lt;b&gt;',
    '<div class="conteudo">a<!-- <td> --><script>if (a<b) { "</td>" }</script>b<br>c&nbsp;d<style>td{}</style></div>e',
    '<table id=resultado><thead><tr><td>h<tbody><tr><td>1</span></p><td>2<tr><td>3</tbody></table>',
    '<a class="dh x" href="/a?proventos=1&amp;b=2">x</a><table class="w728"><tr><td class="label">no name</td></tr></table>',
]


@pytest.mark.parametrize("kind", ["listing", "detail", "dividend"])
def test_outline_equals_whole_tree(spark, data_dir, kind):
    captures = spark.read.parquet(f"{data_dir}/odd/captures.parquet")
    bodies = [r.html for r in captures.where(page_kind(captures.url) == kind).where("html IS NOT NULL").collect()]
    assert bodies
    for html in bodies + FAULTY:
        plain = read_page(kind, "http://x/y", html)
        content = plain.pop("content") or ""
        plain["no_dividends"] = "nenhum provento encontrado" in content.lower()
        plain["content_digest"] = sha256(content.encode()).hexdigest()
        if kind == "detail":
            plain["bad_label"] = any(c["is_label"] and c["label"] is None for c in plain["cells"])
            plain["cells"] = [{k: v for k, v in c.items() if k != "key"} for c in plain["cells"]]
        assert extract_page(kind, "http://x/y", html) == plain
        for field in plain:
            assert extract_page(kind, "http://x/y", html, (field,)) == {field: plain[field]}
    assert set(plain) <= set(FIELDS)
