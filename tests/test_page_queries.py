"""Page jobs over a table of made-up captures of two runs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens import queries as q
from fundlens.sources.tables import CAPTURES

FIRST, SECOND = "2026-11-09T21:00:00", "2026-11-16T21:00:00"
LISTING = "http://www.fundamentos.example/detalhes.php"
DIVIDENDS = "http://www.fundamentos.example/proventos.php"


def listing(*tickers: str) -> str:
    rows = "".join(f"<tr><td>{t}</td><td>Abc</td><td>Abc S.A.</td></tr>" for t in tickers)
    return f'<table id="test1"><tbody>{rows}</tbody></table>'


def detail(text: str) -> str:
    cells = "".join(f'<td class="label"><span class="txt">{label}</span></td><td class="data">1</td>' for label in ("PSR", "Novo Índice"))
    return f'<div class="x conteudo">{text}<a class="dh" href="proventos.php?papel=ABCD3">p</a></div><table class="w728"><tr>{cells}</tr></table>'


def history(*kinds: str) -> str:
    rows = "".join(f"<tr><td>15/05/2001</td><td>1,00</td><td>{kind}</td><td>1</td></tr>" for kind in kinds)
    return f'<table id="resultado"><tbody>{rows}</tbody></table>'


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    rows = [
        (1, FIRST, LISTING, 200, listing("ABCD3", "EFGH4", "ABCD3")),
        (2, FIRST, f"{LISTING}?papel=ABCD3", 200, detail("one")),
        (3, FIRST, f"{LISTING}?papel=EFGH4", 404, "gone"),
        (4, FIRST, f"{DIVIDENDS}?papel=ABCD3", 200, history("JRS CAP PRÓPRIO", "Dividendo")),
        (5, FIRST, "http://www.fundamentos.example/help.php", 500, None),
        (6, FIRST, f"{DIVIDENDS}?papel=EFGH4", 200, None),
        (7, FIRST, f"{LISTING}?papel=KEEP3", 200, '<p class="conteudo">the&nbsp;same</p>'),
        (8, SECOND, LISTING, 200, listing("ABCD3")),
        (9, SECOND, f"{LISTING}?papel=ABCD3", 200, detail("one")),
        (10, SECOND, f"{LISTING}?papel=ABCD3", 200, detail("two")),
        (11, SECOND, f"{DIVIDENDS}?papel=ABCD3", 200, '<div class="conteudo">NENHUM  provento encontrado.</div>'),
        (12, SECOND, f"{DIVIDENDS}?papel=EFGH4", 200, "<p>busy</p>"),
        (13, SECOND, f"{LISTING}?papel=KEEP3", 200, '<p class="conteudo"> the <b>same</b></p>'),
    ]
    folder, when = str(tmp_path_factory.mktemp("pages")), dt.datetime(2026, 11, 20)
    table = spark.createDataFrame([(i, run, url, when, status, html) for i, run, url, status, html in rows], CAPTURES)
    table.write.parquet(f"{folder}/captures.parquet")
    return folder


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_capture_coverage(spark, source):
    assert rows_of(q.capture_coverage(spark, source)) == {(FIRST, 3, 2, 2, 2, 2, 3), (SECOND, 1, 1, 1, 1, 1, 0)}


def test_capture_quarantine(spark, source, tmp_path):
    found = q.capture_quarantine(spark, source, out_dir=str(tmp_path / "q"))
    assert rows_of(found.select("capture_id", "reason")) == {(3, "bad_status"), (5, "unknown_page"), (6, "no_body"), (9, "superseded")}
    assert rows_of(spark.read.parquet(str(tmp_path / "q"))) == rows_of(found)


def test_detail_page_match(spark, source):
    found = q.detail_page_match(spark, source).select("run_id", "row_pos", "papel", "capture_id")
    assert rows_of(found) == {(FIRST, 1, "ABCD3", 2), (FIRST, 2, "EFGH4", None), (FIRST, 3, "ABCD3", 2), (SECOND, 1, "ABCD3", 10)}


def test_duplicate_listings(spark, source):
    (row,) = q.duplicate_listings(spark, source).collect()
    assert (row.run_id, row.papel, row.n) == (FIRST, "ABCD3", 2)
    assert [tuple(p) for p in row.positions] == [(LISTING, 1), (LISTING, 3)]


def test_page_changes(spark, source):
    assert rows_of(q.page_changes(spark, source)) == {
        (f"{LISTING}?papel=ABCD3", FIRST, SECOND, True),
        (f"{LISTING}?papel=KEEP3", FIRST, SECOND, False),
        (f"{DIVIDENDS}?papel=ABCD3", FIRST, SECOND, True),
    }


def test_unknown_labels(spark, source):
    assert rows_of(q.unknown_labels(spark, source)) == {("novoindice", 2, FIRST, SECOND)}


def test_canonical_codes(spark, source):
    assert rows_of(q.canonical_codes(spark, source)) == {
        ("ticker", "ABCD3", "abcd3", 3),
        ("ticker", "EFGH4", "efgh4", 1),
        ("dividend_kind", "JRS CAP PRÓPRIO", "jrscappróprio", 1),
        ("dividend_kind", "Dividendo", "dividendo", 1),
    }


def test_dividend_page_status(spark, source):
    found = q.dividend_page_status(spark, source).select("capture_id", "status", "n_rows")
    assert rows_of(found) == {(4, "rows", 2), (11, "empty", 0), (12, "missing", 0)}
