"""Ingest of made-up pages whose every value is known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.functions.pages import extract_page
from fundlens.operators import captures as cap
from fundlens.operators import extract, records
from fundlens.plans import ingest as ing
from fundlens.sources.tables import CAPTURES, read_table

RUN = "2026-11-09T21:02:11.504338"
HOST = "http://www.fundamentos.example"
# Label on the page, its text, the stored column and value.
VALUES = [
    ("Papel", "ABCD3", "papel", "abcd3"),
    ("Empresa", "ABC ON", "empresa", "ABC ON"),
    ("Setor", "Energia", "setor", "Energia"),
    ("Subsetor", "Geração", "subsetor", "Geração"),
    ("Tipo", "ON", "tipo", "ON"),
    ("Cotação", "12,50", "cotacao", 12.5),
    ("Data últ cot", "31/07/2001", "dtultimacotacao", dt.date(2001, 7, 31)),
    ("Últ balanço processado", "30/6/2001", "dtultimobalanco", dt.date(2001, 6, 30)),
    ("Valor de mercado", "1,5 B", "valordemercado", 1.5e9),
    ("Valor da firma", "2,5 M", "valordefirma", 2.5e6),
    ("Nro. Ações", "1.200.000", "nroacoes", 1200000),
    ("P/L", "- B", "pl", None),
    ("P/VP", "1,02", "pvp", 1.02),
    ("P/EBIT", "1,03", "pebit", 1.03),
    ("PSR", "1,04", "psr", 1.04),
    ("P/Ativos", "1,05", "pativos", 1.05),
    ("P/Cap. Giro", "1,06", "pcg", 1.06),
    ("P/Ativ Circ Liq", "1,07", "pacliq", 1.07),
    ("Div. Yield", "7,5%", "dy", 7.5),
    ("EV / EBITDA", "1,08", "evebitda", 1.08),
    ("EV / EBIT", "1,09", "evebit", 1.09),
    ("LPA", "1,10", "lpa", 1.1),
    ("VPA", "1,11", "vpa", 1.11),
    ("Marg. Bruta", "1,12%", "margbruta", 1.12),
    ("Marg. EBIT", "1,13%", "margebit", 1.13),
    ("Marg. Líquida", "1,14%", "margliq", 1.14),
    ("EBIT / Ativo", "1,15%", "ebitativo", 1.15),
    ("ROIC", "1,16%", "roic", 1.16),
    ("ROE", "1,17%", "roe", 1.17),
    ("Liquidez Corr", "2,50", "liqcorr", 2.5),
    ("Div Br/ Patrim", "1,18", "divbrutapat", 1.18),
    ("Giro Ativos", "1,19", "giroativos", 1.19),
    ("Cres. Rec (5a)", "-1,20%", "cresrec", -1.2),
    ("Ativo", "101", "ativo", 101),
    ("Dív. Bruta", "102", "divbruta", 102),
    ("Disponibilidades", "103", "disponibilidades", 103),
    ("Dív. Líquida", "-104", "divliq", -104),
    ("Ativo Circulante", "105", "ativocirculante", 105),
    ("Patrim. Líq", "106", "patrimonioliq", 106),
    ("Receita Líquida", "107", "receitaliq", 107),
    ("EBIT", "108", "ebit", 108),
    ("Lucro Líquido", "109", "lucroliq", 109),
    ("Cart. de Crédito", "110", "cartdecredito", 110),
    ("Depósitos", "111", "depositos", 111),
    ("Rec Serviços", "112", "recservicos", 112),
    ("Result Int Financ", "113", "resultintfinanc", 113),
]
LINK = '<a class="dh" href="proventos.php?papel={0}">Proventos</a>'
DIVIDEND = "<tr><td>15/05/2001</td><td>0,8750</td><td>JRS CAP PRÓPRIO</td><td>1</td></tr>"


def detail(ticker: str, link: str = LINK, **changes) -> str:
    cells = "".join(
        f'<tr><td class="label"><span class="txt">{label}</span></td><td class="data">{changes.get(column, text)}</td></tr>'
        for label, text, column, _ in VALUES
    )
    return f'{link.format(ticker)}<table class="w728">{cells}</table>'


def dividends(rows: str = DIVIDEND) -> str:
    return f'<table id="resultado"><tbody>{rows}</tbody></table>'


# Ticker: (detail page, dividend page); None is a page that was not captured.
PAGES = {
    "ABCD3": (detail("ABCD3"), dividends()),
    "EMPT3": (detail("EMPT3"), '<div class="conteudo">NENHUM provento encontrado</div>'),
    "NODE3": (None, dividends()),
    "NOBL3": ("<p>nothing</p>", dividends()),
    "NOLA3": (detail("NOLA3").replace('<span class="txt">PSR</span>', "PSR"), dividends()),
    "NOLI3": (detail("NOLI3", link=""), None),
    "NODI3": (detail("NODI3"), None),
    "NOTA3": (detail("NOTA3"), "<p>try later</p>"),
    "BADR3": (detail("BADR3", psr="1,2,3"), dividends("<tr><td>15/05/2001</td><td>1</td></tr>")),
    "BADV3": (detail("BADV3", psr="1,2,3", setor=""), dividends()),
    "MISS3": (detail("MISS3"), dividends(DIVIDEND.replace("0,8750", "-"))),
}
MESSAGES = {
    "NODE3": "no_detail_page", "NOBL3": "no_detail_blocks", "NOLA3": "bad_label_cell", "NOLI3": "no_dividend_link",
    "NODI3": "no_dividend_page", "NOTA3": "no_dividend_table", "BADR3": "bad_dividend_row", "BADV3": "bad_value",
    "MISS3": "missing_required",
}


@pytest.fixture(scope="module")
def caps(spark):
    listed = "".join(f"<tr><td>{t}</td><td>Abc</td><td>Abc S.A.</td></tr>" for t in PAGES) + "<tr><td>TWO3</td><td>x</td></tr>"
    found = [(f"{HOST}/detalhes.php", f'<table id="test1"><tbody>{listed}</tbody></table>')]
    for ticker, (page, history) in PAGES.items():
        found += [(f"{HOST}/detalhes.php?papel={ticker}", page), (f"{HOST}/proventos.php?papel={ticker}", history)]
    when = dt.datetime(2026, 11, 10)
    rows = [(i, RUN, url, when, 200, html) for i, (url, html) in enumerate(found) if html is not None]
    rows.append((-1, RUN, f"{HOST}/detalhes.php?papel=ABCD3", when, 200, detail("ABCD3", cotacao="99")))
    return spark.createDataFrame(rows, CAPTURES)


@pytest.fixture(scope="module")
def outcome(caps):
    return records.outcomes(cap.parse_pages(caps, records.PAGE_FIELDS, RUN), RUN).cache()


def test_every_column_has_its_own_value(outcome):
    row = records.company_records(outcome).where("url LIKE '%ABCD3'").first().asDict()
    assert {column: row[column] for _, _, column, _ in VALUES} == {column: value for _, _, column, value in VALUES}
    assert row["liquidezcorr"] == 3 and row["codigoexec"] == RUN and row["url"] == f"{HOST}/detalhes.php?papel=ABCD3"
    assert (row["nomecomercial"], row["razaosocial"]) == ("Abc", "Abc S.A.")


def test_dividends_and_failures(outcome):
    got = {r.papel: r.msg for r in records.ticker_outcomes(outcome).collect()}
    assert got == {"ABCD3": None, "EMPT3": None, "TWO3": "bad_listing_row"} | MESSAGES
    paid = records.dividend_records(outcome).collect()
    assert [(r.ticker, r.dtpgto, r.valor, r.tipo, r.qntacoes) for r in paid] == [("abcd3", dt.date(2001, 5, 15), 0.875, "jrscappróprio", 1)]


def test_stray_end_tags_close_nothing_outside_their_cell():
    page = '<table id="test1"><tbody><tr><td>A</div></td><td>b</span></p></td></tr><tr><td>C</td></tr></tbody></table>'
    assert extract_page("listing", HOST, page)["listing"] == [["A", "b"], ["C"]]


def test_only_wanted_pages_are_parsed(caps):
    parsed = cap.parse_captures(caps, ("listing",), ("listing",))
    assert {r.kind for r in parsed.collect()} == {"listing"}
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    # The page's kind is told from its path below the parser.
    assert "Filter" not in plan[: plan.index("MapInArrow")] and "/detalhes.php" in plan[plan.index("MapInArrow") :]


def test_superseded_captures_are_found_without_bodies(spark, sf0001, tmp_path):
    from fundlens.sources.tables import captures

    table = captures(spark, sf0001)
    index = cap.capture_index(table, str(tmp_path / "index"))
    plan = cap.superseded(index)._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan and "ReadSchema" in plan
    # No exchange lies above the scan of the bodies, however many ids there are.
    plan = cap.latest_captures(table, index)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
    again = cap.capture_index(table, str(tmp_path / "index"))
    assert again.count() == table.count() == index.count()
    assert cap.latest_captures(table, again).count() == cap.parse_pages(table, ()).count()


def test_index_and_bitmaps_of_many_ids(spark, tmp_path):
    """Captures of one URL, of which only the last with a body stays; the index grows as they arrive."""
    when = dt.datetime(2026, 11, 10)
    rows = [(i, RUN, f"u{i % 3}", when, 200 if i % 5 else 404, None if i % 7 == 0 else "x") for i in [*range(-5, 400), *range(40_000, 40_050), 2**40]]
    table = spark.createDataFrame(rows, CAPTURES)
    last = {}
    for i, _, url, _, status, html in rows:
        if status == 200 and html:
            last[url] = max(i, last.get(url, i))
    cap.capture_index(table.where("capture_id < 100"), str(tmp_path / "index"))
    index = cap.capture_index(table, str(tmp_path / "index"))
    assert {r.url: r.capture_id for r in cap.latest_captures(table, index).collect()} == last
    assert cap.quarantine(index).count() == len(rows) - len(last)


def test_linked_pages_match_whatever_their_path(spark):
    when, link = dt.datetime(2026, 11, 10), '<a class="dh" href="/old/proventos?p=1">x</a>'
    rows = [(1, RUN, f"{HOST}/detalhes.php?papel=A", when, 200, link), (2, RUN, f"{HOST}/old/proventos?p=1", when, 200, "x")]
    caps = spark.createDataFrame(rows, CAPTURES)
    (row,) = extract.dividend_page_match(cap.parse_pages(caps, records.PAGE_FIELDS)).collect()
    assert (row.capture_id, row.dividend_capture_id, row.status) == (1, 2, None)


def test_dividends_of_moved_pages_are_stored(caps):
    """With all dividend pages on another path the outcome is the same, and nothing is asked for again."""
    moved = caps.withColumn("html", F.replace("html", F.lit("proventos.php?papel"), F.lit("old/x?proventos")))
    moved = moved.withColumn("url", F.replace("url", F.lit("proventos.php?papel"), F.lit("old/x?proventos")))
    results = []
    for table in (caps, moved):
        pages = cap.parse_pages(table, records.PAGE_FIELDS)
        built = records.outcomes(pages, RUN).cache()
        plan = records.refetch_plan(built, table, pages).collect()
        roles = extract.linked_pages(pages).groupBy("role").agg(F.count(F.lit(1)), F.sum("links"), F.sum("n_dividends")).collect()
        paid = [tuple(r)[3:] for r in records.dividend_records(built).drop("papel").collect()]
        results.append((sorted(map(str, records.ticker_outcomes(built).collect())), paid, [(r.kind, r.tickers) for r in plan], sorted(map(tuple, roles))))
    assert results[0] == results[1]
    assert dict((r[0], r[1:]) for r in results[0][3]) == {"listing": (1, 0, None), "detail": (10, 10, None), "dividend": (7, 7, 5), "unlinked": (2, 0, None)}


def test_backfill_replaces_runs_without_a_listing(spark, caps, tmp_path):
    store = str(tmp_path / "store")
    ing.ingest_backfill(spark, caps, store)
    assert read_table(spark, store, "empresa").count() == 2
    ing.ingest_backfill(spark, caps.where("url LIKE '%papel%'"), store)
    assert read_table(spark, store, "empresa").count() == 0


def test_latency(spark):
    start = dt.datetime(2026, 11, 10, 0, 2, 11, 504338, tzinfo=dt.timezone.utc)
    rows = [(i, RUN, f"u{i % 3}", start + dt.timedelta(seconds=s), 200, None) for i, s in enumerate([5, -1, 20, 3])]
    got = {r.run_id: r for r in cap.capture_latency(spark.createDataFrame([*rows, (9, "odd", "u", start, None, None)], CAPTURES)).collect()}
    assert tuple(got[RUN])[1:] == (4, 3, 1, 3.0, 20.0, 20.0)
    assert tuple(got["odd"])[1:] == (1, 1, 0, None, None, None)


def test_refetch_plan(outcome, caps):
    got = {(r.kind, r.url.split("/")[-1]): (r.tickers, r.attempts, r.last_status) for r in records.refetch_plan(outcome, caps, cap.parse_pages(caps, ())).collect()}
    assert got == {
        ("detail", "detalhes.php?papel=NODE3"): (1, 0, None),
        ("detail", "detalhes.php?papel=NOBL3"): (1, 1, 200),
        ("dividend", "proventos.php?papel=NODI3"): (1, 0, None),
        ("dividend", "proventos.php?papel=NOTA3"): (1, 1, 200),
    }


def test_only_keys_and_values_of_attributes_are_read(caps):
    """Where on the page a pair stood, and its label as written, are neither read nor moved to build outcomes."""
    built = records.outcomes(cap.parse_pages(caps, records.PAGE_FIELDS))
    plan = built._jdf.queryExecution().analyzed().toString()
    assert ".key AS attr_keys" in plan and ".value AS attr_values" in plan
