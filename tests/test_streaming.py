"""Streaming jobs equal their batch counterparts and survive a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlens.functions.pages import parsed_ddl
from fundlens.operators import extract
from fundlens.operators.captures import page_kind, parse_captures, parse_pages
from fundlens.plans import ingest as ing
from fundlens.sources.store import amendments
from fundlens.sources.tables import captures, errors, read_table
from fundlens.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_error_counts_equal_batch_and_restart_counts_once(spark, sf001, tmp_path):
    out = str(tmp_path / "errors")
    first = _rows(jobs.stream_error_counts(spark, sf001, out_dir=out))
    again = _rows(jobs.stream_error_counts(spark, sf001, out_dir=out))
    batch = errors(spark, sf001).groupBy("codigoexec", "msg").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("papel").alias("tickers")
    )
    assert first == again == _rows(batch)


def test_rate_windows_equal_batch(spark, sf001, tmp_path):
    got = jobs.capture_rate_windows(spark, sf001, out_dir=str(tmp_path / "w"))
    caps = captures(spark, sf001)
    failed = ~F.coalesce(F.col("http_status") == 200, F.lit(False)) | F.col("html").isNull()
    want = caps.groupBy(
        F.window("fetched_at", "10 minutes").start.alias("window_start"),
        page_kind(F.col("url")).alias("kind"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(failed, 1)).alias("failed"))
    assert _rows(got) == _rows(want)


def _in_two_steps(spark, sf0001, folder, job):
    """Runs ``job`` after each half of the captures has arrived; every run's pages are in both halves."""
    rows = captures(spark, sf0001)
    for half in (1, 0):
        part = rows.where(F.pmod(F.xxhash64("url"), F.lit(2)) == half)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/captures.parquet")
        yield job(str(folder))


def test_each_dividend_is_emitted_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    job = lambda source: jobs.stream_dividend_dedup(spark, source, out_dir=out)
    *_, final = _in_two_steps(spark, sf0001, tmp_path / "source", job)
    again = job(str(tmp_path / "source"))
    emitted = spark.read.parquet(f"{out}/output/emitted")
    pages = parse_pages(captures(spark, sf0001), ("dividend_rows",), kinds=("dividend",))
    want = jobs.page_dividends(pages).groupBy(*jobs.DIVIDEND_KEY).agg(F.min("capture_id").alias("first_capture"))
    assert _rows(final) == _rows(again) == _rows(want)
    assert emitted.count() == emitted.distinct().count() >= want.count() > 0


def test_streamed_ingest_equals_backfill(spark, sf0001, tmp_path):
    out, store, batch = (str(tmp_path / n) for n in ("out", "store", "batch"))
    job = lambda source: jobs.stream_ingest(spark, source, store=store, out_dir=out)
    *_, final = _in_two_steps(spark, sf0001, tmp_path / "source", job)
    want = ing.ingest_backfill(spark, captures(spark, sf0001), batch)
    key = ["codigoexec", "list_url", "row_pos"]
    assert _rows(final.select(*key, "msg").fillna("")) == _rows(want.select(*key, "msg").fillna(""))
    for table in ("empresa", "provento", "errors"):
        assert set(read_table(spark, store, table).collect()) == set(read_table(spark, batch, table).collect())


def test_a_late_page_rewrites_one_ticker(spark, sf0001, tmp_path):
    """A detail page fetched again, its text altered for the test, after its run was stored."""
    out, store, source, batch = (str(tmp_path / n) for n in ("out", "store", "source", "batch"))
    rows = captures(spark, sf0001)
    rows.coalesce(1).write.parquet(f"{source}/captures.parquet")
    before = jobs.stream_ingest(spark, source, store=store, out_dir=out).where("msg IS NULL").orderBy("codigoexec", "papel").first()
    url = f"http://www.fundamentos.example/detalhes.php?papel={before.papel}"
    last = rows.agg(F.max("capture_id")).first()[0]
    again = rows.where((F.col("run_id") == before.codigoexec) & (F.col("url") == url) & (F.col("http_status") == 200)).orderBy(F.desc("capture_id")).limit(1)
    again.select(F.lit(last + 1).alias("capture_id"), "run_id", "url", "fetched_at", "http_status", F.lit("<p>moved</p>").alias("html")).write.mode("append").parquet(
        f"{source}/captures.parquet"
    )
    after = jobs.stream_ingest(spark, source, store=store, out_dir=out)
    (written,) = amendments(spark, store)[before.codigoexec]
    new = spark.read.parquet(f"{store}/outcome.parquet/version={written}").collect()
    assert {(r.papel, r.msg) for r in new} == {(before.papel, "no_detail_blocks")}
    want = ing.ingest_backfill(spark, captures(spark, source), batch)
    assert _rows(after.fillna("")) == _rows(want.select(after.columns).fillna(""))
    tables = ("empresa", "provento", "errors")
    wanted = {t: set(read_table(spark, batch, t).collect()) for t in tables}
    assert {t: set(read_table(spark, store, t).collect()) for t in tables} == wanted
    ing.merge_amendments(spark, store)
    assert amendments(spark, store) == {}
    assert {t: set(read_table(spark, store, t).collect()) for t in tables} == wanted


def test_latest_quotes_equal_batch(spark, sf0001, tmp_path):
    got = jobs.stream_latest_quotes(spark, sf0001, out_dir=str(tmp_path / "quotes"))
    ticker, price = jobs.page_quote(extract.attribute_map(F.col("attrs")))
    pages = parse_captures(captures(spark, sf0001), ("attrs",), ("detail",))
    want = {}
    for r in pages.select("fetched_us", "capture_id", ticker.alias("ticker"), price.alias("price")).collect():
        if r.ticker is not None and r.price is not None:
            want[r.ticker] = max(want.get(r.ticker, (0,)), (r.fetched_us, r.capture_id, r.price))
    assert {r.ticker: (r.capture_id, r.cotacao) for r in got.collect()} == {t: w[1:] for t, w in want.items()}


def test_alerts_do_not_depend_on_arrival(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    job = lambda source: jobs.stream_dividend_alerts(spark, source, out_dir=out)
    *_, final = _in_two_steps(spark, sf0001, tmp_path / "source", job)
    again = job(str(tmp_path / "source"))
    pages = parse_pages(captures(spark, sf0001), ("attrs", "dividend_rows"), kinds=("detail", "dividend"))
    want = _rows(jobs.upcoming_dividends(jobs.alert_pages(pages)))
    assert _rows(final) == _rows(again) == want and want


def test_a_retried_page_takes_back_its_alerts(spark, tmp_path):
    """Made-up pages of one ticker: dividends first, then the price, then a retry with another dividend."""
    run, site = "2026-11-09T21:00:00", "http://www.fundamentos.example"
    row = lambda day, value: f"<tr><td>{day}</td><td>{value}</td><td>DIVIDENDO</td><td>2</td></tr>"
    table = lambda *rows: f'<table id="resultado"><tbody>{"".join(rows)}</tbody></table>'
    cell = lambda label, value: f'<td class="label"><span class="txt">{label}</span></td><td class="data"><span class="txt">{value}</span></td>'
    detail = f'<table class="w728"><tr>{cell("Papel", "ABCD3")}{cell("Cotação", "20,00")}</tr></table>'
    dividends, quote = f"{site}/proventos.php?papel=ABCD3&tipo=2", f"{site}/detalhes.php?papel=ABCD3"
    arriving = [(dividends, table(row("01/12/2026", "4,00"), row("01/10/2026", "4,00"))), (quote, detail), (dividends, table(row("02/12/2026", "1,00")))]
    seen = []
    for i, (url, html) in enumerate(arriving):
        page = spark.createDataFrame([(i, run, url, None, 200, html)], "capture_id long, run_id string, url string, fetched_at timestamp, http_status int, html string")
        page.write.mode("append").parquet(f"{tmp_path}/source/captures.parquet")
        found = jobs.stream_dividend_alerts(spark, f"{tmp_path}/source", out_dir=f"{tmp_path}/out").collect()
        seen.append([(r.ticker, str(r.dtpgto), r.valor, r.cotacao, r.pay_yield) for r in found])
    assert seen == [
        [("abcd3", "2026-12-01", 4.0, None, None)],
        [("abcd3", "2026-12-01", 4.0, 20.0, 10.0)],
        [("abcd3", "2026-12-02", 1.0, 20.0, 2.5)],
    ]


def test_paid_dividends_are_dropped_as_pages_arrive(spark):
    """Made-up pages with past, present and odd dates, one of them of a run whose id spells no date."""
    site, row = "http://www.fundamentos.example", lambda day: [day, "4,00", "DIVIDENDO", "2"]
    table = [row("01/12/2026"), row("9/11/2026"), row("08/11/2026"), row("31/02/2026"), row(None), ["01/10/2026"], ["01/12/2026"], []]
    quote = [(1, 1, "Papel", "papel", "ABCD3"), (1, 2, "Cotação", "cotacao", "20,00")]
    url, day = f"{site}/proventos.php?papel=ABCD3", "2026-11-09T21:00:00"
    rows = [(1, day, url, "dividend", None, None, table), (1, day, url, "dividend", None, None, table), (2, "odd", url, "dividend", None, None, table)]
    rows += [(3, day, url + "&tipo=2", "dividend", None, None, None), (4, day, f"{site}/detalhes.php?papel=ABCD3", "detail", None, quote, None)]
    pages = jobs.alert_pages(spark.createDataFrame(rows, parsed_ddl(("attrs", "dividend_rows"))))
    kept = [table[0], table[3], table[4], table[6], table[7]]
    assert [r.dividend_rows for r in pages.orderBy("capture_id").collect()] == [kept, kept, table, None, None]
    (found,) = jobs.upcoming_dividends(pages.where("run_id != 'odd'")).collect()
    assert (found.ticker, str(found.dtpgto), found.cotacao, found.pay_yield) == ("abcd3", "2026-12-01", 20.0, 10.0)
    # A page's attributes are made into a map once, however often they are looked up.
    assert pages._jdf.queryExecution().optimizedPlan().toString().count("map_from_entries") == 1
