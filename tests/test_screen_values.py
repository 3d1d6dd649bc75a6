"""Fund reports on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.operators import adapter, funds, history
from fundlens.plans.totals import run_metrics, update_payment_totals

RUN = "2001-08-01T10:00:00"
ASSET = "id long, codigoexec string, codigo string, tipo string, subtipo string, cotacao double, dy double, pvpa double, url string, notas string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def asset(id_, code=None, run=RUN, tipo="tijolo", subtipo="x", price=8.0, dy=1.0, pvpa=1.0):
    return (id_, run, code or f"F{id_:02}", tipo, subtipo, price, dy, pvpa, "u", None)


def table(spark, assets, payments):
    return spark.createDataFrame(assets, ASSET), spark.createDataFrame(payments, "fii long, dtpagamento date, rendimento double")


CASES = {  # name: (asset fields, payments, screen parameters, passes)
    "defaults": ({}, [("2001-07-01", 1.0)], {}, True),
    "yield at the bound": ({}, [("2001-07-01", 1.0)], {"min_yield": 12.5}, True),
    "yield below": ({}, [("2001-07-01", 0.5)], {}, False),
    "spreads at the bound": ({}, [("2001-07-01", 13.0), ("2001-06-01", 27.0)], {}, False),
    "last payment at the bound": ({}, [("2000-10-01", 1.0)], {}, False),
    "last payment a day later": ({}, [("2000-10-02", 1.0)], {}, True),
    "no payments": ({}, [], {}, False),
    "no type": ({"tipo": None}, [("2001-07-01", 1.0)], {}, False),
    "no subtype": ({"subtipo": None}, [("2001-07-01", 1.0)], {}, False),
    "price 0": ({"price": 0.0}, [("2001-07-01", 1.0)], {}, False),
}


@pytest.mark.parametrize("name", CASES)
def test_screen_bounds(spark, name):
    fields, payments, params, passes = CASES[name]
    fii, rendimento = table(spark, [asset(1, **fields)], [(1, day(d), v) for d, v in payments])
    assert funds.income_screen(fii, rendimento, **params).count() == passes


def test_screen_order_and_runs(spark):
    assets = [
        asset(1, "LATE", pvpa=None), asset(2, "TWO", pvpa=1.004, dy=9.0), asset(3, "ONE", pvpa=1.001, dy=1.0),
        asset(4, "NODY", pvpa=1.001, dy=None), asset(5, "OLD", run="2001-07-01T10:00:00"),
    ]
    fii, rendimento = table(spark, assets, [(i, day("2001-07-01"), 1.0) for i in range(1, 6)])
    rows = funds.income_screen(fii, rendimento).orderBy("pos").collect()
    assert [(r.codigo, r.pvpa) for r in rows] == [("NODY", 1.0), ("ONE", 1.0), ("TWO", 1.0), ("LATE", None)]


def test_payments_are_summed_before_they_move(spark):
    fii, rendimento = table(spark, [asset(1)], [(1, day("2001-07-01"), 1.0)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = funds.payment_metrics(fii, rendimento)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Below the exchange on the snapshot's id stands the partial sum.
    below = plan[plan.index("hashpartitioning(fii") :].splitlines()[1]
    assert "partial_sum(rendimento" in below


def test_dividends_count_per_share(spark):
    columns = "id long, codigoexec string, papel string, setor string, subsetor string, cotacao double, dy double, pvp double, url string"
    empresa = spark.createDataFrame([(i, RUN, f"c{i}", "s", "t", 8.0, 1.0, float(i), "u") for i in (1, 2, 3)], columns)
    rows = [
        (1, day("2001-07-01"), 1.0, 1), (1, day("2001-06-01"), 100.0, 100),  # the same amount a share
        (2, day("2001-07-01"), 10.0, 1000),  # a hundredth a share
        (3, day("2001-07-01"), 1.0, 1), (3, day("2001-06-01"), 50.0, 0),  # for no shares
    ]
    provento = spark.createDataFrame(rows, "papel long, dtpgto date, valor double, qntacoes long")
    got = adapter.company_dividend_screen(empresa, provento).orderBy("pos").collect()
    assert [(r.codigo, r.dya) for r in got] == [("c1", 25.0), ("c3", 12.5)]


def test_calendar_flags_missed_payments(spark):
    fii, rendimento = table(
        spark,
        [asset(1, "A"), asset(2, "A", run="2001-07-01T10:00:00"), asset(3, "B"), asset(4, "C"), asset(5, "D")],
        [(1, day(d), 1.0) for d in ("2001-01-31", "2001-02-28", "2001-03-31")] + [(2, day("2001-05-31"), 1.0)]
        + [(3, day("2001-06-15"), 1.0), (3, day("2001-07-30"), 1.0)] + [(4, day("2001-07-02"), 1.0)],
    )
    got = {r.codigo: r for r in funds.fund_dividend_calendar(fii, rendimento).collect()}
    a, b, c, d = (got[x] for x in "ABCD")
    assert (a.n_dates, a.expected_day, a.step_months, a.expected_date, a.missed) == (4, 31, 1, day("2001-06-30"), True)
    assert a.regularity == pytest.approx(2 / 3)
    assert (b.expected_day, b.step_months, b.expected_date, b.missed) == (15, 1, day("2001-08-15"), False)
    assert (c.n_dates, c.expected_day, c.step_months, c.missed) == (1, 2, None, None)
    assert (d.n_dates, d.last_date, d.expected_day) == (0, None, None)


def test_backtest_of_the_screen(spark):
    runs = ["2001-07-01T10:00:00", RUN, "2001-09-01T10:00:00"]
    assets = [asset(1, "A", run=runs[0], price=10.0), asset(2, "A", price=11.0), asset(3, "A", run=runs[2], price=0.0)]
    assets += [asset(4, "B", run=runs[0], price=10.0), asset(5, "B", price=9.0), asset(6, "B", run=runs[2], price=18.0)]
    paid = [(1, day("2001-06-10"), 2.0), (2, day("2001-07-10"), 1.0), (2, day("2001-07-10"), 1.0), (2, day("2001-07-01"), 5.0), (6, day("2001-09-02"), 9.0)]
    fii, rendimento = table(spark, assets, paid)
    first, second = funds.screen_backtest(fii, rendimento, max_spread=9.0).orderBy("run_from").collect()
    assert (first.run_to, first.n_picks, first.n_priced) == (RUN, 1, 1)
    assert first.pick_return == pytest.approx(0.2) and first.all_return == pytest.approx(0.05) and first.growth == pytest.approx(1.2)
    assert (second.n_picks, second.n_priced, second.pick_return, second.all_return) == (1, 0, None, 1.0)
    assert second.growth == pytest.approx(1.2)


def test_dividend_streaks(spark):
    empresa = spark.createDataFrame([(1, "2000", "a"), (2, RUN, "a"), (3, RUN, "b"), (4, RUN, "c")], "id long, codigoexec string, papel string")
    rows = [(2, f"{y}-05-01", v, 10) for y, v in [(1994, 9.0), (1996, 3.0), (1997, 2.0), (1998, 3.0), (1999, 4.0), (2000, 5.0), (2001, 1.0)]]
    rows += [(2, "2000-05-01", 5.0, 10), (1, "1995-05-01", 9.0, 1), (3, "1999-05-01", 1.0, 1), (3, "2000-05-01", 1.0, 0)]
    provento = spark.createDataFrame([(p, day(d), v, "x", n) for p, d, v, n in rows], "papel long, dtpgto date, valor double, tipo string, qntacoes long")
    got = {r.papel: tuple(r)[1:] for r in history.dividend_streaks(empresa, provento).collect()}
    assert got == {"a": (6, 5, 3, 0.5), "b": (1, 0, 0, 0.0), "c": (0, 0, 0, 0.0)}


def test_one_run_reads_its_own_payments(spark, tmp_path):
    """Other runs' payments go before the partial sum, and stored totals give the same metrics as they grow."""
    assets = [asset(1), asset(2), asset(3, run="2001-07-01T10:00:00")]
    payments = [(i, day("2001-07-01"), v) for i in (1, 2, 3) for v in (1.0, 2.0, None)] + [(9, day("2001-07-01"), 5.0)]
    fii, rendimento = table(spark, assets, payments)
    latest = funds.in_run(fii, RUN)
    metrics = funds.payment_metrics(latest, funds.of_snapshots(rendimento, latest))
    plan = metrics._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")

    source, totals = str(tmp_path / "source"), str(tmp_path / "totals")
    fii.write.parquet(f"{source}/fii.parquet")
    for half in (0, 1):
        rendimento.where(rendimento.fii % 2 == half).coalesce(1).write.mode("append").parquet(f"{source}/rendimento.parquet")
        kept = update_payment_totals(spark, source, totals)
    # A late payment is added to what is there.
    table(spark, [], [(1, day("2001-07-09"), 4.0)])[1].coalesce(1).write.mode("append").parquet(f"{source}/rendimento.parquet")
    for _ in range(2):
        kept = update_payment_totals(spark, source, totals)
    want = funds.payment_metrics(latest, spark.read.parquet(f"{source}/rendimento.parquet"))
    assert sorted(run_metrics(fii, kept, RUN).collect()) == sorted(want.collect()) and want.count() == 2
    assert "PartitionFilters: [run" in run_metrics(fii, kept, RUN)._jdf.queryExecution().executedPlan().toString()
