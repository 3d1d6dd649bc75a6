"""Forecasts replayed on made-up payouts, and against the last payout on stored ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlens import queries as q
from fundlens.operators import research
from fundlens.sources.tables import FII, RENDIMENTO


def test_forecast_uses_what_the_run_knew(spark):
    runs = ["2026-01-05T20:00:00", "2026-03-02T20:00:00", "2026-05-04T20:00:00"]
    fund = lambda i, run, code: (i, run, code, None, None, 10.0, None, None, None, None)
    assets = [fund(i, run, "AAAA11") for i, run in enumerate(runs)] + [fund(9, runs[0], "AAAA11"), fund(10, runs[0], "GONE11")]
    paid = lambda i, month, value: (i, dt.date(2026, month, 10), value)
    payments = [(9, dt.date(2025, 11, 10), 1.0), (9, dt.date(2025, 12, 10), 3.0), (9, dt.date(2025, 12, 10), 3.0), paid(9, 1, 4.0), paid(9, 1, None)]
    payments += [paid(0, 1, 99.0), paid(1, 2, 5.0), paid(1, 3, 6.0), paid(1, 4, 99.0), paid(2, 2, 7.0), paid(2, 2, 0.5), paid(10, 1, 1.0)]
    found = research.forecast_backtest(spark.createDataFrame(assets, FII), spark.createDataFrame(payments, RENDIMENTO)).collect()
    assert sorted(tuple(r) for r in found) == [
        (runs[0], "AAAA11", dt.date(2026, 2, 1), 3.0, 4.0, 7.5),
        (runs[1], "AAAA11", dt.date(2026, 4, 1), 5.5, 6.0, 0.0),
    ]


def test_forecast_beats_the_last_payout(spark, sf001):
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")))
    forecast, last = q.forecast_backtest(spark, sf001).agg(error("forecast"), error("last_payout")).first()
    assert forecast < last


def test_no_rows(spark, sf0001):
    from fundlens.sources import tables as t

    empresa, provento, fii, rendimento = (getattr(t, n)(spark, sf0001).limit(0) for n in ("empresa", "provento", "fii", "rendimento"))
    for job in (research.balance_history, research.column_drift, research.share_class_gap):
        assert job(empresa).count() == 0
    assert research.dividend_coverage(empresa, provento).count() == research.sector_index(empresa, provento).count() == 0
    assert research.screen_changes(fii, rendimento).count() == research.forecast_backtest(fii, rendimento).count() == 0
    assert {tuple(r)[1:] for r in research.factor_backtest(empresa, provento).collect()} == {(0, 0, None, None, None)}
