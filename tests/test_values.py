"""Value cleaning: integers, Brazilian decimals, dates and display rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.functions import values
from fundlens.functions.values import (
    canonical_kind,
    canonical_label_text,
    parse_date,
    parse_decimal,
    parse_integer,
    round_display,
)
from fundlens.operators import records

MALFORMED = "malformed"


def _run(spark, parser, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    value, bad = parser(F.col("raw"))
    return [(r["v"], r["b"]) for r in df.select(value.alias("v"), bad.alias("b")).collect()]


def _check(spark, parser, cases):
    got = _run(spark, parser, [c[0] for c in cases])
    for (raw, want), (value, bad) in zip(cases, got):
        if want == MALFORMED:
            assert value is None and bad, raw
        else:
            assert value == want and not bad, (raw, value)


def test_integers(spark):
    _check(spark, parse_integer, [
        ("1.234.567", 1234567), ("-1.200", -1200), (" 12 ", 12), ("+7", 7),
        ("-", MALFORMED), ("", MALFORMED), ("1,5", MALFORMED), ("1 000", MALFORMED),
        ("9.223.372.036.854.775.808", MALFORMED), ("1_000", MALFORMED), ("١٢", MALFORMED),
    ])


def test_decimals(spark):
    _check(spark, parse_decimal, [
        ("R$ 1.234,56", 1234.56), ("-0,5", -0.5), ("7,5%", 7.5), ("1.5", 15.0),
        ("1e3", 1000.0), (",5", 0.5), ("+5,", 5.0), ("1,5 B", 1500000000.0),
        ("R$ 2,5M", 2500000.0), ("", MALFORMED), ("1,5b", MALFORMED), ("1,5 Bi", MALFORMED),
        ("3K", MALFORMED), ("1d", MALFORMED), ("1,2,3", MALFORMED), ("nan", MALFORMED),
        ("inf", MALFORMED), ("1e400", MALFORMED), ("1_0", MALFORMED), ("12 000", 12000.0),
    ])


def test_decimal_dash_is_missing(spark):
    assert _run(spark, parse_decimal, ["-", "-%", "R$ -", None]) == [(None, False)] * 4


def test_dates(spark):
    _check(spark, parse_date, [
        ("05/03/2020", dt.date(2020, 3, 5)), ("5/3/2020", dt.date(2020, 3, 5)),
        ("31/02/2020", MALFORMED), ("05/03/20", MALFORMED), ("05/03/0000", MALFORMED),
        ("-", MALFORMED), ("", MALFORMED), ("005/03/2020", MALFORMED),
        ("5/003/2020", MALFORMED), ("05/03/+12020", MALFORMED), (" 05/03/2020", MALFORMED),
    ])


def test_null_is_missing_not_malformed(spark):
    for parser in (parse_integer, parse_decimal, parse_date):
        assert _run(spark, parser, [None]) == [(None, False)]


@pytest.mark.parametrize(
    "value, want",
    [(1.005, 1.01), (0.125, 0.13), (-0.125, -0.13), (1e27, 1e27), (2.675, 2.68), (None, None)],
)
def test_display_rounding(spark, value, want):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_display("x")).first()[0] == want


def test_canonical_labels():
    assert canonical_label_text("Cotação") == "cotacao"
    assert canonical_label_text("Nro. Ações") == "nro.acoes"
    assert canonical_label_text("Cres. Rec (5a)") == "cres.rec(5a)"
    assert canonical_label_text("Nº") == "no"
    assert canonical_label_text("a b") == "a b"
    assert canonical_label_text("COTAÇÃO") == canonical_label_text("cotacao")


def test_canonical_kind(spark):
    df = spark.createDataFrame([("JRS CAP PRÓPRIO",), ("jrs cap proprio",)], "k string")
    got = [r[0] for r in df.select(canonical_kind("k")).collect()]
    assert got == ["jrscappróprio", "jrscapproprio"]


def test_array_elements_are_parsed_once_and_alike(spark, capsys):
    texts = ["1.234,56", "R$ 7,5%", "3,12 B", "2 M", "-", "", " 12 ", "1e400", "NaN", "x", "1/2/2024", "31/02/2024", "9" * 30, "-1.200", None]
    rows = spark.createDataFrame([(t,) for t in texts], "raw string")
    for parser, element in (
        (values.parse_integer, values.integer_element),
        (values.parse_decimal, values.decimal_element),
        (values.parse_date, values.date_element),
    ):
        value, bad = parser("raw")
        got = rows.select(value.alias("value"), bad.alias("bad"), F.transform(F.array("raw"), element)[0].alias("e"))
        assert all((r.value, bool(r.bad)) == (r.e.value, bool(r.e.bad)) for r in got.collect())
    capsys.readouterr()
    spark.createDataFrame([([["1/2/2024", "1,5", "JCP", "1"]],)], "r array<array<string>>").select(records._dividend_cells(F.col("r"))).explain()
    assert capsys.readouterr().out.count("[1], ,. %, .") == 1
