"""Research over stored runs: what foretells returns, how sectors did, and what changed in figures, screens and the crawl itself.

Ranks and medians within a run come from distributed positions, so that a run
with many companies is no burden to one task.  Windows hold one row per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators import funds
from fundlens.operators.analytics import issuer_groups
from fundlens.operators.captures import latest_of
from fundlens.operators.history import _RUN_ROWS_SQL, DIVIDEND_KEY, TOTAL_RETURN_SQL, run_rows, total_return
from fundlens.session import materialize, run_date, with_position
from fundlens.sources.layout import COMPANY_FIELDS

SHEET_FIGURES = ["receitaliq", "ebit", "lucroliq", "patrimonioliq"]
MEASURES = (
    "pl pvp pebit psr pativos pcg pacliq dy evebitda evebit lpa vpa margbruta margebit margliq ebitativo "
    "roic roe liqcorr divbrutapat giroativos cresrec"
).split()


def run_steps(rows: DataFrame) -> DataFrame:
    """(run_from, run_to) of neighbouring runs among all those of ``rows``."""
    after = F.lead("run_from").over(Window.orderBy("run_from"))  # one row a run
    runs = rows.select(F.col("codigoexec").alias("run_from")).distinct()
    return runs.select("run_from", after.alias("run_to")).where("run_to IS NOT NULL")


def balance_history(empresa: DataFrame) -> DataFrame:
    """Each company's figures per balance sheet, growth since the sheet before, and which figures were restated later."""
    rows = run_rows(empresa.select("papel", "codigoexec", "id", "dtultimobalanco", *SHEET_FIGURES))
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("codigoexec"))).alias(c)
    restated = [F.when(F.min(c) != F.max(c), F.lit(c)) for c in SHEET_FIGURES]
    sheets = rows.groupBy("papel", "dtultimobalanco").agg(
        F.min("codigoexec").alias("first_run"), *map(newest, SHEET_FIGURES), F.array_compact(F.array(*restated)).alias("restated")
    )
    in_order = Window.partitionBy("papel").orderBy(F.col("dtultimobalanco").asc_nulls_last())

    def growth(c: str) -> Column:
        before = F.lag(c).over(in_order)
        return F.when((before > 0) & F.col("dtultimobalanco").isNotNull(), F.col(c) / before - 1)

    return sheets.select("*", growth("receitaliq").alias("revenue_growth"), growth("lucroliq").alias("profit_growth"))


def column_drift(empresa: DataFrame, min_keep: float = 0.5, max_factor: float = 10.0) -> DataFrame:
    """Per run and company column: how full it is and its median, against the run before.

    A column that lost more than ``1 - min_keep`` of its values, or whose median
    moved by more than ``max_factor``, has drifted: a page label or a unit changed.
    """
    kinds = {c: kind for c, kind, *_ in COMPANY_FIELDS if c not in ("id", "codigoexec")}
    full = lambda c: F.count(F.when(F.trim(F.regexp_replace(c, r"\s+", " ")) != "", 1) if kinds[c] == "string" else c)
    counts = empresa.groupBy("codigoexec").agg(F.count(F.lit(1)).alias("n"), *[full(c).alias(c) for c in kinds])
    per_column = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) / F.col("n")).alias("filled")) for c in kinds]))
    filled = counts.select("codigoexec", "n", per_column)

    numbers = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c, kind in kinds.items() if kind in ("double", "bigint")]
    values = empresa.select("codigoexec", F.inline(F.array(*numbers))).where("value IS NOT NULL")
    group = ["codigoexec", "column_name"]
    sizes = values.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    placed = with_position(values, [F.col("value")], within=group, kind="long")
    medians = placed.join(sizes, group).where("pos = (size + 1) div 2").select(*group, F.col("value").alias("median"))

    before = lambda c: F.lag(c).over(Window.partitionBy("column_name").orderBy("codigoexec"))
    rows = filled.join(medians, group, "left").select("*", before("filled").alias("prev_filled"), before("median").alias("prev_median"))
    now, then = F.abs("median"), F.abs("prev_median")
    moved = (now > 0) & (then > 0) & ((now > max_factor * then) | (then > max_factor * now))
    emptied = F.col("filled") < min_keep * F.col("prev_filled")
    drifted = F.coalesce(emptied, F.lit(False)) | F.coalesce(moved, F.lit(False))
    return rows.select(*group, "n", "filled", "prev_filled", "median", "prev_median", drifted.alias("drifted"))


def dividend_coverage(empresa: DataFrame, provento: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Whether the profit of each latest-run company covers its dividends of the last twelve months."""
    run = funds.latest_run(empresa)
    day = F.lit(as_of if as_of is not None else funds.as_of_default(run)).cast("date")
    companies = latest_of(funds.in_run(empresa, run).select("papel", "id", "setor", "lpa", "cotacao"), ["papel"], order="id")
    recent = provento.where((F.col("qntacoes") > 0) & (F.col("dtpgto") > F.add_months(day, -12)) & (F.col("dtpgto") <= day))
    paid = recent.select(*DIVIDEND_KEY).distinct().groupBy(F.col("papel").alias("id")).agg(F.sum(F.col("valor") / F.col("qntacoes")).alias("paid"))
    rows = companies.join(paid, "id", "left").withColumn("paid", F.coalesce("paid", F.lit(0.0)))
    enough = F.when(F.col("paid") == 0, True).when(F.col("lpa").isNotNull(), F.col("paid") - F.col("lpa") <= 1e-6 * F.col("paid"))
    return rows.select(
        "papel", "setor", "paid", "lpa",
        F.when(F.col("lpa") > 0, F.col("paid") / F.col("lpa")).alias("payout"),
        F.when(F.col("cotacao") > 0, 100 * F.col("paid") / F.col("cotacao")).alias("paid_yield"),
        enough.alias("covered"),
    )


def share_class_gap(empresa: DataFrame) -> DataFrame:
    """Price ratio between two share classes of an issuer in the latest run, against that pair's own past."""
    run = funds.latest_run(empresa)
    prices = run_rows(empresa.select("papel", "codigoexec", "id", "cotacao", "tipo")).where("cotacao > 0")
    prices = prices.join(issuer_groups(empresa).where("group_size > 1").select("papel", "group_id"), "papel")
    side = lambda s: prices.select("codigoexec", "group_id", *[F.col(c).alias(f"{c}_{s}") for c in ("papel", "tipo", "cotacao")])
    pairs = side("a").join(side("b"), ["codigoexec", "group_id"]).where("papel_a < papel_b")
    ratios = pairs.withColumn("ratio", F.col("cotacao_a") / F.col("cotacao_b"))
    latest = F.col("codigoexec") == F.lit(run)
    now = lambda c: F.max(F.when(latest, F.col(c))).alias(c)
    past = F.when(~latest, F.col("ratio"))
    gaps = ratios.groupBy("papel_a", "papel_b").agg(
        now("tipo_a"), now("tipo_b"), now("ratio"),
        F.count(past).alias("n_past"), F.avg(past).alias("mean_past"), F.stddev_samp(past).alias("std_past"),
    )
    z = F.when(F.col("std_past") >= 1e-9, (F.col("ratio") - F.col("mean_past")) / F.col("std_past"))
    return gaps.where("ratio IS NOT NULL").withColumn("z", z)


def step_returns(empresa: DataFrame, provento: DataFrame, columns: list[str]) -> DataFrame:
    """Total returns between neighbouring runs with ``columns`` of the company row at the start."""
    start = run_rows(empresa.select("papel", "codigoexec", "id", *columns)).drop("id").withColumnRenamed("codigoexec", "run_from")
    returns = total_return(empresa, provento).where("total_return IS NOT NULL").select("papel", "run_from", "run_to", F.col("total_return").alias("ret"))
    return returns.join(run_steps(empresa), ["run_from", "run_to"]).join(start, ["papel", "run_from"])


def sector_index(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    """Chained total return of each sector and of the whole market, from 100, weighted by market value.

    Market value is the issuer's, so its tickers of a step share it equally.
    """
    rows = step_returns(empresa, provento, ["setor", "valordemercado"]).where("valordemercado > 0")
    rows = materialize(rows.join(issuer_groups(empresa).select("papel", "group_id"), "papel"))
    tickers = rows.groupBy("run_to", "group_id").agg(F.count(F.lit(1)).alias("tickers"))
    weighted = rows.join(tickers, ["run_to", "group_id"]).withColumn("weight", F.col("valordemercado") / F.col("tickers"))
    sums = weighted.groupBy("setor", "run_from", "run_to").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("ret")).alias("gain")
    )
    level = lambda ret, *part: 100 * F.product(1 + ret).over(Window.partitionBy(*part).orderBy("run_to"))
    market = sums.groupBy("run_to").agg((F.sum("gain") / F.sum("weight")).alias("all")).select("run_to", level(F.col("all")).alias("market_level"))
    sectors = sums.withColumn("ret", F.col("gain") / F.col("weight")).withColumn("level", level(F.col("ret"), "setor"))
    return sectors.join(market, "run_to").select("setor", "run_from", "run_to", "n", "ret", "level", "market_level")


def factor_backtest(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    """How well each company measure foretold returns until the next run: rank correlations over all runs."""
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    seen = step_returns(empresa, provento, MEASURES).select("papel", "run_from", F.round("ret", 9).alias("ret"), F.inline(measures))
    seen = materialize(seen.where("value IS NOT NULL"))
    group = ["run_from", "measure"]

    def ranked(rows: DataFrame, column: str) -> DataFrame:
        """Rows with the rank of ``column``, equal values sharing the mean of theirs."""
        placed = with_position(rows.select(*group, column), [F.col(column)], within=group, kind="long")
        ranks = placed.groupBy(*group, column).agg(F.avg("pos").alias(f"{column}_rank"))
        return rows.join(ranks, [*group, column])

    both = ranked(ranked(seen, "value"), "ret")
    varied = (F.min("value") < F.max("value")) & (F.min("ret") < F.max("ret"))
    correlation = F.try_divide(F.covar_pop("value_rank", "ret_rank"), F.stddev_pop("value_rank") * F.stddev_pop("ret_rank"))
    per_run = both.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.when(varied, correlation).alias("ic"))
    found = per_run.groupBy("measure").agg(
        F.sum("n").alias("n"), F.count("ic").alias("n_runs"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("std_ic"),
        F.avg((F.col("ic") > 1e-9).cast("double")).alias("hit_rate"),
    )
    every = empresa.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    return every.join(found, "measure", "left").fillna(0, ["n", "n_runs"])


def screen_changes(assets: DataFrame, payments: DataFrame, **params) -> DataFrame:
    """Funds that entered or left the income screen since the run before, and the conditions that kept them out.

    ``params`` are the screen's own, as in :func:`fundlens.operators.funds.screen_by_run`.
    """
    screen = {
        "min_yield": funds.DEFAULT_MIN_YIELD, "max_spread": funds.DEFAULT_MAX_SPREAD, "months": funds.DEFAULT_MONTHS,
        "exclude_tipo": funds.DEFAULT_EXCLUDE_TIPO, "exclude_subtipo": funds.DEFAULT_EXCLUDE_SUBTIPO,
    } | params
    conditions = funds.screen_conditions(run_date(F.col("codigoexec")), **screen)
    failed = F.array_compact(F.array(*[F.when(~passed, F.lit(name)) for name, passed in conditions]))
    rows = assets.join(funds.payment_metrics(assets, payments), "id", "left").select("codigoexec", "codigo", "id", "dya", failed.alias("failed"))
    state = rows.groupBy("codigoexec", "codigo").agg(
        F.max(F.size("failed") == 0).alias("listed"), F.max_by(F.struct("failed", "dya"), "id").alias("row")
    ).select("codigoexec", "codigo", F.struct("listed", "row.failed", "row.dya").alias("state"))
    steps, nothing = run_steps(assets), F.lit(None).cast(state.schema["state"].dataType)
    later = state.join(steps, F.col("codigoexec") == F.col("run_to")).select("run_to", "codigo", nothing.alias("old"), F.col("state").alias("new"))
    earlier = state.join(steps, F.col("codigoexec") == F.col("run_from")).select("run_to", "codigo", F.col("state").alias("old"), nothing.alias("new"))
    both = later.union(earlier).groupBy(F.col("run_to").alias("codigoexec"), "codigo").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    was, is_in = (F.coalesce(f"{side}.listed", F.lit(False)) for side in ("old", "new"))
    reasons = F.when(is_in, F.col("old.failed")).otherwise(F.col("new.failed"))
    return both.where(was != is_in).select(
        "codigoexec", "codigo", F.when(is_in, "entered").otherwise("left").alias("change"),
        F.coalesce(reasons, F.array(F.lit("absent"))).alias("reasons"),
        F.col("old.dya").alias("dya_from"), F.col("new.dya").alias("dya_to"),
    )


def forecast_backtest(assets: DataFrame, payments: DataFrame, months: int = 6) -> DataFrame:
    """What each run would have forecast for the next month's payout of every fund, and what the fund then paid.

    The forecast is the median of the fund's last ``months`` payouts known to
    the run, or 0 if it had stopped paying for that long.  What was paid is
    read from the fund's newest row, once its run is past the month.
    """
    rows = latest_of(assets.select("codigoexec", "codigo", "id"), ["codigoexec", "codigo"], order="id")
    newest = rows.groupBy("codigo").agg(F.max_by(F.struct("codigoexec", "id"), "codigoexec").alias("newest"))
    target = F.add_months(F.trunc(run_date(F.col("codigoexec")), "month"), 1)
    known = rows.join(newest, "codigo").withColumn("target_month", target)
    known = known.where(run_date(F.col("newest.codigoexec")) > F.last_day("target_month"))
    paid = payments.where("rendimento IS NOT NULL AND dtpagamento IS NOT NULL").distinct()
    monthly = materialize(paid.groupBy(F.col("fii").alias("id"), F.trunc("dtpagamento", "month").alias("month")).agg(F.sum("rendimento").alias("payout")))
    age = F.months_between("target_month", "month")
    recent = F.when(age <= months, F.col("payout"))
    forecasts = known.join(monthly, "id").where("month < target_month").groupBy("codigoexec", "codigo", "target_month", "newest").agg(
        F.coalesce(F.median(recent), F.lit(0.0)).alias("forecast"), F.max_by("payout", "month").alias("last_payout")
    )
    actual = monthly.select(F.col("id").alias("newest_id"), F.col("month").alias("target_month"), F.col("payout").alias("actual"))
    out = forecasts.withColumn("newest_id", F.col("newest.id")).join(actual, ["newest_id", "target_month"], "left")
    return out.select("codigoexec", "codigo", "target_month", "forecast", "last_payout", F.coalesce("actual", F.lit(0.0)).alias("actual"))


# Reference SQL (DuckDB) over empresa, provento, fii and rendimento.
BALANCE_HISTORY_SQL = f"""
WITH s AS (
  SELECT papel, dtultimobalanco, min(codigoexec) AS first_run,
         {", ".join(f"arg_max({c}, codigoexec) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in SHEET_FIGURES)},
         list_filter([{", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in SHEET_FIGURES)}], lambda x: x IS NOT NULL) AS restated
  FROM ({_RUN_ROWS_SQL}) GROUP BY papel, dtultimobalanco),
p AS (SELECT *, lag(receitaliq) OVER w AS r, lag(lucroliq) OVER w AS l FROM s
      WINDOW w AS (PARTITION BY papel ORDER BY dtultimobalanco NULLS LAST))
SELECT papel, dtultimobalanco, first_run, {", ".join(SHEET_FIGURES)}, restated,
       CASE WHEN r > 0 AND dtultimobalanco IS NOT NULL THEN receitaliq / r - 1 END AS revenue_growth,
       CASE WHEN l > 0 AND dtultimobalanco IS NOT NULL THEN lucroliq / l - 1 END AS profit_growth
FROM p
"""


def _column_sql(column: str, kind: str) -> str:
    filled = f"count(*) FILTER (WHERE trim(regexp_replace({column}, '\\s+', ' ', 'g')) <> '')" if kind == "string" else f"count({column})"
    median = f"quantile_disc(CAST({column} AS DOUBLE), 0.5)" if kind in ("double", "bigint") else "NULL"
    return f"SELECT codigoexec, '{column}' AS column_name, count(*) AS n, {filled} / count(*) AS filled, CAST({median} AS DOUBLE) AS median FROM empresa GROUP BY codigoexec"


COLUMN_DRIFT_SQL = f"""
WITH c AS ({" UNION ALL ".join(_column_sql(c, kind) for c, kind, *_ in COMPANY_FIELDS if c not in ("id", "codigoexec"))}),
p AS (SELECT *, lag(filled) OVER w AS prev_filled, lag(median) OVER w AS prev_median FROM c
      WINDOW w AS (PARTITION BY column_name ORDER BY codigoexec))
SELECT codigoexec, column_name, n, filled, prev_filled, median, prev_median,
       coalesce(filled < 0.5 * prev_filled, false) OR coalesce(median <> 0 AND prev_median <> 0
         AND greatest(abs(median), abs(prev_median)) > 10 * least(abs(median), abs(prev_median)), false) AS drifted
FROM p
"""

DIVIDEND_COVERAGE_SQL = f"""
WITH run AS (SELECT max(codigoexec) AS r, CAST(substr(max(codigoexec), 1, 10) AS DATE) AS d FROM empresa),
e AS (SELECT * FROM ({_RUN_ROWS_SQL}) WHERE codigoexec = (SELECT r FROM run)),
v AS (SELECT DISTINCT papel, dtpgto, valor, tipo, qntacoes FROM provento
      WHERE qntacoes > 0 AND dtpgto > CAST((SELECT d FROM run) - INTERVAL 12 MONTH AS DATE) AND dtpgto <= (SELECT d FROM run)),
s AS (SELECT e.papel, e.setor, e.lpa, e.cotacao, coalesce(sum(v.valor / v.qntacoes), 0.0) AS paid
      FROM e LEFT JOIN v ON v.papel = e.id GROUP BY ALL)
SELECT papel, setor, paid, lpa, CASE WHEN lpa > 0 THEN paid / lpa END AS payout,
       CASE WHEN cotacao > 0 THEN 100 * paid / cotacao END AS paid_yield,
       CASE WHEN paid = 0 THEN true WHEN lpa IS NOT NULL THEN paid - lpa <= 0.000001 * paid END AS covered
FROM s
"""

_ISSUERS_SQL = r"""
  WITH RECURSIVE names AS (SELECT DISTINCT papel, upper(trim(regexp_replace(razaosocial, '\s+', ' ', 'g'))) AS name FROM empresa),
  links AS (SELECT DISTINCT x.papel AS a, y.papel AS b FROM names x JOIN names y ON x.name = y.name OR x.papel = y.papel),
  reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
  SELECT a AS papel, min(b) AS group_id FROM reached GROUP BY a
"""

SHARE_CLASS_GAP_SQL = f"""
WITH p AS (SELECT r.papel, r.codigoexec, r.tipo, r.cotacao, g.group_id FROM ({_RUN_ROWS_SQL}) r JOIN ({_ISSUERS_SQL}) g USING (papel) WHERE r.cotacao > 0),
q AS (SELECT a.codigoexec, a.papel AS papel_a, b.papel AS papel_b, a.tipo AS tipo_a, b.tipo AS tipo_b, a.cotacao / b.cotacao AS ratio
      FROM p a JOIN p b ON a.codigoexec = b.codigoexec AND a.group_id = b.group_id AND a.papel < b.papel),
n AS (SELECT * FROM q WHERE codigoexec = (SELECT max(codigoexec) FROM empresa)),
s AS (SELECT n.papel_a, n.papel_b, n.tipo_a, n.tipo_b, n.ratio, count(o.ratio) AS n_past, avg(o.ratio) AS mean_past, stddev_samp(o.ratio) AS std_past
      FROM n LEFT JOIN q o ON o.papel_a = n.papel_a AND o.papel_b = n.papel_b AND o.codigoexec < n.codigoexec GROUP BY ALL)
SELECT *, CASE WHEN std_past >= 0.000000001 THEN (ratio - mean_past) / std_past END AS z FROM s
"""

_STEP_RETURNS_SQL = f"""
  SELECT t.run_from, t.run_to, t.total_return AS ret, r.*
  FROM ({TOTAL_RETURN_SQL}) t
  JOIN (SELECT codigoexec AS run_from, lead(codigoexec) OVER (ORDER BY codigoexec) AS run_to
        FROM (SELECT DISTINCT codigoexec FROM empresa)) c ON c.run_from = t.run_from AND c.run_to = t.run_to
  JOIN ({_RUN_ROWS_SQL}) r ON r.papel = t.papel AND r.codigoexec = t.run_from
  WHERE t.total_return IS NOT NULL
"""

SECTOR_INDEX_SQL = f"""
WITH o AS (SELECT s.setor, s.run_from, s.run_to, s.ret, s.valordemercado / count(*) OVER (PARTITION BY s.run_to, g.group_id) AS weight
           FROM ({_STEP_RETURNS_SQL}) s JOIN ({_ISSUERS_SQL}) g ON g.papel = s.papel WHERE s.valordemercado > 0),
m AS (SELECT run_to, sum(weight * ret) / sum(weight) AS ret FROM o GROUP BY run_to),
l AS (SELECT run_to, 100 * product(1 + ret) OVER (ORDER BY run_to) AS market_level FROM m),
s AS (SELECT setor, run_from, run_to, count(*) AS n, sum(weight * ret) / sum(weight) AS ret FROM o GROUP BY ALL)
SELECT s.setor, s.run_from, s.run_to, s.n, s.ret,
       100 * product(1 + s.ret) OVER (PARTITION BY s.setor ORDER BY s.run_to) AS level, l.market_level
FROM s JOIN l USING (run_to)
"""

FACTOR_BACKTEST_SQL = f"""
WITH o AS MATERIALIZED ({_STEP_RETURNS_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, run_from, {m} AS value, round(ret, 9) AS ret FROM o WHERE {m} IS NOT NULL" for m in MEASURES)}),
k AS (SELECT *, rank() OVER (PARTITION BY measure, run_from ORDER BY value) + (count(*) OVER (PARTITION BY measure, run_from, value) - 1) / 2 AS a,
             rank() OVER (PARTITION BY measure, run_from ORDER BY ret) + (count(*) OVER (PARTITION BY measure, run_from, ret) - 1) / 2 AS b FROM v),
i AS (SELECT measure, run_from, count(*) AS n, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS ic FROM k GROUP BY ALL)
SELECT measure, CAST(coalesce(sum(n), 0) AS BIGINT) AS n, count(ic) AS n_runs, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic,
       avg(CASE WHEN ic IS NOT NULL THEN CAST(ic > 0.000000001 AS INTEGER) END) AS hit_rate
FROM (SELECT unnest({MEASURES}) AS measure) LEFT JOIN i USING (measure) GROUP BY measure
"""

SCREEN_CHANGES_SQL = f"""
WITH m AS ({funds.PAYMENT_METRICS_SQL}),
f AS (SELECT f.codigoexec, f.codigo, f.id, m.dya, list_filter([
        CASE WHEN NOT coalesce(f.tipo <> 'papel', false) THEN 'tipo' END,
        CASE WHEN NOT coalesce(f.subtipo <> 'desenvolvimento', false) THEN 'subtipo' END,
        CASE WHEN NOT coalesce(m.mdtpgto > CAST(CAST(substr(f.codigoexec, 1, 10) AS DATE) - INTERVAL 10 MONTH AS DATE), false) THEN 'recency' END,
        CASE WHEN NOT coalesce(m.dya >= 7, false) THEN 'min_yield' END,
        CASE WHEN NOT coalesce(m.ma < 0.35, false) THEN 'upward_spread' END,
        CASE WHEN NOT coalesce(m.mi < 0.35, false) THEN 'downward_spread' END], lambda x: x IS NOT NULL) AS failed
      FROM fii f LEFT JOIN m ON m.id = f.id),
s AS (SELECT *, bool_or(len(failed) = 0) OVER w AS listed, row_number() OVER (PARTITION BY codigoexec, codigo ORDER BY id DESC) AS rk FROM f WINDOW w AS (PARTITION BY codigoexec, codigo)),
t AS (SELECT * FROM s WHERE rk = 1),
c AS (SELECT codigoexec AS run_from, lead(codigoexec) OVER (ORDER BY codigoexec) AS run_to FROM (SELECT DISTINCT codigoexec FROM fii))
SELECT c.run_to AS codigoexec, x.codigo, 'entered' AS change, coalesce(o.failed, ['absent']) AS reasons, o.dya AS dya_from, x.dya AS dya_to
FROM c JOIN t x ON x.codigoexec = c.run_to LEFT JOIN t o ON o.codigoexec = c.run_from AND o.codigo = x.codigo
WHERE x.listed AND NOT coalesce(o.listed, false)
UNION ALL
SELECT c.run_to, x.codigo, 'left', coalesce(o.failed, ['absent']), x.dya, o.dya
FROM c JOIN t x ON x.codigoexec = c.run_from LEFT JOIN t o ON o.codigoexec = c.run_to AND o.codigo = x.codigo
WHERE c.run_to IS NOT NULL AND x.listed AND NOT coalesce(o.listed, false)
"""
