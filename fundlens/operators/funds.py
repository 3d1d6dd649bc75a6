"""Fund reports: payout metrics, the income screen and the category summaries.

*Assets* are snapshots ``(id, codigoexec, codigo, tipo, subtipo, cotacao, dy,
pvpa, url, notas)``; *payments* are ``(fii, dtpagamento, rendimento)`` rows
pointing at an asset id.  The stored ``fii``/``rendimento`` tables have this
shape, and :mod:`fundlens.operators.adapter` presents crawled companies and
dividends in it, so every report runs on both.

The payment table is by far the largest, and one snapshot may hold a tenth of
it.  Reports on one run first drop other runs' payments where they lie; what is
left is summed per snapshot, so the partial aggregate collapses that hot key
before any shuffle, and the join that follows is one row per asset.  The sums
can also be kept and added to as payments arrive (``plans.totals``), so that a
report reads only those of its run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.values import round_display
from fundlens.session import materialize, run_date, with_position

DEFAULT_MIN_YIELD = 7.0
DEFAULT_MAX_SPREAD = 0.35
DEFAULT_MONTHS = 10
# Category exclusions of the fund screen: type 'papel' (paper funds) and
# subtype 'desenvolvimento' (development funds).
DEFAULT_EXCLUDE_TIPO = ("papel",)
DEFAULT_EXCLUDE_SUBTIPO = ("desenvolvimento",)


def latest_run(df: DataFrame, column: str = "codigoexec") -> str | None:
    """Greatest run id (binary text order) of ``df``; None when empty."""
    return df.agg(F.max(column)).first()[0]


def as_of_default(run: str | None) -> dt.date | None:
    return dt.date.fromisoformat(run[:10]) if run else None


def in_run(df: DataFrame, run: str | None, column: str = "codigoexec") -> DataFrame:
    """Rows of one run; the literal filter reaches the scan and its partitions."""
    if run is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(run))


def of_snapshots(payments: DataFrame, assets: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The payments of ``assets``, dropped where they lie.

    The assets' ids are sent to the payments if there are at most ``most``;
    beyond that all payments pass, and the aggregation that follows leaves one
    row of each snapshot for the join with the assets to drop.
    """
    ids = assets.select(F.col("id").alias("fii"))
    if ids.limit(most + 1).count() > most:
        return payments
    return payments.join(F.broadcast(ids), "fii", "left_semi")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per snapshot (``fii``) what its metrics are made of; totals of parts add up with :func:`added_totals`."""
    return payments.groupBy("fii").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rendimento").alias("n_paid"),
        F.sum("rendimento").alias("total"),
        F.max("rendimento").alias("highest"),
        F.min("rendimento").alias("lowest"),
        F.max("dtpagamento").alias("mdtpgto"),
    )


def added_totals(parts: DataFrame) -> DataFrame:
    """Totals of several parts of the payments as one row per snapshot."""
    return parts.groupBy("fii").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_paid", "total")],
        F.max("highest").alias("highest"), F.min("lowest").alias("lowest"), F.max("mdtpgto").alias("mdtpgto"),
    )


def payment_metrics(assets: DataFrame, payments: DataFrame) -> DataFrame:
    """Per asset with payments: n, dya, ma, mi and mdtpgto over all its payments.

    dya = 100 x sum(payment / price), null when the price is 0 or null;
    ma = (max - mean) / mean and mi = (mean - min) / mean, null when the mean
    is 0; mdtpgto = latest payment date.  Nothing is annualised.
    """
    return metrics_of_totals(assets, payment_totals(payments))


def metrics_of_totals(assets: DataFrame, totals: DataFrame) -> DataFrame:
    """As :func:`payment_metrics`, from payment totals."""
    priced = assets.select("id", "cotacao").join(totals, assets["id"] == totals["fii"], "inner")
    mean = F.col("total") / F.col("n_paid")
    price_ok = F.col("cotacao").isNotNull() & (F.col("cotacao") != 0)
    mean_ok = (F.col("n_paid") > 0) & (mean != 0)
    return priced.select(
        "id",
        "n",
        F.when(price_ok, F.lit(100.0) * (F.col("total") / F.col("cotacao"))).alias("dya"),
        F.when(mean_ok, (F.col("highest") - mean) / mean).alias("ma"),
        F.when(mean_ok, (mean - F.col("lowest")) / mean).alias("mi"),
        "mdtpgto",
    )


def _not_listed(col: Column, excluded) -> Column:
    cond = col.isNotNull()
    if excluded:
        cond = cond & ~col.isin(*excluded)
    return F.coalesce(cond, F.lit(False))


def screen_conditions(
    as_of: Column,
    min_yield: float,
    max_spread: float,
    months: int,
    exclude_tipo,
    exclude_subtipo,
) -> list[tuple[str, Column]]:
    """The six screen predicates in order, each null-safe (null fails)."""

    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return [
        ("tipo", _not_listed(F.col("tipo"), exclude_tipo)),
        ("subtipo", _not_listed(F.col("subtipo"), exclude_subtipo)),
        ("recency", ok(F.col("mdtpgto") > F.add_months(as_of, -months))),
        ("min_yield", ok(F.col("dya") >= F.lit(min_yield))),
        ("upward_spread", ok(F.col("ma") < F.lit(max_spread))),
        ("downward_spread", ok(F.col("mi") < F.lit(max_spread))),
    ]


def screen_order() -> list[Column]:
    """Unrounded price to book ascending (nulls last), then quoted yield
    descending (nulls first), code and id."""
    return [
        F.col("pvpa").asc_nulls_last(),
        F.col("dy").desc_nulls_first(),
        F.col("codigo").asc(),
        F.col("id").asc(),
    ]


def _screen_rows(
    assets: DataFrame,
    payments: DataFrame,
    run: str | None,
    as_of,
    min_yield: float,
    max_spread: float,
    months: int,
    exclude_tipo,
    exclude_subtipo,
    metrics: DataFrame | None = None,
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    run = run if run is not None else latest_run(assets)
    as_of = as_of if as_of is not None else as_of_default(run)
    a = in_run(assets, run)
    if metrics is None:
        metrics = payment_metrics(a, of_snapshots(payments, a))
    rows = a.join(metrics, "id", "left")
    conds = screen_conditions(
        F.lit(as_of).cast("date"), min_yield, max_spread, months, exclude_tipo, exclude_subtipo
    )
    return rows, conds


def income_screen(
    assets: DataFrame,
    payments: DataFrame,
    run: str | None = None,
    as_of=None,
    min_yield: float = DEFAULT_MIN_YIELD,
    max_spread: float = DEFAULT_MAX_SPREAD,
    months: int = DEFAULT_MONTHS,
    exclude_tipo=DEFAULT_EXCLUDE_TIPO,
    exclude_subtipo=DEFAULT_EXCLUDE_SUBTIPO,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Latest-run assets with high, steady and recent payouts, cheapest first.

    ``pos`` orders by unrounded price to book (nulls last), then quoted yield
    descending (nulls first), code and id; dy, dya and pvpa are shown rounded.
    """
    rows, conds = _screen_rows(
        assets, payments, run, as_of, min_yield, max_spread, months,
        exclude_tipo, exclude_subtipo, metrics,
    )
    passing = rows
    for _, cond in conds:
        passing = passing.where(cond)
    ranked = with_position(passing, screen_order())
    return ranked.select(
        "pos", "codigo", "tipo", "subtipo",
        round_display("dy").alias("dy"),
        round_display("dya").alias("dya"),
        round_display("pvpa").alias("pvpa"),
        "url", "notas",
    )


def screen_funnel(
    assets: DataFrame,
    payments: DataFrame,
    run: str | None = None,
    as_of=None,
    min_yield: float = DEFAULT_MIN_YIELD,
    max_spread: float = DEFAULT_MAX_SPREAD,
    months: int = DEFAULT_MONTHS,
    exclude_tipo=DEFAULT_EXCLUDE_TIPO,
    exclude_subtipo=DEFAULT_EXCLUDE_SUBTIPO,
) -> DataFrame:
    """How many latest-run assets each screen condition removes.

    One aggregation pass: per condition, rows failing it alone and rows
    passing it and every earlier one; step 7 'all' is the screen's count.
    """
    rows, conds = _screen_rows(
        assets, payments, run, as_of, min_yield, max_spread, months,
        exclude_tipo, exclude_subtipo,
    )
    aggs = []
    so_far = F.lit(True)
    for i, (_, cond) in enumerate(conds):
        so_far = so_far & cond
        aggs.append(F.count(F.when(~cond, 1)).alias(f"f{i}"))
        aggs.append(F.count(F.when(so_far, 1)).alias(f"r{i}"))
    counts = rows.agg(*aggs)
    steps = [
        F.struct(
            F.lit(i + 1).alias("step"), F.lit(name).alias("predicate"),
            F.col(f"f{i}").alias("failing"), F.col(f"r{i}").alias("remaining"),
        )
        for i, (name, _) in enumerate(conds)
    ]
    last = len(conds) - 1
    steps.append(
        F.struct(
            F.lit(len(conds) + 1).alias("step"), F.lit("all").alias("predicate"),
            F.lit(None).cast("bigint").alias("failing"), F.col(f"r{last}").alias("remaining"),
        )
    )
    return counts.select(F.inline(F.array(*steps))).select(
        F.col("step").cast("int"), "predicate",
        F.col("failing").cast("bigint"), F.col("remaining").cast("bigint"),
    )


def screen_by_run(
    assets: DataFrame,
    payments: DataFrame,
    min_yield: float = DEFAULT_MIN_YIELD,
    max_spread: float = DEFAULT_MAX_SPREAD,
    months: int = DEFAULT_MONTHS,
    exclude_tipo=DEFAULT_EXCLUDE_TIPO,
    exclude_subtipo=DEFAULT_EXCLUDE_SUBTIPO,
) -> DataFrame:
    """The screen replayed for every run as if it were the latest.

    All runs in one plan: each snapshot's metrics use its own payments, the
    as-of date is its run's date, and positions restart per run.
    """
    metrics = payment_metrics(assets, payments)
    rows = assets.join(metrics, "id", "left")
    conds = screen_conditions(
        run_date(F.col("codigoexec")), min_yield, max_spread, months,
        exclude_tipo, exclude_subtipo,
    )
    for _, cond in conds:
        rows = rows.where(cond)
    ranked = with_position(rows, screen_order(), within=["codigoexec"])
    return ranked.select(
        "codigoexec", "pos", "codigo",
        round_display("dy").alias("dy"),
        round_display("dya").alias("dya"),
        round_display("pvpa").alias("pvpa"),
    )


def screen_backtest(assets: DataFrame, payments: DataFrame, **params) -> DataFrame:
    """What each run's screen picks earned until the next run, against all funds.

    A fund's return is its price change plus the payouts between both runs,
    over the first price; funds without both prices have none.  ``growth``
    compounds the picks' mean returns.
    """
    from pyspark.sql import Window

    in_order = Window.orderBy("run_from")  # one row a run
    runs = assets.select(F.col("codigoexec").alias("run_from")).distinct()
    runs = runs.withColumn("run_to", F.lead("run_from").over(in_order)).where(F.col("run_to").isNotNull())
    newest = F.max_by(F.struct("id", "cotacao"), "id").alias("row")
    prices = assets.groupBy("codigoexec", "codigo").agg(newest).select("codigoexec", "codigo", "row.*")
    before = prices.select(F.col("codigoexec").alias("run_from"), "codigo", F.col("cotacao").alias("price"))
    after = prices.select(F.col("codigoexec").alias("run_to"), "codigo", "id", F.col("cotacao").alias("next_price"))
    funds = before.join(runs, "run_from").join(after, ["run_to", "codigo"]).where("price > 0 AND next_price > 0")
    paid = payments.where(F.col("rendimento").isNotNull()).select(F.col("fii").alias("id"), "dtpagamento", "rendimento").distinct()
    between = (F.col("dtpagamento") > run_date(F.col("run_from"))) & (F.col("dtpagamento") <= run_date(F.col("run_to")))
    payouts = paid.join(funds.select("id", "run_from", "run_to"), "id").where(between).groupBy("id").agg(F.sum("rendimento").alias("paid"))
    gain = (F.col("next_price") + F.coalesce("paid", F.lit(0.0)) - F.col("price")) / F.col("price")
    returns = funds.join(payouts, "id", "left").select("run_from", "codigo", gain.alias("gain"))
    picks = screen_by_run(assets, payments, **params).select(F.col("codigoexec").alias("run_from"), "codigo").distinct()
    picked = picks.join(returns, ["run_from", "codigo"], "left").groupBy("run_from").agg(
        F.count(F.lit(1)).alias("n_picks"), F.count("gain").alias("n_priced"), F.avg("gain").alias("pick_return")
    )
    everyone = returns.groupBy("run_from").agg(F.avg("gain").alias("all_return"))
    rows = runs.join(picked, "run_from", "left").join(everyone, "run_from", "left").fillna(0, ["n_picks", "n_priced"])
    growth = F.product(1 + F.coalesce("pick_return", F.lit(0.0))).over(in_order)
    return rows.select("run_from", "run_to", "n_picks", "n_priced", "pick_return", "all_return", growth.alias("growth"))


def subtype_summary(
    assets: DataFrame,
    payments: DataFrame,
    run: str | None = None,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Per (type, subtype) of a run: count and rounded mean dy, dya and pvpa.

    Type is grouped on but not output, so a subtype under two types gives two
    rows.  Assets without payments, or priced 0, count in ``c`` only.
    """
    run = run if run is not None else latest_run(assets)
    a = in_run(assets, run)
    if metrics is None:
        metrics = payment_metrics(a, of_snapshots(payments, a))
    rows = a.join(metrics.select("id", "dya"), "id", "left")
    groups = rows.groupBy("tipo", "subtipo").agg(
        F.count(F.lit(1)).alias("c"),
        F.avg("dy").alias("avg_dy"),
        F.avg("dya").alias("avg_dya"),
        F.avg("pvpa").alias("avg_pvpa"),
    )
    order = [
        F.col("c").desc(),
        F.col("tipo").asc_nulls_last(),
        F.col("subtipo").asc_nulls_last(),
    ]
    return with_position(groups, order).select(
        "pos", "subtipo", "c",
        round_display("avg_dy").alias("avg_dy"),
        round_display("avg_dya").alias("avg_dya"),
        round_display("avg_pvpa").alias("avg_pvpa"),
    )


def type_counts(assets: DataFrame, run: str | None = None) -> DataFrame:
    run = run if run is not None else latest_run(assets)
    groups = in_run(assets, run).groupBy("tipo").agg(F.count(F.lit(1)).alias("c"))
    order = [F.col("c").desc(), F.col("tipo").asc_nulls_last()]
    return with_position(groups, order).select("pos", "tipo", "c")


def error_digest(errors: DataFrame, run: str | None) -> DataFrame:
    """Per message of one run: count and the space-joined sorted tickers."""
    groups = in_run(errors, run).groupBy("msg").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.sort_array(F.collect_list("papel")), " ").alias("tickers"),
    )
    return with_position(groups, [F.col("msg").asc()]).select("pos", "msg", "n", "tickers")


def latest_run_assets(assets: DataFrame) -> DataFrame:
    return in_run(assets, latest_run(assets))


def trailing_yield(assets: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Latest-run assets: payouts of the trailing twelve months over price."""
    run = latest_run(assets)
    as_of = as_of if as_of is not None else as_of_default(run)
    a = in_run(assets, run).where(F.col("cotacao") > 0)
    day = F.lit(as_of).cast("date")
    window = (F.col("dtpagamento") > F.add_months(day, -12)) & (F.col("dtpagamento") <= day)
    per_asset = of_snapshots(payments, a).where(window).groupBy("fii").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rendimento").alias("ttm")
    )
    out = a.join(per_asset, a["id"] == per_asset["fii"], "inner")
    return out.select(
        "id", "codigo", "n", "ttm",
        (F.lit(100.0) * F.col("ttm") / F.col("cotacao")).alias("ttm_yield"),
    )


def yield_gap(assets: DataFrame, payments: DataFrame) -> DataFrame:
    """Quoted yield against the yield computed from stored payments."""
    a = latest_run_assets(assets)
    m = payment_metrics(a, of_snapshots(payments, a))
    rows = a.join(m, "id").where(F.col("dy").isNotNull() & F.col("dya").isNotNull())
    return rows.select(
        "id", "codigo", "dy", "dya",
        (F.col("dya") - F.col("dy")).alias("gap"),
        F.when(F.col("dy") != 0, F.col("dya") / F.col("dy")).alias("ratio"),
    )


def payment_intervals(assets: DataFrame, payments: DataFrame) -> DataFrame:
    """Per fund code: distinct payment dates and the gaps between them.

    Payments are reduced to distinct (snapshot, date) before the join, so the
    repeated history each snapshot carries is collapsed map-side.
    """
    from pyspark.sql import Window

    dates = payments.where(F.col("dtpagamento").isNotNull()).select("fii", "dtpagamento").distinct()
    codes = assets.select(F.col("id").alias("fii"), "codigo")
    per_fund = dates.join(codes, "fii").select("codigo", "dtpagamento").distinct()
    w = Window.partitionBy("codigo").orderBy("dtpagamento")
    gaps = per_fund.withColumn(
        "gap", F.datediff("dtpagamento", F.lag("dtpagamento").over(w))
    )
    out = gaps.groupBy("codigo").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.min("dtpagamento").alias("first_date"),
        F.max("dtpagamento").alias("last_date"),
        F.percentile(F.col("gap").cast("double"), F.lit(0.5)).alias("median_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return out.where(F.col("n_dates") >= 2)


def fund_dividend_calendar(
    assets: DataFrame, payments: DataFrame, as_of: dt.date | None = None, grace_days: int = 5
) -> DataFrame:
    """Per latest-run fund: when it usually pays, how regularly, and whether a payment is overdue.

    Dates come from all snapshots of the fund.  The expected day is the median
    day of month and the step the median distance between paying months, the
    lower of two middle values each.
    """
    from pyspark.sql import Window

    run = latest_run(assets)
    as_of = as_of if as_of is not None else as_of_default(run)
    median = lambda col: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")
    dates = payments.where(F.col("dtpagamento").isNotNull()).select("fii", "dtpagamento").distinct()
    dates = dates.join(assets.select(F.col("id").alias("fii"), "codigo"), "fii").select(
        "codigo", F.col("dtpagamento").alias("day"), F.dayofmonth("dtpagamento").alias("dom")
    ).distinct()
    whole = dates.groupBy("codigo").agg(
        F.count(F.lit(1)).alias("n_dates"), F.max("day").alias("last_date"), median("dom").cast("int").alias("expected_day")
    )
    months = dates.select("codigo", (F.year("day") * 12 + F.month("day")).alias("month")).distinct()
    gap = F.col("month") - F.lag("month").over(Window.partitionBy("codigo").orderBy("month"))
    gaps = months.withColumn("gap", gap).where(F.col("gap").isNotNull())
    steps = gaps.groupBy("codigo").agg(median("gap").cast("int").alias("step_months"))
    same = F.avg((F.col("gap") == F.col("step_months")).cast("double")).alias("regularity")
    steps = gaps.join(steps, "codigo").groupBy("codigo", "step_months").agg(same)
    month = F.add_months(F.trunc("last_date", "month"), F.col("step_months"))
    expected = F.least(F.date_add(month, F.col("expected_day") - 1), F.last_day(month))
    funds = in_run(assets, run).select("codigo").distinct().join(whole, "codigo", "left").join(steps, "codigo", "left")
    return funds.withColumn("expected_date", F.when(F.col("step_months").isNotNull(), expected)).select(
        "codigo", F.coalesce("n_dates", F.lit(0).cast("bigint")).alias("n_dates"), "last_date", "expected_day",
        "step_months", "regularity", "expected_date",
        (F.lit(as_of).cast("date") > F.date_add("expected_date", grace_days)).alias("missed"),
    )


def metric_rounding(assets: DataFrame) -> DataFrame:
    return assets.select(
        "id",
        round_display("cotacao").alias("cotacao2"),
        round_display("dy").alias("dy2"),
        round_display("pvpa").alias("pvpa2"),
    )


BUNDLE_COLUMNS = [
    ("report", "string"), ("pos", "int"), ("msg", "string"), ("n", "bigint"),
    ("tickers", "string"), ("subtipo", "string"), ("c", "bigint"),
    ("avg_dy", "double"), ("avg_dya", "double"), ("avg_pvpa", "double"),
    ("codigo", "string"), ("tipo", "string"), ("dy", "double"), ("dya", "double"),
    ("pvpa", "double"), ("url", "string"), ("notas", "string"),
]


def _bundle_shape(df: DataFrame, report: str) -> DataFrame:
    cols = []
    for name, typ in BUNDLE_COLUMNS:
        if name == "report":
            cols.append(F.lit(report).alias("report"))
        elif name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def report_bundle(
    assets: DataFrame,
    payments: DataFrame,
    errors: DataFrame,
    run: str | None = None,
    as_of=None,
    min_yield: float = DEFAULT_MIN_YIELD,
    max_spread: float = DEFAULT_MAX_SPREAD,
    months: int = DEFAULT_MONTHS,
    exclude_tipo=DEFAULT_EXCLUDE_TIPO,
    exclude_subtipo=DEFAULT_EXCLUDE_SUBTIPO,
    out_dir: str | None = None,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Error digest, subtype summary and income screen, pinned to one run.

    The run is resolved once; payment metrics are computed once and shared by
    the summary and the screen.  With ``out_dir`` each report is written to
    its own folder (``errors``, ``subtypes``, ``screen``) and read back.
    """
    run = run if run is not None else latest_run(assets)
    a = in_run(assets, run)
    metrics = materialize(payment_metrics(a, of_snapshots(payments, a)) if metrics is None else metrics)
    parts = {
        "errors": error_digest(errors, run),
        "subtypes": subtype_summary(assets, payments, run, metrics=metrics),
        "screen": income_screen(
            assets, payments, run, as_of, min_yield, max_spread, months,
            exclude_tipo, exclude_subtipo, metrics=metrics,
        ),
    }
    shaped = []
    for name, df in parts.items():
        if out_dir is not None:
            target = f"{out_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(target)
            df = df.sparkSession.read.parquet(target)
        shaped.append(_bundle_shape(df, name))
    out = shaped[0]
    for df in shaped[1:]:
        out = out.unionByName(df)
    return out


# Reference SQL (DuckDB) for the fund reports, over tables named fii,
# rendimento and errors.  ROUND2 renders the display rounding.
_ROUND2 = "coalesce(CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), {x})"


def _r(x: str) -> str:
    return _ROUND2.format(x=x)


_METRICS_SQL = """
  SELECT f.id, count(*) AS n,
         100 * sum(r.rendimento / nullif(f.cotacao, 0)) AS dya,
         (max(r.rendimento) - avg(r.rendimento)) / nullif(avg(r.rendimento), 0) AS ma,
         (avg(r.rendimento) - min(r.rendimento)) / nullif(avg(r.rendimento), 0) AS mi,
         max(r.dtpagamento) AS mdtpgto
  FROM {assets} f JOIN rendimento r ON r.fii = f.id
  GROUP BY f.id
"""

PAYMENT_METRICS_SQL = _METRICS_SQL.format(assets="fii")

LATEST_RUN_ASSETS_SQL = "SELECT * FROM fii WHERE codigoexec = (SELECT max(codigoexec) FROM fii)"

INCOME_SCREEN_SQL = f"""
WITH run AS (SELECT max(codigoexec) AS r FROM fii),
a AS (SELECT * FROM fii WHERE codigoexec = (SELECT r FROM run)),
m AS ({_METRICS_SQL.format(assets="a")}),
s AS (
  SELECT a.*, m.dya FROM a JOIN m ON m.id = a.id
  WHERE a.tipo <> 'papel' AND a.subtipo <> 'desenvolvimento'
    AND m.mdtpgto > CAST(CAST(substr((SELECT r FROM run), 1, 10) AS DATE) - INTERVAL 10 MONTH AS DATE)
    AND m.dya >= 7 AND m.ma < 0.35 AND m.mi < 0.35)
SELECT CAST(row_number() OVER (ORDER BY pvpa ASC NULLS LAST, dy DESC NULLS FIRST, codigo, id) AS INTEGER) AS pos,
       codigo, tipo, subtipo, {_r("dy")} AS dy, {_r("dya")} AS dya, {_r("pvpa")} AS pvpa, url, notas
FROM s
"""

SUBTYPE_SUMMARY_SQL = f"""
WITH a AS (SELECT * FROM fii WHERE codigoexec = (SELECT max(codigoexec) FROM fii)),
m AS ({_METRICS_SQL.format(assets="a")}),
g AS (
  SELECT a.tipo, a.subtipo, count(*) AS c, avg(a.dy) AS avg_dy, avg(m.dya) AS avg_dya,
         avg(a.pvpa) AS avg_pvpa
  FROM a LEFT JOIN m ON m.id = a.id GROUP BY a.tipo, a.subtipo)
SELECT CAST(row_number() OVER (ORDER BY c DESC, tipo ASC NULLS LAST, subtipo ASC NULLS LAST) AS INTEGER) AS pos,
       subtipo, c, {_r("avg_dy")} AS avg_dy, {_r("avg_dya")} AS avg_dya, {_r("avg_pvpa")} AS avg_pvpa
FROM g
"""

TYPE_COUNTS_SQL = """
WITH g AS (
  SELECT tipo, count(*) AS c FROM fii
  WHERE codigoexec = (SELECT max(codigoexec) FROM fii) GROUP BY tipo)
SELECT CAST(row_number() OVER (ORDER BY c DESC, tipo ASC NULLS LAST) AS INTEGER) AS pos, tipo, c FROM g
"""

ERROR_DIGEST_SQL = """
WITH g AS (
  SELECT msg, count(*) AS n, string_agg(papel, ' ' ORDER BY papel) AS tickers FROM errors
  WHERE codigoexec = (SELECT max(codigoexec) FROM empresa) GROUP BY msg)
SELECT CAST(row_number() OVER (ORDER BY msg) AS INTEGER) AS pos, msg, n, tickers FROM g
"""

TRAILING_YIELD_SQL = """
WITH run AS (SELECT max(codigoexec) AS r, CAST(substr(max(codigoexec), 1, 10) AS DATE) AS d FROM fii),
a AS (SELECT * FROM fii WHERE codigoexec = (SELECT r FROM run) AND cotacao > 0)
SELECT a.id, a.codigo, count(*) AS n, sum(r.rendimento) AS ttm,
       100 * sum(r.rendimento) / a.cotacao AS ttm_yield
FROM a JOIN rendimento r ON r.fii = a.id
WHERE r.dtpagamento > CAST((SELECT d FROM run) - INTERVAL 12 MONTH AS DATE)
  AND r.dtpagamento <= (SELECT d FROM run)
GROUP BY a.id, a.codigo, a.cotacao
"""

YIELD_GAP_SQL = f"""
WITH a AS (SELECT * FROM fii WHERE codigoexec = (SELECT max(codigoexec) FROM fii)),
m AS ({_METRICS_SQL.format(assets="a")})
SELECT a.id, a.codigo, a.dy, m.dya, m.dya - a.dy AS gap,
       CASE WHEN a.dy <> 0 THEN m.dya / a.dy END AS ratio
FROM a JOIN m ON m.id = a.id
WHERE a.dy IS NOT NULL AND m.dya IS NOT NULL
"""

PAYMENT_INTERVALS_SQL = """
WITH d AS (
  SELECT DISTINCT f.codigo, r.dtpagamento FROM rendimento r JOIN fii f ON f.id = r.fii
  WHERE r.dtpagamento IS NOT NULL),
g AS (
  SELECT codigo, dtpagamento,
         dtpagamento - lag(dtpagamento) OVER (PARTITION BY codigo ORDER BY dtpagamento) AS gap
  FROM d)
SELECT codigo, count(*) AS n_dates, min(dtpagamento) AS first_date, max(dtpagamento) AS last_date,
       CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY codigo HAVING count(*) >= 2
"""

METRIC_ROUNDING_SQL = f"""
SELECT id, {_r("cotacao")} AS cotacao2, {_r("dy")} AS dy2, {_r("pvpa")} AS pvpa2 FROM fii
"""

SCREEN_FUNNEL_SQL = f"""
WITH run AS (SELECT max(codigoexec) AS r FROM fii),
a AS (SELECT * FROM fii WHERE codigoexec = (SELECT r FROM run)),
m AS ({_METRICS_SQL.format(assets="a")}),
c AS (
  SELECT coalesce(a.tipo <> 'papel', false) AS c1,
         coalesce(a.subtipo <> 'desenvolvimento', false) AS c2,
         coalesce(m.mdtpgto > CAST(CAST(substr((SELECT r FROM run), 1, 10) AS DATE) - INTERVAL 10 MONTH AS DATE), false) AS c3,
         coalesce(m.dya >= 7, false) AS c4,
         coalesce(m.ma < 0.35, false) AS c5,
         coalesce(m.mi < 0.35, false) AS c6
  FROM a LEFT JOIN m ON m.id = a.id)
SELECT 1 AS step, 'tipo' AS predicate, count(*) FILTER (WHERE NOT c1) AS failing, count(*) FILTER (WHERE c1) AS remaining FROM c
UNION ALL SELECT 2, 'subtipo', count(*) FILTER (WHERE NOT c2), count(*) FILTER (WHERE c1 AND c2) FROM c
UNION ALL SELECT 3, 'recency', count(*) FILTER (WHERE NOT c3), count(*) FILTER (WHERE c1 AND c2 AND c3) FROM c
UNION ALL SELECT 4, 'min_yield', count(*) FILTER (WHERE NOT c4), count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4) FROM c
UNION ALL SELECT 5, 'upward_spread', count(*) FILTER (WHERE NOT c5), count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5) FROM c
UNION ALL SELECT 6, 'downward_spread', count(*) FILTER (WHERE NOT c6), count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6) FROM c
UNION ALL SELECT 7, 'all', CAST(NULL AS BIGINT), count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6) FROM c
"""

SCREEN_BY_RUN_SQL = f"""
WITH m AS ({_METRICS_SQL.format(assets="fii")}),
s AS (
  SELECT f.*, m.dya FROM fii f JOIN m ON m.id = f.id
  WHERE f.tipo <> 'papel' AND f.subtipo <> 'desenvolvimento'
    AND m.mdtpgto > CAST(CAST(substr(f.codigoexec, 1, 10) AS DATE) - INTERVAL 10 MONTH AS DATE)
    AND m.dya >= 7 AND m.ma < 0.35 AND m.mi < 0.35)
SELECT codigoexec,
       CAST(row_number() OVER (PARTITION BY codigoexec ORDER BY pvpa ASC NULLS LAST, dy DESC NULLS FIRST, codigo, id) AS INTEGER) AS pos,
       codigo, {_r("dy")} AS dy, {_r("dya")} AS dya, {_r("pvpa")} AS pvpa
FROM s
"""

REPORT_BUNDLE_SQL = f"""
WITH run AS (SELECT max(codigoexec) AS r FROM fii),
e AS ({ERROR_DIGEST_SQL.replace("(SELECT max(codigoexec) FROM empresa)", "(SELECT r FROM run)")}),
s AS ({SUBTYPE_SUMMARY_SQL}),
q AS ({INCOME_SCREEN_SQL.replace("WITH run AS (SELECT max(codigoexec) AS r FROM fii),", "WITH")})
SELECT 'errors' AS report, pos, msg, n, tickers, NULL::VARCHAR AS subtipo, NULL::BIGINT AS c,
       NULL::DOUBLE AS avg_dy, NULL::DOUBLE AS avg_dya, NULL::DOUBLE AS avg_pvpa, NULL::VARCHAR AS codigo,
       NULL::VARCHAR AS tipo, NULL::DOUBLE AS dy, NULL::DOUBLE AS dya, NULL::DOUBLE AS pvpa,
       NULL::VARCHAR AS url, NULL::VARCHAR AS notas FROM e
UNION ALL
SELECT 'subtypes', pos, NULL, NULL, NULL, subtipo, c, avg_dy, avg_dya, avg_pvpa, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM s
UNION ALL
SELECT 'screen', pos, NULL, NULL, NULL, subtipo, NULL, NULL, NULL, NULL, codigo, tipo, dy, dya, pvpa, url, notas FROM q
"""
