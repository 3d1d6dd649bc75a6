"""History across stored runs: distinct dividends, revisions and run-to-run changes.

A *distinct dividend* is (ticker, dtpgto, valor, tipo, qntacoes), where the
ticker is the ``papel`` of the company row a stored dividend points at.  Each
run stores a company's whole visible history again, and a page may repeat a
dividend, so these jobs first collapse the store to distinct dividends per
company row, then join companies and compare runs.

*Consecutive runs* of a ticker are the runs where it has company rows, in run
id text order; when a run holds several rows of a ticker, the greatest id is
its row.  Pairs come from a ``lag`` window per ticker, whose partitions are
bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.captures import latest_of
from fundlens.operators.funds import latest_run
from fundlens.session import run_date

DIVIDEND_KEY = ["papel", "dtpgto", "valor", "tipo", "qntacoes"]


def carried_dividends(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    """Distinct dividends of each company row, with its ticker and run and the number of copies.

    ``(company_id, codigoexec, papel, dtpgto, valor, tipo, qntacoes, copies)``;
    dividends whose company id is missing are dropped.
    """
    companies = empresa.select(F.col("id").alias("company_id"), "codigoexec", "papel")
    divs = provento.groupBy(F.col("papel").alias("company_id"), "dtpgto", "valor", "tipo", "qntacoes").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return divs.join(companies, "company_id").select("company_id", "codigoexec", *DIVIDEND_KEY, "copies")


def dividend_history(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    return carried_dividends(empresa, provento).groupBy(*DIVIDEND_KEY).agg(
        F.min("codigoexec").alias("first_run"),
        F.max("codigoexec").alias("last_run"),
        F.count_distinct("codigoexec").alias("n_runs"),
        F.max("copies").alias("max_copies"),
    )


def ticker_runs(empresa: DataFrame) -> DataFrame:
    """(papel, codigoexec, prev_run, next_run) for every run holding the ticker."""
    runs = empresa.select("papel", "codigoexec").distinct()
    w = Window.partitionBy("papel").orderBy("codigoexec")
    return runs.select(
        "papel", "codigoexec",
        F.lag("codigoexec").over(w).alias("prev_run"),
        F.lead("codigoexec").over(w).alias("next_run"),
    )


def dividend_revisions(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    """Past dividends that vanished from, or appeared in, the next run's history."""
    sets = carried_dividends(empresa, provento).select("codigoexec", *DIVIDEND_KEY).distinct()
    pairs = ticker_runs(empresa).where(F.col("next_run").isNotNull()).select(
        "papel", F.col("codigoexec").alias("run_from"), F.col("next_run").alias("run_to")
    )
    past = F.col("dtpgto") <= run_date(F.col("run_from"))
    key = ["papel", "dtpgto", "valor", "tipo", "qntacoes"]

    def side(run_col: str, other_col: str, change: str) -> DataFrame:
        mine = pairs.join(
            sets.withColumnRenamed("codigoexec", run_col), ["papel", run_col]
        ).where(past)
        theirs = sets.withColumnRenamed("codigoexec", other_col)
        return mine.join(theirs, [*key, other_col], "left_anti").select(
            "papel", "run_from", "run_to", F.lit(change).alias("change"),
            "dtpgto", "valor", "tipo", "qntacoes",
        )

    return side("run_from", "run_to", "removed").unionByName(side("run_to", "run_from", "added"))


def dividend_first_seen(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    firsts = carried_dividends(empresa, provento).groupBy(*DIVIDEND_KEY).agg(
        F.min("codigoexec").alias("first_run")
    )
    prev = ticker_runs(empresa).select(
        "papel", F.col("codigoexec").alias("first_run"), "prev_run"
    )
    out = firsts.join(prev, ["papel", "first_run"], "left")
    return out.select(
        *DIVIDEND_KEY, "first_run",
        F.datediff(run_date(F.col("first_run")), F.col("dtpgto")).cast("int").alias("lag_days"),
        F.coalesce(run_date(F.col("prev_run")) >= F.col("dtpgto"), F.lit(False)).alias("late"),
    )


def monthly_payouts(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    distinct = carried_dividends(empresa, provento).select(*DIVIDEND_KEY).distinct()
    per_share = F.when(F.col("qntacoes") > 0, F.col("valor") / F.col("qntacoes"))
    return distinct.groupBy(F.trunc("dtpgto", "month").alias("month"), "tipo").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("papel").alias("tickers"),
        F.sum(per_share).alias("per_share_total"),
    )


def run_rows(empresa: DataFrame) -> DataFrame:
    """One company row per (papel, run): the greatest id."""
    return latest_of(empresa, ["papel", "codigoexec"], order="id")


def consecutive_rows(empresa: DataFrame, columns: list[str]) -> DataFrame:
    """Consecutive-run pairs per ticker with ``<col>_from`` and ``<col>_to``."""
    rows = run_rows(empresa.select("papel", "codigoexec", "id", *columns))
    w = Window.partitionBy("papel").orderBy("codigoexec")
    lagged = rows.select(
        "papel",
        F.lag("codigoexec").over(w).alias("run_from"),
        F.col("codigoexec").alias("run_to"),
        *[F.lag(c).over(w).alias(f"{c}_from") for c in columns],
        *[F.col(c).alias(f"{c}_to") for c in columns],
    )
    return lagged.where(F.col("run_from").isNotNull())


def run_changes(empresa: DataFrame) -> DataFrame:
    p = consecutive_rows(empresa, ["cotacao", "dy", "pvp"])
    return p.select(
        "papel", "run_from", "run_to", "cotacao_from", "cotacao_to",
        F.when(F.col("cotacao_from") != 0, F.col("cotacao_to") / F.col("cotacao_from") - 1).alias("ret"),
        (F.col("dy_to") - F.col("dy_from")).alias("dy_change"),
        (F.col("pvp_to") - F.col("pvp_from")).alias("pvp_change"),
    )


def sector_migration(empresa: DataFrame) -> DataFrame:
    cols = ["setor", "subsetor", "tipo"]
    p = consecutive_rows(empresa, cols)
    changed = None
    for c in cols:
        diff = ~F.col(f"{c}_from").eqNullSafe(F.col(f"{c}_to"))
        changed = diff if changed is None else changed | diff
    return p.where(changed).select(
        "papel", "run_from", "run_to",
        *[F.col(f"{c}_{s}") for c in cols for s in ("from", "to")],
    )


def total_return(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    """Price change plus per-share dividends paid between consecutive runs.

    A dividend belongs to the first run of its ticker on or after its date, so
    each finds its interval in its ticker's own short list of runs.
    """
    pairs = consecutive_rows(empresa, ["cotacao"])
    divs = carried_dividends(empresa, provento).where(F.col("qntacoes") > 0).select(*DIVIDEND_KEY).distinct()
    runs = empresa.groupBy("papel").agg(F.sort_array(F.collect_set("codigoexec")).alias("runs"))
    run_to = F.get(F.filter("runs", lambda run: run_date(run) >= F.col("dtpgto")), F.lit(0))
    paid = divs.join(runs, "papel").groupBy("papel", run_to.alias("run_to")).agg(
        F.sum(F.col("valor") / F.col("qntacoes")).alias("divs")
    )
    out = pairs.join(paid, ["papel", "run_to"], "left").withColumn(
        "divs", F.coalesce(F.col("divs"), F.lit(0.0))
    )
    return out.select(
        "papel", "run_from", "run_to", "divs",
        F.when(
            F.col("cotacao_from") != 0,
            (F.col("cotacao_to") - F.col("cotacao_from") + F.col("divs")) / F.col("cotacao_from"),
        ).alias("total_return"),
    )


def listing_changes(empresa: DataFrame, errors: DataFrame) -> DataFrame:
    """Tickers entering or leaving between consecutive runs of the store."""
    present = (
        empresa.select("codigoexec", "papel")
        .unionByName(errors.select("codigoexec", F.lower("papel").alias("papel")))
        .distinct()
    )
    runs = present.select("codigoexec").distinct()
    # One row per run: the run calendar is small and ordered in one window.
    calendar = runs.select(
        "codigoexec", F.lag("codigoexec").over(Window.orderBy("codigoexec")).alias("prev")
    ).where(F.col("prev").isNotNull())
    added = (
        present.join(calendar, "codigoexec")
        .join(
            present.select(F.col("codigoexec").alias("prev"), "papel"),
            ["prev", "papel"], "left_anti",
        )
        .select("codigoexec", "papel", F.lit("added").alias("change"))
    )
    removed = (
        present.select(F.col("codigoexec").alias("prev"), "papel")
        .join(calendar, "prev")
        .join(present, ["codigoexec", "papel"], "left_anti")
        .select("codigoexec", "papel", F.lit("removed").alias("change"))
    )
    return added.unionByName(removed)


CURRENT_EXTRA = ["first_run", "n_runs"]


def dividend_streaks(empresa: DataFrame, provento: DataFrame, last_year: int | None = None) -> DataFrame:
    """Per company: for how many years in a row, up to ``last_year``, it paid and raised its dividend per share.

    Dividends are those filed under the ticker's newest row, repeats counted
    once.  ``last_year`` defaults to the year before the latest run's.
    """
    if last_year is None:
        last_year = int((latest_run(empresa) or "1")[:4]) - 1
    newest = empresa.groupBy("papel").agg(F.max_by("id", F.struct("codigoexec", "id")).alias("id"))
    paid = provento.where(F.col("qntacoes") > 0).select("papel", "dtpgto", "valor", "tipo", "qntacoes").distinct()
    yearly = paid.groupBy(F.col("papel").alias("id"), F.year("dtpgto").alias("year")).agg(
        F.sum(F.col("valor") / F.col("qntacoes")).alias("total")
    ).where((F.col("total") > 0) & (F.col("year") <= last_year))
    by_year = Window.partitionBy("id").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    raised = F.coalesce(follows & (F.col("total") > F.lag("total").over(by_year) * 1.000001), F.lit(False))
    # Counted back from last_year, the nth year of an unbroken run is n - 1 years before it.
    unbroken = lambda *part: F.row_number().over(Window.partitionBy("id", *part).orderBy(F.desc("year"))) == last_year - F.col("year") + 1
    rows = yearly.withColumn("raised", raised).withColumn("in_paid", unbroken()).withColumn("in_raised", unbroken("raised"))
    streaks = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("years_paid"),
        F.count(F.when(F.col("in_paid"), 1)).alias("paid_streak"),
        F.count(F.when(F.col("in_raised") & F.col("raised"), 1)).alias("raised_streak"),
        F.sum(F.when(F.col("year") == last_year, F.col("total"))).alias("last_total"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("years_paid", "paid_streak", "raised_streak")]
    return newest.join(streaks, "id", "left").select("papel", *counts, F.coalesce("last_total", F.lit(0.0)).alias("last_total"))


def upsert_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge company rows into the current-company state keyed by ``papel``.

    State rows are the newest company row per ticker (greatest run, then
    greatest id) plus ``runs``, the set of runs seen.  The merge is
    commutative and idempotent: applying runs one at a time in any order, or
    a run twice, gives the same state as applying them all at once.
    """
    cols = batch.columns
    incoming = batch.withColumn("runs", F.array(F.col("codigoexec")))
    both = incoming if current is None else current.select(*cols, "runs").unionByName(incoming)
    merged = both.groupBy("papel").agg(
        F.max_by(F.struct(*[c for c in cols if c != "papel"]), F.struct("codigoexec", "id")).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"),
    )
    return merged.select("papel", "_row.*", "runs").select(*cols, "runs")


def upsert_current_table(batch: DataFrame, folder: str) -> DataFrame:
    """Merge company rows into the current table in ``folder`` and return its new state.

    Every merge writes a new version beside the old ones, and readers take the
    newest complete one, so a merge that fails leaves the table as it was.
    """
    spark = batch.sparkSession
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version-*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    versions = [int(f.getPath().getParent().getName().removeprefix("version-")) for f in done]
    current = spark.read.parquet(f"{folder}/version-{max(versions)}") if versions else None
    target = f"{folder}/version-{max(versions, default=0) + 1}"
    upsert_current(current, batch).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current_view(state: DataFrame) -> DataFrame:
    """The current-company table as published: state columns plus first_run and n_runs."""
    return state.select(
        *[c for c in state.columns if c != "runs"],
        F.element_at("runs", 1).alias("first_run"),
        F.size("runs").cast("bigint").alias("n_runs"),
    )


# Reference SQL (DuckDB) over empresa, provento and errors.
_CARRIED_SQL = """
  SELECT p.papel AS company_id, e.codigoexec, e.papel, p.dtpgto, p.valor, p.tipo, p.qntacoes
  FROM provento p JOIN empresa e ON e.id = p.papel
"""

DIVIDEND_HISTORY_SQL = f"""
WITH c AS ({_CARRIED_SQL}),
k AS (SELECT papel, dtpgto, valor, tipo, qntacoes, company_id, codigoexec, count(*) AS copies
      FROM c GROUP BY ALL)
SELECT papel, dtpgto, valor, tipo, qntacoes, min(codigoexec) AS first_run, max(codigoexec) AS last_run,
       count(DISTINCT codigoexec) AS n_runs, max(copies) AS max_copies
FROM k GROUP BY papel, dtpgto, valor, tipo, qntacoes
"""

_TICKER_RUNS_SQL = """
  SELECT papel, codigoexec,
         lag(codigoexec) OVER (PARTITION BY papel ORDER BY codigoexec) AS prev_run,
         lead(codigoexec) OVER (PARTITION BY papel ORDER BY codigoexec) AS next_run
  FROM (SELECT DISTINCT papel, codigoexec FROM empresa)
"""

DIVIDEND_REVISIONS_SQL = f"""
WITH s AS (SELECT DISTINCT codigoexec, papel, dtpgto, valor, tipo, qntacoes FROM ({_CARRIED_SQL})),
p AS (SELECT papel, codigoexec AS run_from, next_run AS run_to FROM ({_TICKER_RUNS_SQL}) WHERE next_run IS NOT NULL)
SELECT p.papel, p.run_from, p.run_to, 'removed' AS change, s.dtpgto, s.valor, s.tipo, s.qntacoes
FROM p JOIN s ON s.papel = p.papel AND s.codigoexec = p.run_from
WHERE s.dtpgto <= CAST(substr(p.run_from, 1, 10) AS DATE)
  AND NOT EXISTS (SELECT 1 FROM s t WHERE t.papel = p.papel AND t.codigoexec = p.run_to AND t.dtpgto = s.dtpgto
                  AND t.valor = s.valor AND t.tipo = s.tipo AND t.qntacoes = s.qntacoes)
UNION ALL
SELECT p.papel, p.run_from, p.run_to, 'added', s.dtpgto, s.valor, s.tipo, s.qntacoes
FROM p JOIN s ON s.papel = p.papel AND s.codigoexec = p.run_to
WHERE s.dtpgto <= CAST(substr(p.run_from, 1, 10) AS DATE)
  AND NOT EXISTS (SELECT 1 FROM s t WHERE t.papel = p.papel AND t.codigoexec = p.run_from AND t.dtpgto = s.dtpgto
                  AND t.valor = s.valor AND t.tipo = s.tipo AND t.qntacoes = s.qntacoes)
"""

DIVIDEND_FIRST_SEEN_SQL = f"""
WITH f AS (SELECT papel, dtpgto, valor, tipo, qntacoes, min(codigoexec) AS first_run
           FROM ({_CARRIED_SQL}) GROUP BY ALL),
r AS ({_TICKER_RUNS_SQL})
SELECT f.papel, f.dtpgto, f.valor, f.tipo, f.qntacoes, f.first_run,
       CAST(CAST(substr(f.first_run, 1, 10) AS DATE) - f.dtpgto AS INTEGER) AS lag_days,
       coalesce(CAST(substr(r.prev_run, 1, 10) AS DATE) >= f.dtpgto, false) AS late
FROM f LEFT JOIN r ON r.papel = f.papel AND r.codigoexec = f.first_run
"""

MONTHLY_PAYOUTS_SQL = f"""
WITH d AS (SELECT DISTINCT papel, dtpgto, valor, tipo, qntacoes FROM ({_CARRIED_SQL}))
SELECT CAST(date_trunc('month', dtpgto) AS DATE) AS month, tipo, count(*) AS n,
       count(DISTINCT papel) AS tickers,
       sum(CASE WHEN qntacoes > 0 THEN valor / qntacoes END) AS per_share_total
FROM d GROUP BY ALL
"""

_RUN_ROWS_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY papel, codigoexec ORDER BY id DESC) AS rk FROM empresa)
  WHERE rk = 1
"""

_PAIRS_SQL = f"""
  SELECT papel, lag(codigoexec) OVER w AS run_from, codigoexec AS run_to,
         lag(cotacao) OVER w AS cotacao_from, cotacao AS cotacao_to,
         lag(dy) OVER w AS dy_from, dy AS dy_to, lag(pvp) OVER w AS pvp_from, pvp AS pvp_to,
         lag(setor) OVER w AS setor_from, setor AS setor_to,
         lag(subsetor) OVER w AS subsetor_from, subsetor AS subsetor_to,
         lag(tipo) OVER w AS tipo_from, tipo AS tipo_to
  FROM ({_RUN_ROWS_SQL}) WINDOW w AS (PARTITION BY papel ORDER BY codigoexec)
"""

RUN_CHANGES_SQL = f"""
SELECT papel, run_from, run_to, cotacao_from, cotacao_to,
       CASE WHEN cotacao_from <> 0 THEN cotacao_to / cotacao_from - 1 END AS ret,
       dy_to - dy_from AS dy_change, pvp_to - pvp_from AS pvp_change
FROM ({_PAIRS_SQL}) WHERE run_from IS NOT NULL
"""

SECTOR_MIGRATION_SQL = f"""
SELECT papel, run_from, run_to, setor_from, setor_to, subsetor_from, subsetor_to, tipo_from, tipo_to
FROM ({_PAIRS_SQL})
WHERE run_from IS NOT NULL AND (setor_from IS DISTINCT FROM setor_to OR subsetor_from IS DISTINCT FROM subsetor_to
      OR tipo_from IS DISTINCT FROM tipo_to)
"""

TOTAL_RETURN_SQL = f"""
WITH p AS (SELECT * FROM ({_PAIRS_SQL}) WHERE run_from IS NOT NULL),
d AS (SELECT DISTINCT papel, dtpgto, valor, tipo, qntacoes FROM ({_CARRIED_SQL}) WHERE qntacoes > 0),
s AS (SELECT p.papel, p.run_from, p.run_to, sum(d.valor / d.qntacoes) AS divs
      FROM p JOIN d ON d.papel = p.papel
      WHERE d.dtpgto > CAST(substr(p.run_from, 1, 10) AS DATE) AND d.dtpgto <= CAST(substr(p.run_to, 1, 10) AS DATE)
      GROUP BY ALL)
SELECT p.papel, p.run_from, p.run_to, coalesce(s.divs, 0.0) AS divs,
       CASE WHEN p.cotacao_from <> 0
            THEN (p.cotacao_to - p.cotacao_from + coalesce(s.divs, 0.0)) / p.cotacao_from END AS total_return
FROM p LEFT JOIN s ON s.papel = p.papel AND s.run_from = p.run_from AND s.run_to = p.run_to
"""

LISTING_CHANGES_SQL = """
WITH pr AS (SELECT DISTINCT codigoexec, papel FROM empresa
            UNION SELECT DISTINCT codigoexec, lower(papel) FROM errors),
cal AS (SELECT codigoexec, lag(codigoexec) OVER (ORDER BY codigoexec) AS prev
        FROM (SELECT DISTINCT codigoexec FROM pr))
SELECT c.codigoexec, a.papel, 'added' AS change FROM cal c JOIN pr a ON a.codigoexec = c.codigoexec
WHERE c.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pr b WHERE b.codigoexec = c.prev AND b.papel = a.papel)
UNION ALL
SELECT c.codigoexec, a.papel, 'removed' FROM cal c JOIN pr a ON a.codigoexec = c.prev
WHERE NOT EXISTS (SELECT 1 FROM pr b WHERE b.codigoexec = c.codigoexec AND b.papel = a.papel)
"""

COMPANY_CURRENT_MERGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY papel ORDER BY codigoexec DESC, id DESC) AS rk,
                  min(codigoexec) OVER (PARTITION BY papel) AS first_run,
                  count(DISTINCT codigoexec) OVER (PARTITION BY papel) AS n_runs
           FROM empresa)
SELECT * EXCLUDE (rk) FROM r WHERE rk = 1
"""
