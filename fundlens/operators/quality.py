"""Data-quality checks over the store: required fields, keys, reconciliation.

Every check returns the problem rows (no row means clean), so it can gate a
write or feed a monitoring table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import run_date
from fundlens.sources.layout import COMPANY_REQUIRED

PROVENTO_REQUIRED = ["id", "dtpgto", "valor", "tipo", "qntacoes"]
ERRORS_REQUIRED = ["id", "codigoexec", "papel", "msg"]

# Failure codes for the crawler's raw error texts.  Exact messages first, then
# message prefixes; anything else is 'other'.
ERROR_MESSAGES = [
    ("No info found", "no_detail_blocks"),
    ("Button required for proventos not found", "no_dividend_link"),
    ('Table "resultado" required for proventos not found', "no_dividend_table"),
    ("list index out of range", "bad_dividend_row"),
]
ERROR_PREFIXES = [
    ("time data ", "malformed_value"),
    ("could not convert string to float", "malformed_value"),
    ("invalid literal for int()", "malformed_value"),
    ("Message: timeout", "page_timeout"),
]


def null_columns(df: DataFrame, required: list[str], table: str) -> DataFrame:
    flags = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    )
    return df.select(
        F.lit(table).alias("table_name"),
        F.col("id").alias("row_id"),
        flags.alias("null_columns"),
    ).where(F.size("null_columns") > 0)


def required_field_violations(
    empresa: DataFrame, provento: DataFrame, errors: DataFrame
) -> DataFrame:
    return (
        null_columns(empresa, COMPANY_REQUIRED, "empresa")
        .unionByName(null_columns(provento, PROVENTO_REQUIRED, "provento"))
        .unionByName(null_columns(errors, ERRORS_REQUIRED, "errors"))
    )


def key_integrity(empresa: DataFrame, provento: DataFrame) -> DataFrame:
    """Duplicate company or dividend ids, and dividends pointing at no company."""

    def duplicates(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2)
            .select(F.lit(kind).alias("kind"), "id", F.lit(None).cast("bigint").alias("ref"), "n")
        )

    ids = empresa.select(F.col("id").alias("papel")).distinct()
    orphans = (
        provento.where(F.col("papel").isNotNull())
        .join(ids, "papel", "left_anti")
        .groupBy("id")
        .agg(F.min("papel").alias("ref"), F.count(F.lit(1)).alias("_orph"))
    )
    per_id = provento.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    orphan_rows = orphans.join(per_id, "id").select(
        F.lit("orphan_dividend").alias("kind"), "id", "ref", "n"
    )
    return (
        duplicates(empresa, "duplicate_company_id")
        .unionByName(duplicates(provento, "duplicate_dividend_id"))
        .unionByName(orphan_rows)
    )


def run_reconciliation(empresa: DataFrame, provento: DataFrame, errors: DataFrame) -> DataFrame:
    companies = empresa.groupBy("codigoexec").agg(F.count(F.lit(1)).alias("companies"))
    errs = errors.groupBy("codigoexec").agg(F.count(F.lit(1)).alias("errors"))
    tickers = (
        empresa.select("codigoexec", F.lower("papel").alias("t"))
        .unionByName(errors.select("codigoexec", F.lower("papel").alias("t")))
        .groupBy("codigoexec")
        .agg(F.count_distinct("t").alias("tickers"))
    )
    owners = empresa.select(F.col("id").alias("papel"), F.col("codigoexec").alias("_owner_run"))
    divs = (
        provento.select("codigoexec", "papel")
        .join(owners, "papel", "left")
        .groupBy("codigoexec")
        .agg(
            F.count(F.lit(1)).alias("dividends"),
            F.count(F.when(F.col("_owner_run").isNull(), 1)).alias("orphan_dividends"),
            F.count(F.when(F.col("_owner_run") != F.col("codigoexec"), 1)).alias("misfiled_dividends"),
        )
    )
    runs = (
        empresa.select("codigoexec")
        .unionByName(errors.select("codigoexec"))
        .unionByName(provento.select("codigoexec"))
        .distinct()
    )
    out = (
        runs.join(companies, "codigoexec", "left")
        .join(errs, "codigoexec", "left")
        .join(tickers, "codigoexec", "left")
        .join(divs, "codigoexec", "left")
    )
    counts = ["companies", "errors", "tickers", "dividends", "orphan_dividends", "misfiled_dividends"]
    return out.select(
        "codigoexec", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def error_rate_by_run(empresa: DataFrame, errors: DataFrame) -> DataFrame:
    companies = empresa.groupBy("codigoexec").agg(F.count(F.lit(1)).alias("companies"))
    per_msg = errors.groupBy("codigoexec", "msg").agg(F.count(F.lit(1)).alias("_n"))
    top = per_msg.groupBy("codigoexec").agg(
        F.sum("_n").alias("errors"),
        F.min_by(F.struct("msg", "_n"), F.struct(-F.col("_n"), F.col("msg"))).alias("_top"),
    )
    runs = empresa.select("codigoexec").unionByName(errors.select("codigoexec")).distinct()
    out = runs.join(companies, "codigoexec", "left").join(top, "codigoexec", "left")
    c = F.coalesce(F.col("companies"), F.lit(0)).cast("bigint")
    e = F.coalesce(F.col("errors"), F.lit(0)).cast("bigint")
    return out.select(
        "codigoexec",
        c.alias("companies"),
        e.alias("errors"),
        (e / (c + e)).alias("error_rate"),
        F.col("_top.msg").alias("top_msg"),
        F.coalesce(F.col("_top._n"), F.lit(0)).cast("bigint").alias("top_msg_n"),
    )


def error_code(msg) -> F.Column:
    msg = F.col(msg) if isinstance(msg, str) else msg
    expr = None
    for text, code in ERROR_MESSAGES:
        cond = msg == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    for prefix, code in ERROR_PREFIXES:
        expr = expr.when(F.startswith(msg, F.lit(prefix)), F.lit(code))
    return expr.otherwise(F.lit("other"))


def error_classes(errors: DataFrame) -> DataFrame:
    return errors.select("id", "codigoexec", "papel", "msg", error_code("msg").alias("code"))


def stale_quotes(empresa: DataFrame, days: int = 30) -> DataFrame:
    lag = F.datediff(run_date(F.col("codigoexec")), F.col("dtultimacotacao"))
    return empresa.select(
        "id", "codigoexec", "papel", "dtultimacotacao", lag.cast("int").alias("lag_days")
    ).where(F.col("lag_days") > days)


def market_cap_consistency(empresa: DataFrame, rel: float = 0.05) -> DataFrame:
    rows = empresa.where(
        (F.col("valordemercado") > 0) & (F.col("cotacao") > 0) & (F.col("nroacoes") > 0)
    ).select(
        "id", "papel", "valordemercado",
        (F.col("cotacao") * F.col("nroacoes")).alias("implied"),
    )
    rows = rows.withColumn("ratio", F.col("valordemercado") / F.col("implied"))
    return rows.where(F.abs(F.col("ratio") - 1) > rel)


def _nulls_sql(table: str, required: list[str]) -> str:
    arr = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in required)
    return (
        f"SELECT '{table}' AS table_name, id AS row_id, list_filter([{arr}], lambda x: x IS NOT NULL) AS null_columns "
        f"FROM {table} WHERE {' OR '.join(f'{c} IS NULL' for c in required)}"
    )


REQUIRED_FIELD_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _nulls_sql("empresa", COMPANY_REQUIRED),
        _nulls_sql("provento", PROVENTO_REQUIRED),
        _nulls_sql("errors", ERRORS_REQUIRED),
    ]
)

KEY_INTEGRITY_SQL = """
SELECT 'duplicate_company_id' AS kind, id, CAST(NULL AS BIGINT) AS ref, count(*) AS n
FROM empresa GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'duplicate_dividend_id', id, NULL, count(*) FROM provento GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'orphan_dividend', o.id, o.ref, (SELECT count(*) FROM provento q WHERE q.id = o.id)
FROM (SELECT id, min(papel) AS ref FROM provento p
      WHERE papel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM empresa e WHERE e.id = p.papel)
      GROUP BY id) o
"""

RUN_RECONCILIATION_SQL = """
WITH runs AS (SELECT codigoexec FROM empresa UNION SELECT codigoexec FROM errors
              UNION SELECT codigoexec FROM provento),
d AS (SELECT p.codigoexec, count(*) AS dividends,
             count(*) FILTER (WHERE e.id IS NULL) AS orphan_dividends,
             count(*) FILTER (WHERE e.codigoexec <> p.codigoexec) AS misfiled_dividends
      FROM provento p LEFT JOIN empresa e ON e.id = p.papel GROUP BY p.codigoexec)
SELECT r.codigoexec,
       (SELECT count(*) FROM empresa e WHERE e.codigoexec = r.codigoexec) AS companies,
       (SELECT count(*) FROM errors x WHERE x.codigoexec = r.codigoexec) AS errors,
       (SELECT count(DISTINCT t) FROM (SELECT lower(papel) AS t FROM empresa e WHERE e.codigoexec = r.codigoexec
              UNION ALL SELECT lower(papel) FROM errors x WHERE x.codigoexec = r.codigoexec)) AS tickers,
       coalesce(d.dividends, 0) AS dividends, coalesce(d.orphan_dividends, 0) AS orphan_dividends,
       coalesce(d.misfiled_dividends, 0) AS misfiled_dividends
FROM runs r LEFT JOIN d ON d.codigoexec = r.codigoexec
"""

ERROR_RATE_BY_RUN_SQL = """
WITH runs AS (SELECT codigoexec FROM empresa UNION SELECT codigoexec FROM errors),
c AS (SELECT codigoexec, count(*) AS companies FROM empresa GROUP BY 1),
m AS (SELECT codigoexec, msg, count(*) AS n,
             row_number() OVER (PARTITION BY codigoexec ORDER BY count(*) DESC, msg) AS rk
      FROM errors GROUP BY 1, 2),
e AS (SELECT codigoexec, sum(n) AS errors FROM m GROUP BY 1)
SELECT r.codigoexec, coalesce(c.companies, 0) AS companies, coalesce(e.errors, 0) AS errors,
       coalesce(e.errors, 0) / (coalesce(c.companies, 0) + coalesce(e.errors, 0)) AS error_rate,
       t.msg AS top_msg, coalesce(t.n, 0) AS top_msg_n
FROM runs r LEFT JOIN c USING (codigoexec) LEFT JOIN e USING (codigoexec)
LEFT JOIN (SELECT * FROM m WHERE rk = 1) t USING (codigoexec)
"""

ERROR_CLASSES_SQL = (
    "SELECT id, codigoexec, papel, msg, CASE "
    + " ".join(
        "WHEN msg = '{}' THEN '{}'".format(t.replace("'", "''"), c) for t, c in ERROR_MESSAGES
    )
    + " "
    + " ".join(
        "WHEN starts_with(msg, '{}') THEN '{}'".format(p.replace("'", "''"), c)
        for p, c in ERROR_PREFIXES
    )
    + " ELSE 'other' END AS code FROM errors"
)

STALE_QUOTES_SQL = """
SELECT id, codigoexec, papel, dtultimacotacao,
       CAST(CAST(substr(codigoexec, 1, 10) AS DATE) - dtultimacotacao AS INTEGER) AS lag_days
FROM empresa WHERE CAST(substr(codigoexec, 1, 10) AS DATE) - dtultimacotacao > 30
"""

MARKET_CAP_CONSISTENCY_SQL = """
SELECT id, papel, valordemercado, cotacao * nroacoes AS implied, valordemercado / (cotacao * nroacoes) AS ratio
FROM empresa
WHERE valordemercado > 0 AND cotacao > 0 AND nroacoes > 0
  AND abs(valordemercado / (cotacao * nroacoes) - 1) > 0.05
"""
