"""Crawled companies and dividends presented in the fund-report shape.

Assets: one per company row with ``codigo = papel``, ``tipo = setor``,
``subtipo = subsetor``, ``pvpa = pvp`` and no notes.  Payments: one per stored
dividend with a company id, ``fii = papel``, ``dtpagamento = dtpgto`` and
``rendimento = valor`` (or ``valor / qntacoes`` with ``per_share``).  With
these, every fund report of :mod:`fundlens.operators.funds` runs on companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators import funds


def company_assets(empresa: DataFrame) -> DataFrame:
    return empresa.select(
        "id", "codigoexec",
        F.col("papel").alias("codigo"),
        F.col("setor").alias("tipo"),
        F.col("subsetor").alias("subtipo"),
        "cotacao", "dy",
        F.col("pvp").alias("pvpa"),
        "url",
        F.lit(None).cast("string").alias("notas"),
    )


def company_payments(provento: DataFrame, per_share: bool = False) -> DataFrame:
    amount = (
        F.when(F.col("qntacoes") != 0, F.col("valor") / F.col("qntacoes"))
        if per_share
        else F.col("valor")
    )
    return provento.where(F.col("papel").isNotNull()).select(
        F.col("papel").alias("fii"),
        F.col("dtpgto").alias("dtpagamento"),
        amount.alias("rendimento"),
    )


def report_adapter(empresa: DataFrame, provento: DataFrame, per_share: bool = False) -> DataFrame:
    """Assets and payments in one tagged table (``kind`` 'asset' or 'payment')."""
    a = company_assets(empresa)
    p = company_payments(provento, per_share)
    asset_rows = a.select(
        F.lit("asset").alias("kind"), *a.columns,
        F.lit(None).cast("bigint").alias("fii"),
        F.lit(None).cast("date").alias("dtpagamento"),
        F.lit(None).cast("double").alias("rendimento"),
    )
    payment_rows = p.select(
        F.lit("payment").alias("kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in a.dtypes],
        *p.columns,
    )
    return asset_rows.unionByName(payment_rows)


def company_dividend_screen(
    empresa: DataFrame, provento: DataFrame, exclude_tipo=(), exclude_subtipo=(), **params
) -> DataFrame:
    """The income screen on crawled companies with dividends per single share.

    Stored amounts cover 1, 100 or 1000 shares, which only a common unit makes
    comparable.  Dividends for no shares are left out.
    """
    payments = company_payments(provento.where(F.col("qntacoes") > 0), per_share=True)
    return funds.income_screen(
        company_assets(empresa), payments, exclude_tipo=exclude_tipo, exclude_subtipo=exclude_subtipo, **params
    )


def company_income_screen(
    empresa: DataFrame,
    provento: DataFrame,
    exclude_tipo=(),
    exclude_subtipo=(),
    **params,
) -> DataFrame:
    """The income screen on crawled companies; sector exclusions are the caller's."""
    return funds.income_screen(
        company_assets(empresa), company_payments(provento),
        exclude_tipo=exclude_tipo, exclude_subtipo=exclude_subtipo, **params,
    )


def sector_summary(empresa: DataFrame, provento: DataFrame, run: str | None = None) -> DataFrame:
    """The subtype summary per sector and subsector of the latest company run."""
    return funds.subtype_summary(company_assets(empresa), company_payments(provento), run)


_ASSETS_SQL = """
SELECT id, codigoexec, papel AS codigo, setor AS tipo, subsetor AS subtipo, cotacao, dy,
       pvp AS pvpa, url, CAST(NULL AS VARCHAR) AS notas FROM empresa
"""
_PAYMENTS_SQL = """
SELECT papel AS fii, dtpgto AS dtpagamento, valor AS rendimento FROM provento WHERE papel IS NOT NULL
"""

REPORT_ADAPTER_SQL = f"""
SELECT 'asset' AS kind, a.*, CAST(NULL AS BIGINT) AS fii, CAST(NULL AS DATE) AS dtpagamento,
       CAST(NULL AS DOUBLE) AS rendimento
FROM ({_ASSETS_SQL}) a
UNION ALL
SELECT 'payment', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, p.fii, p.dtpagamento, p.rendimento
FROM ({_PAYMENTS_SQL}) p
"""


def _on_companies(sql: str) -> str:
    """Rewrite a fund-report query (starting with WITH) to read the adapter."""
    body = sql.strip().removeprefix("WITH").strip()
    return f"WITH fii AS ({_ASSETS_SQL}), rendimento AS ({_PAYMENTS_SQL}), {body}"


COMPANY_INCOME_SCREEN_SQL = _on_companies(
    funds.INCOME_SCREEN_SQL.replace(
        "WHERE a.tipo <> 'papel' AND a.subtipo <> 'desenvolvimento'",
        "WHERE a.tipo IS NOT NULL AND a.subtipo IS NOT NULL",
    )
)

SECTOR_SUMMARY_SQL = _on_companies(funds.SUBTYPE_SUMMARY_SQL)
