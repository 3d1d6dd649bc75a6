"""Ingest the newest crawl run, then report on the updated store's companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import adapter, funds
from fundlens.operators.funds import latest_run
from fundlens.plans.ingest import ingest_run
from fundlens.sources.tables import captures, read_table


def ingest_and_report(
    spark: SparkSession,
    source_dir: str,
    store: str,
    run: str | None = None,
    as_of=None,
    min_yield: float = funds.DEFAULT_MIN_YIELD,
    max_spread: float = funds.DEFAULT_MAX_SPREAD,
    months: int = funds.DEFAULT_MONTHS,
    exclude_tipo=(),
    exclude_subtipo=(),
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest ``run`` (default: newest in the captures) into ``store``, then report.

    The report bundle (error digest, subtype summary, income screen) is pinned
    to ``run`` and computed on the store's companies and dividends through the
    report adapter, with the store's errors.  If the ingest raises, nothing is
    reported and the store's other runs are untouched (only ``run``'s
    partitions are ever written).  With ``out_dir`` each report is written to
    its own folder.
    """
    caps = captures(spark, source_dir)
    run = run if run is not None else latest_run(caps, "run_id")
    ingest_run(spark, caps, store, run).count()
    empresa = read_table(spark, store, "empresa")
    provento = read_table(spark, store, "provento")
    errors = read_table(spark, store, "errors")
    return funds.report_bundle(
        adapter.company_assets(empresa),
        adapter.company_payments(provento),
        errors,
        run=run,
        as_of=as_of,
        min_yield=min_yield,
        max_spread=max_spread,
        months=months,
        exclude_tipo=exclude_tipo,
        exclude_subtipo=exclude_subtipo,
        out_dir=out_dir,
    )
