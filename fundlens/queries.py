"""Every job as a function of ``(spark, source_dir, **params)``.

``source_dir`` holds the tables as ``<source_dir>/<name>.parquet`` (files or
run-partitioned folders): ``captures`` for page jobs and ``empresa``,
``provento``, ``errors``, ``fii``, ``rendimento`` for stored-data jobs.
Each function reads what it needs with declared schemas and returns a
DataFrame.  Jobs over pages parse them, and jobs that write (ingest,
quarantine, bundles) have written, by the time they return; the others are
lazy.  Parameters default to the documented values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import adapter, extract, funds, history, quality, records, research
from fundlens.operators import captures as cap
from fundlens.plans import ingest as ing
from fundlens.plans.totals import run_metrics, update_payment_totals
from fundlens.session import materialize, scratch_path
from fundlens.sources import tables as t


def _pages(spark: SparkSession, source_dir: str, fields: str, *kinds: str) -> DataFrame:
    return cap.parse_pages(t.captures(spark, source_dir), tuple(fields.split()), kinds=kinds or cap.KINDS)


# Captured pages -----------------------------------------------------------

def capture_index(spark, source_dir, index_dir=None):
    """Run, URL, status, kind and presence of a body of every capture, kept up in ``index_dir``."""
    return cap.capture_index(t.captures(spark, source_dir), index_dir or scratch_path(spark, "capture-index"))


def latest_captures(spark, source_dir, index_dir=None):
    """The usable capture (status 200, body present) with the greatest id per run and URL."""
    return cap.latest_captures(t.captures(spark, source_dir), capture_index(spark, source_dir, index_dir))


def capture_quarantine(spark, source_dir, out_dir=None, index_dir=None):
    """Captures that are not pages, with a reason each, written to their own table."""
    index = capture_index(spark, source_dir, index_dir)
    return cap.capture_quarantine(index, out_dir or scratch_path(spark, "quarantine"))


def capture_latency(spark, source_dir, utc_offset="-03:00"):
    """Per run: delay between its start and each page's fetch."""
    return cap.capture_latency(t.captures(spark, source_dir), utc_offset)


def listing_extract(spark, source_dir):
    """Listing rows of every run: ticker, trade name, legal name, in page order."""
    return extract.listing_rows(_pages(spark, source_dir, "listing", "listing"))


def detail_cells(spark, source_dir):
    """Every cell of every detail page's w728 blocks."""
    return extract.detail_cells(_pages(spark, source_dir, "cells", "detail"))


def label_value_pairs(spark, source_dir):
    """Data cells paired with the label pending before them."""
    return extract.label_value_pairs(_pages(spark, source_dir, "pairs", "detail"))


def detail_attributes(spark, source_dir):
    """Canonical label key to value per detail page, the last pair winning."""
    return extract.detail_attributes(_pages(spark, source_dir, "attrs", "detail"))


def dividend_links(spark, source_dir):
    """Absolute URL of each detail page's dividend-history link."""
    return extract.dividend_links(_pages(spark, source_dir, "dividend_url", "detail"))


def dividend_page_status(spark, source_dir):
    """Dividend pages classified as rows, a valid empty history, or missing."""
    return extract.dividend_page_status(_pages(spark, source_dir, "dividend_rows no_dividends", "dividend"))


def dividend_rows_extract(spark, source_dir):
    """Raw cell text of every dividend table row."""
    return extract.dividend_rows_extract(_pages(spark, source_dir, "dividend_rows", "dividend"))


def detail_page_match(spark, source_dir):
    """Listing rows joined to their ticker's detail capture in the same run."""
    return extract.detail_page_match(_pages(spark, source_dir, "listing"))


def dividend_page_match(spark, source_dir):
    """Detail pages joined to the capture of their dividend link in the same run."""
    return extract.dividend_page_match(_pages(spark, source_dir, "dividend_url dividend_rows no_dividends"))


def linked_pages(spark, source_dir):
    """What each fetched page is by the link that led to it, whatever its path."""
    return extract.linked_pages(_pages(spark, source_dir, "listing dividend_url dividend_rows"))


def capture_coverage(spark, source_dir):
    """Per run: listed tickers and how many reached each page."""
    caps = t.captures(spark, source_dir)
    return extract.capture_coverage(cap.parse_once(caps, ("listing", "dividend_url")), caps)


def duplicate_listings(spark, source_dir):
    """Tickers listed more than once in a run, with their positions."""
    return extract.duplicate_listings(_pages(spark, source_dir, "listing", "listing"))


def page_changes(spark, source_dir):
    """Whether each detail or dividend page's content changed between runs."""
    return extract.page_changes(_pages(spark, source_dir, "content_digest", "detail", "dividend"))


def canonical_labels(spark, source_dir):
    """Raw detail-page labels with their canonical key and counts."""
    return extract.canonical_labels(_pages(spark, source_dir, "pairs", "detail"))


def unknown_labels(spark, source_dir):
    """Canonical keys on detail pages that the company layout does not read."""
    return extract.unknown_labels(_pages(spark, source_dir, "attrs", "detail"))


def canonical_codes(spark, source_dir):
    """Canonical tickers and dividend kinds with their raw forms."""
    return extract.canonical_codes(_pages(spark, source_dir, "listing dividend_rows", "listing", "dividend"))


def integer_values(spark, source_dir):
    """Integer company attributes parsed, malformed text flagged."""
    return extract.integer_values(_pages(spark, source_dir, "attrs", "detail"))


def decimal_values(spark, source_dir):
    """Decimal company attributes parsed, malformed text flagged."""
    return extract.decimal_values(_pages(spark, source_dir, "attrs", "detail"))


def date_values(spark, source_dir):
    """Quote and balance-sheet dates parsed, malformed text flagged."""
    return extract.date_values(_pages(spark, source_dir, "attrs", "detail"))


# Ingest -------------------------------------------------------------------

def _run_pages(spark, source_dir, run):
    """The run (default: the greatest run id in the captures) and its pages."""
    caps = t.captures(spark, source_dir)
    run = run if run is not None else funds.latest_run(caps, "run_id")
    return run, cap.parse_pages(caps, records.PAGE_FIELDS, run)


def _run_outcome(spark, source_dir, run):
    run, pages = _run_pages(spark, source_dir, run)
    return materialize(records.outcomes(pages, run))


def ticker_outcomes(spark, source_dir, run=None):
    """Per listing row of a run: stored, or the first failure that stops it."""
    return records.ticker_outcomes(_run_outcome(spark, source_dir, run))


def refetch_plan(spark, source_dir, run=None):
    """Pages a run still needs, for the crawler to fetch again."""
    run, pages = _run_pages(spark, source_dir, run)
    return records.refetch_plan(materialize(records.outcomes(pages, run)), funds.in_run(t.captures(spark, source_dir), run, "run_id"), pages)


def company_records(spark, source_dir, run=None):
    """Typed company rows of a run in the stored layout."""
    return records.company_records(_run_outcome(spark, source_dir, run))


def dividend_records(spark, source_dir, run=None):
    """Typed dividend rows of a run's stored companies."""
    return records.dividend_records(_run_outcome(spark, source_dir, run))


def ingest_run(spark, source_dir, run=None, store=None):
    """Ingest one run into the store; one outcome row per listing row."""
    return ing.ingest_run_query(spark, source_dir, run, store)


def ingest_backfill(spark, source_dir, store=None):
    """Ingest every captured run, each into its own partition."""
    return ing.ingest_backfill_query(spark, source_dir, store)


def stable_row_keys(spark, source_dir):
    """The 64-bit id of every company, dividend and error row built from the captures."""
    built = ing.build_runs(t.captures(spark, source_dir))
    none = F.lit(None).cast("int")
    rows = lambda table, df, pos, row_id: df.select(
        F.lit(table).alias("table_name"), "codigoexec", "list_url", "row_pos", pos.alias("div_pos"), row_id.alias("id")
    )
    companies = rows("empresa", built["companies"], none, F.col("company.id"))
    dividends = rows("provento", built["provento"], F.col("div_pos"), F.col("id"))
    return companies.union(dividends).union(rows("errors", built["errors"], none, F.col("id")))


# Fund reports -------------------------------------------------------------

def latest_run_assets(spark, source_dir):
    """Fund snapshots of the latest stored run."""
    return funds.latest_run_assets(t.fii(spark, source_dir))


def payment_metrics(spark, source_dir):
    """Per fund snapshot: payout yield, spreads and last payment date."""
    return funds.payment_metrics(t.fii(spark, source_dir), t.rendimento(spark, source_dir))


def _stored_metrics(spark, source_dir, totals_dir, run):
    """The run (default: the latest) and, with ``totals_dir``, its payment metrics from the totals kept there."""
    run = run if run is not None else funds.latest_run(t.fii(spark, source_dir))
    if totals_dir is None or run is None:
        return {"run": run}
    totals = update_payment_totals(spark, source_dir, totals_dir)
    return {"run": run, "metrics": run_metrics(t.fii(spark, source_dir), totals, run)}


def income_screen(spark, source_dir, run=None, totals_dir=None, **params):
    """Latest-run funds with high, steady, recent payouts, cheapest first."""
    stored = _stored_metrics(spark, source_dir, totals_dir, run)
    return funds.income_screen(t.fii(spark, source_dir), t.rendimento(spark, source_dir), **stored, **params)


def screen_funnel(spark, source_dir, **params):
    """How many latest-run funds each screen condition removes."""
    return funds.screen_funnel(t.fii(spark, source_dir), t.rendimento(spark, source_dir), **params)


def screen_by_run(spark, source_dir, **params):
    """The income screen replayed for every stored run."""
    return funds.screen_by_run(t.fii(spark, source_dir), t.rendimento(spark, source_dir), **params)


def screen_backtest(spark, source_dir, **params):
    """What each run's screen picks earned until the next run."""
    return funds.screen_backtest(t.fii(spark, source_dir), t.rendimento(spark, source_dir), **params)


def subtype_summary(spark, source_dir, run=None, totals_dir=None):
    """Per type and subtype of the latest run: count and mean yields and price to book."""
    stored = _stored_metrics(spark, source_dir, totals_dir, run)
    return funds.subtype_summary(t.fii(spark, source_dir), t.rendimento(spark, source_dir), **stored)


def type_counts(spark, source_dir, run=None):
    """Fund snapshots per type in the latest run."""
    return funds.type_counts(t.fii(spark, source_dir), run)


def error_digest(spark, source_dir, run=None):
    """Per error message of a run (default: the latest company run): count and tickers."""
    run = run if run is not None else funds.latest_run(t.empresa(spark, source_dir))
    return funds.error_digest(t.errors(spark, source_dir), run)


def report_bundle(spark, source_dir, out_dir=None, run=None, totals_dir=None, **params):
    """Error digest, subtype summary and income screen pinned to one run, each written to its own folder."""
    out_dir = out_dir or scratch_path(spark, "reports")
    return funds.report_bundle(
        t.fii(spark, source_dir), t.rendimento(spark, source_dir), t.errors(spark, source_dir),
        out_dir=out_dir, **_stored_metrics(spark, source_dir, totals_dir, run), **params,
    )


def trailing_yield(spark, source_dir, as_of=None):
    """Latest-run funds: trailing-twelve-month payouts over price."""
    return funds.trailing_yield(t.fii(spark, source_dir), t.rendimento(spark, source_dir), as_of)


def yield_gap(spark, source_dir):
    """Quoted yield against the yield computed from stored payments."""
    return funds.yield_gap(t.fii(spark, source_dir), t.rendimento(spark, source_dir))


def payment_intervals(spark, source_dir):
    """Per fund: gaps between its distinct payment dates."""
    return funds.payment_intervals(t.fii(spark, source_dir), t.rendimento(spark, source_dir))


def metric_rounding(spark, source_dir):
    """Fund price, yield and price to book rounded for display."""
    return funds.metric_rounding(t.fii(spark, source_dir))


def fund_dividend_calendar(spark, source_dir, **params):
    """Per latest-run fund: expected payment day, regularity and missed payments."""
    return funds.fund_dividend_calendar(t.fii(spark, source_dir), t.rendimento(spark, source_dir), **params)


# Companies through the report adapter --------------------------------------

def report_adapter(spark, source_dir, per_share=False):
    """Stored companies and dividends in the fund-report shape."""
    return adapter.report_adapter(t.empresa(spark, source_dir), t.provento(spark, source_dir), per_share)


def company_income_screen(spark, source_dir, **params):
    """The income screen on crawled companies, sector exclusions chosen by the caller."""
    return adapter.company_income_screen(
        t.empresa(spark, source_dir), t.provento(spark, source_dir), **params
    )


def company_dividend_screen(spark, source_dir, **params):
    """The income screen on crawled companies with dividends per single share."""
    return adapter.company_dividend_screen(t.empresa(spark, source_dir), t.provento(spark, source_dir), **params)


def sector_summary(spark, source_dir, run=None):
    """The subtype summary per sector and subsector of the latest company run."""
    return adapter.sector_summary(t.empresa(spark, source_dir), t.provento(spark, source_dir), run)


# Company history ------------------------------------------------------------

def dividend_history(spark, source_dir):
    """One row per distinct dividend of a ticker, with the runs that carried it."""
    return history.dividend_history(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def dividend_revisions(spark, source_dir):
    """Past dividends removed from or added to a ticker's history between runs."""
    return history.dividend_revisions(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def dividend_first_seen(spark, source_dir):
    """First run listing each distinct dividend and the disclosure lag."""
    return history.dividend_first_seen(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def dividend_streaks(spark, source_dir, last_year=None):
    """Per company: years in a row in which it paid, and raised, its dividend."""
    return history.dividend_streaks(t.empresa(spark, source_dir), t.provento(spark, source_dir), last_year)


def monthly_payouts(spark, source_dir):
    """Distinct-dividend totals per payment month and kind."""
    return history.monthly_payouts(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def run_changes(spark, source_dir):
    """Per ticker: price, yield and price-to-book change between consecutive runs."""
    return history.run_changes(t.empresa(spark, source_dir))


def sector_migration(spark, source_dir):
    """Tickers whose sector, subsector or share type changed between runs."""
    return history.sector_migration(t.empresa(spark, source_dir))


def total_return(spark, source_dir):
    """Per ticker: price change plus dividends between consecutive runs."""
    return history.total_return(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def listing_changes(spark, source_dir):
    """Tickers entering or leaving the crawl between consecutive runs."""
    return history.listing_changes(t.empresa(spark, source_dir), t.errors(spark, source_dir))


def company_current_merge(spark, source_dir, table_dir=None):
    """Newest stored row per ticker, upserted into the current table in ``table_dir``.

    The stored rows are merged with what the table holds already; applying
    runs again, or in another order, changes nothing.
    """
    empresa = t.empresa(spark, source_dir)
    state = history.upsert_current_table(empresa, table_dir or scratch_path(spark, "current"))
    return history.current_view(state).select(*empresa.columns, "first_run", "n_runs")


# Quality ----------------------------------------------------------------------

def required_field_violations(spark, source_dir):
    """Stored rows holding null in a required column."""
    return quality.required_field_violations(
        t.empresa(spark, source_dir), t.provento(spark, source_dir), t.errors(spark, source_dir)
    )


def key_integrity(spark, source_dir):
    """Duplicate ids and dividends pointing at no company."""
    return quality.key_integrity(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def run_reconciliation(spark, source_dir):
    """Per run: companies, errors, tickers, dividends, orphans and misfiled dividends."""
    return quality.run_reconciliation(
        t.empresa(spark, source_dir), t.provento(spark, source_dir), t.errors(spark, source_dir)
    )


def error_rate_by_run(spark, source_dir):
    """Per run: errors next to companies and the most frequent message."""
    return quality.error_rate_by_run(t.empresa(spark, source_dir), t.errors(spark, source_dir))


def error_classes(spark, source_dir):
    """Stored raw error messages mapped to stable failure codes."""
    return quality.error_classes(t.errors(spark, source_dir))


def stale_quotes(spark, source_dir, days=30):
    """Company rows whose last quote lags their run date by more than ``days``."""
    return quality.stale_quotes(t.empresa(spark, source_dir), days)


def market_cap_consistency(spark, source_dir, rel=0.05):
    """Company rows whose market value disagrees with price times shares."""
    return quality.market_cap_consistency(t.empresa(spark, source_dir), rel)


# Analytics ----------------------------------------------------------------------


# Research ------------------------------------------------------------------------

def balance_history(spark, source_dir):
    """Company figures per balance sheet, with growth and later restatements."""
    return research.balance_history(t.empresa(spark, source_dir))


def column_drift(spark, source_dir, min_keep=0.5, max_factor=10.0):
    """Company columns whose fill or median jumped between runs."""
    return research.column_drift(t.empresa(spark, source_dir), min_keep, max_factor)


def dividend_coverage(spark, source_dir, as_of=None):
    """Whether latest-run companies earn what they pay out."""
    return research.dividend_coverage(t.empresa(spark, source_dir), t.provento(spark, source_dir), as_of)


def share_class_gap(spark, source_dir):
    """Price ratios between an issuer's share classes against their past."""
    return research.share_class_gap(t.empresa(spark, source_dir))


def sector_index(spark, source_dir):
    """Chained total-return index per sector and for the market."""
    return research.sector_index(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def factor_backtest(spark, source_dir):
    """How well each company measure foretold returns until the next run."""
    return research.factor_backtest(t.empresa(spark, source_dir), t.provento(spark, source_dir))


def screen_changes(spark, source_dir, **params):
    """Funds that entered or left the income screen between runs, and why."""
    return research.screen_changes(t.fii(spark, source_dir), t.rendimento(spark, source_dir), **params)


def forecast_backtest(spark, source_dir, months=6):
    """Each run's forecast of the next month's payouts against what funds paid."""
    return research.forecast_backtest(t.fii(spark, source_dir), t.rendimento(spark, source_dir), months)
