"""Ingest crawl runs from captured pages into the store of companies, dividends and errors.

One ingest, of one run or of many:

1. parse the runs' pages once (filter pushed to the scan) and store the fields;
2. build the outcome of every listing row and materialise it, so the three
   tables and the returned rows come from one computation;
3. give every row an id and check that each dividend's company is there;
4. write the runs' rows of all three tables, and the outcomes, to a new version, each table in
   one job, and commit it (see :mod:`fundlens.sources.store`).

Ids are hashes of the run and the row's source position, so a rerun stores
identical rows; other runs are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import records
from fundlens.operators.captures import latest_pages, parse_pages
from fundlens.operators.funds import latest_run
from fundlens.session import scratch_path, stored
from fundlens.sources import store as versions
from fundlens.sources.layout import COMPANY_COLUMNS
from fundlens.sources.tables import STORED, read_table, stored_table
from fundlens.sources.tables import captures as read_captures

# Dividends and errors are written before companies.
STORED_COLUMNS = {
    "provento": ["id", "papel", "dtpgto", "valor", "tipo", "qntacoes", "codigoexec"],
    "errors": ["id", "codigoexec", "papel", "msg", "detail"],
    "empresa": COMPANY_COLUMNS,
}


class KeyCheckError(RuntimeError):
    """Raised when built rows would break the store's keys; their runs are not written."""


def build_runs(captures: DataFrame, run: str | None = None) -> dict[str, DataFrame]:
    """Outcome, company, dividend and error rows of one run, or of every run."""
    return build_from_pages(parse_pages(captures, records.PAGE_FIELDS, run), run)


def build_from_pages(pages: DataFrame, run: str | None = None, only: DataFrame | None = None) -> dict[str, DataFrame]:
    """As :func:`build_runs`, from already parsed pages.

    The outcome is stored once, so the tables and the returned rows all read
    one computation, each its own columns only.
    """
    outcome = records.with_distinct_companies(stored(records.outcomes(pages, run, only), "outcome"))
    return {
        "outcome": records.run_outcome_rows(outcome),
        "companies": outcome.where(F.col("msg").isNull()),
        "empresa": outcome.where(F.col("msg").isNull()).select("company.*", "list_url", "row_pos"),
        "provento": records.keyed_dividends(outcome),
        "errors": records.keyed_errors(outcome),
    }


def only_runs(built: dict[str, DataFrame], runs: list[str]) -> dict[str, DataFrame]:
    return {k: v.where(F.col("codigoexec").isin(runs)) for k, v in built.items()}


def key_problems(built: dict[str, DataFrame]) -> DataFrame:
    """(codigoexec, table_name, id) of repeated ids within a run and of dividends whose company is not built."""
    found = []
    for table in STORED_COLUMNS:
        counts = built[table].groupBy("codigoexec", "id").count().where(F.col("count") > 1)
        found.append(counts.select("codigoexec", F.lit(table).alias("table_name"), "id"))
    companies = built["empresa"].select("codigoexec", F.col("id").alias("papel"))
    orphans = built["provento"].join(companies, ["codigoexec", "papel"], "left_anti")
    return found[0].union(found[1]).union(found[2]).union(orphans.select("codigoexec", F.lit("orphan_dividend"), "id"))


def stored_rows(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What the store keeps: the columns of each table and the listing row that a row was built from."""
    return {table: built[table].select(*columns, "list_url", "row_pos") for table, columns in STORED_COLUMNS.items()}


def rows_with_outcome(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """As :func:`stored_rows`, with the outcome of every listing row."""
    return stored_rows(built) | {"outcome": built["outcome"]}


def runs_with_taken_ids(built: dict[str, DataFrame], amended: DataFrame, store: str) -> list[str]:
    """Runs in which a built row got an id that the store holds for another listing row, not among the ``amended``."""
    found = None
    for table in STORED_COLUMNS:
        new = built[table].select("codigoexec", "id")
        kept = stored_table(new.sparkSession, store, table).select(*versions.LISTING_ROW, "id")
        taken = kept.join(new, ["codigoexec", "id"], "left_semi").join(amended, versions.LISTING_ROW, "left_anti").select("codigoexec")
        found = taken if found is None else found.union(taken)
    return [r[0] for r in found.distinct().collect()]


def update_runs(landed: DataFrame, arrived: DataFrame, store: str, merge_after: int = 50) -> None:
    """Brings ``store`` up to date with the parsed captures ``arrived``, which are among the ``landed`` ones.

    A run that the store lacks is built whole.  Of other runs only the listing
    rows that the new pages bear on are built again and replaced.  After
    ``merge_after`` such changes a run is written as a whole again, so that
    readers have few files to compare.  In the rare case that a new id is taken
    by another row, the run is built whole, which tells the two apart.
    """
    spark = landed.sparkSession
    known = versions.current_versions(spark, store)
    arrived_runs = run_ids(arrived)
    whole, runs = [r for r in arrived_runs if r not in known], [r for r in arrived_runs if r in known]
    if runs:
        pages, new = (df.where(F.col("run_id").isin(runs)) for df in (landed, arrived))
        # Both lists are stored, so that Spark knows their size: short ones are sent to the pages, which then stay where they are.
        rows = stored(records.affected_rows(pages, new), "rows")
        urls = stored(records.urls_of_rows(pages, rows), "urls")
        built = build_from_pages(latest_pages(pages.join(urls, ["run_id", "url"], "left_semi").select(pages.columns)), only=rows)
        amended = rows.select(F.col("run_id").alias("codigoexec"), "list_url", "row_pos")
        taken = runs_with_taken_ids(built, amended, store)
        whole, runs = whole + taken, [r for r in runs if r not in taken]
        if runs:
            built, amended = only_runs(built, runs), amended.where(F.col("codigoexec").isin(runs))
            versions.amend_runs(rows_with_outcome(built), amended, store, runs)
    if whole:
        built = build_from_pages(latest_pages(landed.where(F.col("run_id").isin(whole))))
        versions.replace_runs(rows_with_outcome(built), store, whole)
    merge_amendments(spark, store, merge_after)


def merge_amendments(spark: SparkSession, store: str, least: int = 1) -> None:
    """Writes runs that were amended ``least`` times or more as a whole again; their rows stay the same."""
    runs = [run for run, parts in versions.amendments(spark, store).items() if len(parts) >= least]
    if runs:
        tables = {t: stored_table(spark, store, t).where(F.col("codigoexec").isin(runs)).drop("version") for t in STORED}
        versions.replace_runs(tables, store, runs)


def write_runs(built: dict[str, DataFrame], store: str, runs: list[str]) -> None:
    """Checks the keys of the built rows and puts them in place of what ``store`` holds of ``runs``.

    All runs are written in one job per table.  Runs with unsound keys are set
    aside; if the job fails, runs are written one by one, so that one that
    cannot be written does not keep the others out.  Either way the failed
    runs are named in the error that is raised at the end.
    """
    failed = {r.codigoexec: KeyCheckError("unsound keys") for r in key_problems(built).select("codigoexec").distinct().collect()}
    sound = [run for run in runs if run not in failed]
    try:
        if sound:
            versions.replace_runs(rows_with_outcome(only_runs(built, sound) if failed else built), store, sound)
    except Exception as error:
        if len(runs) == 1:
            raise
        for run in sound:
            try:
                versions.replace_runs(rows_with_outcome(only_runs(built, [run])), store, [run])
            except Exception as own:
                failed[run] = own
        if not failed:
            return
        raise KeyCheckError(f"runs not written: {sorted(failed)}") from error
    if failed:
        raise KeyCheckError(f"runs not written: {sorted(failed)}")


def ingest_run(
    spark: SparkSession, captures: DataFrame, store: str, run: str | None = None
) -> DataFrame:
    """Ingest one run (default: the greatest run id in ``captures``) into ``store``.

    Returns one row per listing row: codigoexec, list_url, row_pos, papel,
    msg, n_companies, n_dividends.
    """
    run = run if run is not None else latest_run(captures, "run_id")
    built = build_runs(captures, run)
    write_runs(built, store, [run])
    return built["outcome"]


def ingest_run_query(
    spark: SparkSession, source_dir: str, run: str | None = None, store: str | None = None
) -> DataFrame:
    """Ingest a run of ``<source_dir>/captures.parquet`` into ``store``.

    Without ``store`` a new store folder is made under the checkpoint folder.
    """
    store = store or scratch_path(spark, "store")
    return ingest_run(spark, read_captures(spark, source_dir), store, run)


def run_ids(captures: DataFrame) -> list[str]:
    """Distinct run ids of the captures, in text order (a small list)."""
    return [r[0] for r in captures.select("run_id").distinct().orderBy("run_id").collect()]


def ingest_backfill(spark: SparkSession, captures: DataFrame, store: str) -> DataFrame:
    """Ingest every run present in the captures, each into its own partition.

    A run that cannot be written leaves the others written and can be redone
    alone with :func:`ingest_run`; the error raised at the end names it.  A
    capture belongs to the run its ``run_id`` names, however late it came, and
    runs without a usable listing are stored too, as empty ones.
    """
    built = build_runs(captures)
    write_runs(built, store, run_ids(captures))
    return built["outcome"]


def ingest_backfill_query(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    store = store or scratch_path(spark, "store")
    return ingest_backfill(spark, read_captures(spark, source_dir), store)


def _same_rows(have: DataFrame, want: DataFrame) -> bool:
    return have.exceptAll(want).isEmpty() and want.exceptAll(have).isEmpty()


def ingest_resume(
    spark: SparkSession, captures: DataFrame, store: str, run: str | None = None
) -> DataFrame:
    """Finish an ingest of ``run`` that stopped midway.

    What a stopped ingest wrote was never committed, so readers still see the
    run as it was.  If the store's rows of the run differ from those that an
    uninterrupted ingest gives, they are replaced in one commit; resuming a
    complete run writes nothing.  Other runs are never touched.
    """
    run = run if run is not None else latest_run(captures, "run_id")
    built = build_runs(captures, run)
    complete = run in versions.current_versions(spark, store)
    for table, rows in stored_rows(built).items():
        if complete:
            have = read_table(spark, store, table).where(F.col("codigoexec") == F.lit(run))
            complete = _same_rows(have, rows.select(have.columns))
    if not complete:
        write_runs(built, store, [run])
    return built["outcome"]
