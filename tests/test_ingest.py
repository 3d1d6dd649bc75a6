"""Ingest invariants on the smallest captures: routing, keys, reruns, resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlens.operators import captures as cap
from fundlens.operators import extract, records
from fundlens.plans import ingest as ing
from fundlens.sources.store import current_versions, write_version
from fundlens.sources.tables import captures, read_table


@pytest.fixture(scope="module")
def caps(spark, sf0001):
    return captures(spark, sf0001)


@pytest.fixture(scope="module")
def run(caps):
    return ing.latest_run(caps, "run_id")


def _store_rows(spark, store, table):
    return sorted(tuple(r) for r in read_table(spark, store, table).collect())


def test_every_listing_row_is_stored_or_failed(spark, caps, run, tmp_path):
    store = str(tmp_path / "store")
    result = ing.ingest_run(spark, caps, store, run).collect()
    listing = extract.listing_rows(cap.parse_pages(caps, ("listing",), run)).count()
    assert len(result) == listing
    companies = read_table(spark, store, "empresa").count()
    errors = read_table(spark, store, "errors").count()
    assert companies + errors == listing
    assert companies == sum(r["n_companies"] for r in result)
    assert read_table(spark, store, "provento").count() == sum(r["n_dividends"] for r in result)
    dividends = read_table(spark, store, "provento")
    ids = read_table(spark, store, "empresa").select(F.col("id").alias("papel"))
    assert dividends.join(ids, "papel", "left_anti").count() == 0


def test_rerun_is_idempotent(spark, caps, run, tmp_path):
    store = str(tmp_path / "store")
    ing.ingest_run(spark, caps, store, run).count()
    before = {t: _store_rows(spark, store, t) for t in ("empresa", "provento", "errors")}
    ing.ingest_run(spark, caps, store, run).count()
    after = {t: _store_rows(spark, store, t) for t in ("empresa", "provento", "errors")}
    assert before == after


def test_resume_completes_partial_run(spark, caps, run, tmp_path):
    full = str(tmp_path / "full")
    ing.ingest_run(spark, caps, full, run).count()
    partial = str(tmp_path / "partial")
    rows = ing.stored_rows(ing.build_runs(caps, run))
    write_version({"provento": rows["provento"].limit(3)}, partial)
    ing.ingest_resume(spark, caps, partial, run).count()
    for t in ("empresa", "provento", "errors"):
        assert _store_rows(spark, partial, t) == _store_rows(spark, full, t)
    before = current_versions(spark, partial)
    ing.ingest_resume(spark, caps, partial, run).count()
    assert current_versions(spark, partial) == before


def test_ids_do_not_depend_on_partitioning(spark, caps, run):
    a = ing.build_runs(caps, run)["empresa"].select("id").collect()
    b = ing.build_runs(caps.repartition(7), run)["empresa"].select("id").collect()
    assert sorted(a) == sorted(b)


def test_stopped_write_leaves_the_old_rows(spark, caps, run, tmp_path):
    store = str(tmp_path / "store")
    ing.ingest_run(spark, caps, store, run)
    before = {t: _store_rows(spark, store, t) for t in ing.STORED_COLUMNS}
    rows = ing.stored_rows(ing.build_runs(caps, run))
    for stop in (1, 2, 3):
        write_version({t: rows[t].limit(1) for t in list(rows)[:stop]}, store)
        assert {t: _store_rows(spark, store, t) for t in ing.STORED_COLUMNS} == before


def test_ids_that_collide_are_told_apart(spark, caps, run, monkeypatch):
    """With only 40 different hashes at first, ids still come out distinct and the same on a rerun."""
    whole = records.row_key
    few = lambda table, *cols: whole(table, *cols) if " " in table else F.pmod(whole(table, *cols), F.lit(40))
    monkeypatch.setattr(records, "row_key", few)
    built = [ing.build_runs(c, run) for c in (caps, caps.repartition(5))]
    assert ing.key_problems(built[0]).isEmpty()
    for table in ing.STORED_COLUMNS:
        first, second = (sorted(map(str, ing.stored_rows(b)[table].collect())) for b in built)
        assert first == second
    assert built[0]["provento"].count() > 40


def test_one_bad_run_does_not_keep_others_out(spark, caps, tmp_path, monkeypatch):
    store, runs = str(tmp_path / "store"), ing.run_ids(caps)
    write = ing.versions.replace_runs

    def fail_on_first(tables, store, named):
        if runs[0] in named:
            raise OSError("made up for the test")
        write(tables, store, named)

    monkeypatch.setattr(ing.versions, "replace_runs", fail_on_first)
    with pytest.raises(ing.KeyCheckError, match=runs[0]):
        ing.ingest_backfill(spark, caps, store)
    assert sorted(current_versions(spark, store)) == runs[1:]
