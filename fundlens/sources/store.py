"""The run-partitioned store of companies, dividends and errors, changed one commit at a time.

A commit writes the rows of some runs to new files and then names, in one
small file under ``<store>/commits``, the version that now holds those runs.
Readers take each run from the version last committed for it, so a write that
stops at any point leaves them with the old rows of all tables, and no file is
ever changed or removed.

A commit may also amend a run: it then holds the rows built from some of the
run's listing rows only, and names those in the table ``amended``.  Readers take
what was built from a listing row from the last version that dealt with it.

Layout: ``<store>/<table>.parquet/version=<version>/codigoexec=<run>/``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import path_exists


def _commits(store: str) -> str:
    return f"{store.rstrip('/')}/commits"


def is_store(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, _commits(folder))


#: What a stored row was built from: a row of a run's listing.
LISTING_ROW = ["codigoexec", "list_url", "row_pos"]


def _committed(spark: SparkSession, store: str) -> DataFrame:
    """(run, version, amends); commits that say nothing of ``amends`` hold whole runs."""
    commits = spark.read.schema("run string, version string, amends boolean").json(_commits(store))
    return commits.fillna(False, ["amends"])


def current_versions(spark: SparkSession, store: str) -> dict[str, str]:
    """The version that last held each run as a whole: one entry for each crawl run."""
    if not is_store(spark, store):
        return {}
    whole = _committed(spark, store).where("NOT amends")
    return {r.run: r.version for r in whole.groupBy("run").agg(F.max("version").alias("version")).collect()}


def amendments(spark: SparkSession, store: str) -> dict[str, list[str]]:
    """The versions that amended each run since it was last written as a whole; runs without any are left out."""
    if not is_store(spark, store):
        return {}
    whole = F.max(F.when(~F.col("amends"), F.col("version")))
    runs = _committed(spark, store).groupBy("run").agg(whole.alias("whole"), F.sort_array(F.collect_set(F.when(F.col("amends"), F.col("version")))).alias("parts"))
    later = runs.select("run", F.filter("parts", lambda v: v > F.col("whole")).alias("parts")).where(F.size("parts") > 0)
    return {r.run: r.parts for r in later.collect()}


def _is_of(versions: dict[str, list[str]]) -> Column:
    """Whether a row's files are of one of its run's ``versions``; reads partition columns only, so others are never opened."""
    named = [x for run, names in versions.items() for x in (F.lit(run), F.array(*map(F.lit, names)))]
    known = F.create_map(*named).cast("map<string,array<string>>")
    return F.array_contains(F.try_element_at(known, F.col("codigoexec")), F.col("version"))


def current_rows(rows: DataFrame, store: str) -> DataFrame:
    """Of all ``rows`` of a table, with ``version`` and the columns of ``LISTING_ROW``, those that are current.

    Only rows of amended runs are compared with the list of amended rows.
    """
    spark = rows.sparkSession
    whole, parts = current_versions(spark, store), amendments(spark, store)
    plain = rows.where(_is_of({run: [version] for run, version in whole.items() if run not in parts}))
    if not parts:
        return plain
    amended = spark.read.schema("list_url string, row_pos int, version string, codigoexec string").parquet(f"{store.rstrip('/')}/amended.parquet")
    last = amended.where(_is_of(parts)).groupBy(*LISTING_ROW).agg(F.max("version").alias("_last"))
    mixed = rows.where(_is_of({run: [whole[run], *names] for run, names in parts.items()})).join(last, LISTING_ROW, "left")
    return plain.unionByName(mixed.where(F.coalesce(F.col("_last") == F.col("version"), F.lit(True))).select(rows.columns))


def write_version(tables: dict[str, DataFrame], store: str) -> str:
    """Writes the rows of ``tables`` (each with ``codigoexec``), in their order, to a new version that no reader sees yet."""
    spark = next(iter(tables.values())).sparkSession
    latest = (_committed(spark, store).agg(F.max("version")).first()[0] if is_store(spark, store) else None) or "0"
    version = f"v{int(latest.strip('v').split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:8]}"
    for name, rows in tables.items():
        rows.write.partitionBy("codigoexec").parquet(f"{store.rstrip('/')}/{name}.parquet/version={version}")
    return version


def commit(spark: SparkSession, store: str, version: str, runs: list[str], amends: bool = False) -> None:
    """Makes ``version`` the current one of ``runs``, those without rows in it included, or one that amends them."""
    names = F.array(*map(F.lit, runs)).cast("array<string>")
    spark.range(1, numPartitions=1).select(F.explode(names).alias("run"), F.lit(version).alias("version"), F.lit(amends).alias("amends")).write.mode("append").json(_commits(store))


def replace_runs(tables: dict[str, DataFrame], store: str, runs: list[str]) -> None:
    """Replaces the rows of ``runs`` in all ``tables`` at once."""
    spark = next(iter(tables.values())).sparkSession
    commit(spark, store, write_version(tables, store), runs)


def amend_runs(tables: dict[str, DataFrame], amended: DataFrame, store: str, runs: list[str]) -> None:
    """Replaces what ``tables`` hold of the listing rows ``amended`` of ``runs``; all other rows stay as they are."""
    version = write_version(tables | {"amended": amended.select(*LISTING_ROW)}, store)
    commit(amended.sparkSession, store, version, runs, amends=True)
