"""Declared schemas and readers for the stored and captured tables.

Every read names its schema, so a changed file fails loudly instead of
silently re-typing a column, and Parquet scans prune to the columns a job
selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundlens.sources.layout import company_schema, struct_of
from fundlens.sources.store import current_rows, is_store

CAPTURES = struct_of(
    "capture_id bigint, run_id string, url string, fetched_at timestamp, "
    "http_status int, html string"
)
EMPRESA = company_schema()
PROVENTO = struct_of(
    "id bigint, papel bigint, dtpgto date, valor double, tipo string, "
    "qntacoes bigint, codigoexec string"
)
ERRORS = struct_of("id bigint, codigoexec string, papel string, msg string")
FII = struct_of(
    "id bigint, codigoexec string, codigo string, tipo string, subtipo string, "
    "cotacao double, dy double, pvpa double, url string, notas string"
)
RENDIMENTO = struct_of("fii bigint, dtpagamento date, rendimento double")

OUTCOME = struct_of(
    "codigoexec string, list_url string, row_pos int, papel string, msg string, n_companies int, n_dividends int"
)

#: Tables that the ingest jobs write.
STORED = ("provento", "errors", "empresa", "outcome")

SCHEMAS: dict[str, T.StructType] = {
    "outcome": OUTCOME,
    "captures": CAPTURES,
    "empresa": EMPRESA,
    "provento": PROVENTO,
    "errors": ERRORS,
    "fii": FII,
    "rendimento": RENDIMENTO,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Current rows of a table of a store, with the listing row that each was built from and the detail of errors."""
    schema = SCHEMAS[name]
    source = "list_url string, row_pos int, " + ("detail string, " if name == "errors" else "")
    more = [f for f in struct_of(f"{source}version string") if f.name not in schema.fieldNames()]
    return current_rows(spark.read.schema(T.StructType([*schema.fields, *more])).parquet(table_path(store, name)), store)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema.

    ``source_dir`` holds one Parquet file or folder per table
    (``<dir>/<name>.parquet``), or is a store that the ingest jobs wrote, of
    which each run's current rows are read.  Columns come back in declared order.
    """
    schema = SCHEMAS[name]
    if name in STORED and is_store(spark, source_dir):
        return stored_table(spark, source_dir, name).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(table_path(source_dir, name)).select(*schema.fieldNames())


def captures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "captures")


def empresa(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "empresa")


def provento(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "provento")


def errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "errors")


def fii(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fii")


def rendimento(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "rendimento")
