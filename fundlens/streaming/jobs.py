"""Structured Streaming jobs over captures and the error table.

Each job reads its table as a file stream with a declared schema, keeps its
state in Spark's state store or in a sink keyed by micro-batch id, and
checkpoints to a folder, so a restart resumes where the last committed batch
ended and a replayed batch overwrites its own output instead of adding to it.

The ``(spark, source_dir)`` functions run the stream to the end of the
available input (``availableNow``) and return the final result table.
Output and checkpoint folders default to new folders under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.pages import parsed_ddl
from fundlens.functions.values import canonical_kind, parse_date, parse_decimal, parse_integer
from fundlens.operators import extract
from fundlens.operators.captures import latest_of, latest_pages, page_kind, parse_captures, url_param
from fundlens.operators.records import PAGE_FIELDS
from fundlens.plans import ingest as ing
from fundlens.session import run_date, scratch_path
from fundlens.sources.tables import SCHEMAS, read_table, table_path


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``source_dir`` as a file stream with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as
    a single file is streamed from its folder, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def _folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None):
    base = out_dir or scratch_path(spark, name)
    return f"{base}/output", checkpoint or f"{base}/_checkpoint"


def upsert_log(output: str):
    """``foreachBatch`` sink: each batch's rows go to ``batch=<id>``, overwritten on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return write


def latest_by_key(spark: SparkSession, output: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Final table of an update-mode log: per key, the row of the latest batch."""
    log = spark.read.parquet(output)
    return latest_of(log, keys, order="batch").select(*columns)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def capture_rate_windows(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Captures and failed fetches per ten-minute fetch-time window and page kind.

    A streaming aggregation in update mode without a watermark: a row
    arriving however late updates its window (state grows with the number of
    windows, not with rows).
    """
    output, ckpt = _folders(spark, "capture-windows", out_dir, checkpoint)
    caps = read_stream(spark, source_dir, "captures")
    failed = ~F.coalesce(F.col("http_status") == 200, F.lit(False)) | F.col("html").isNull()
    counts = caps.groupBy(
        F.window("fetched_at", "10 minutes").start.alias("window_start"),
        page_kind(F.col("url")).alias("kind"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(failed, 1)).alias("failed"))
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_log(output))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return latest_by_key(spark, output, ["window_start", "kind"], ["window_start", "kind", "n", "failed"])


def stream_error_counts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running error counts per (run, message) with distinct tickers.

    Each micro-batch is reduced to (run, message, ticker, rows) and written
    under its batch id; the final counts combine those partials.  A restart
    replays at most the uncommitted batch, whose output it overwrites.
    """
    output, ckpt = _folders(spark, "error-counts", out_dir, checkpoint)
    errs = read_stream(spark, source_dir, "errors")

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("codigoexec", "msg", "papel").agg(F.count(F.lit(1)).alias("rows"))
        partial.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    q = (
        errs.writeStream.foreachBatch(write)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    log = spark.read.schema(
        "codigoexec string, msg string, papel string, rows bigint, batch int"
    ).parquet(output)
    return log.groupBy("codigoexec", "msg").agg(
        F.sum("rows").cast("bigint").alias("n"),
        F.count_distinct("papel").alias("tickers"),
    )


def page_quote(attrs: Column) -> tuple[Column, Column]:
    """Ticker and price of a detail page by its attribute map; a malformed price is null."""
    price, bad = parse_decimal(F.try_element_at(attrs, F.lit("cotacao")))
    return F.lower(F.try_element_at(attrs, F.lit("papel"))), F.when(~bad, price)


def stream_latest_quotes(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Latest quoted price per ticker as detail pages stream in.

    Per-ticker state lives in Spark's state store (a streaming ``max_by`` on
    (fetched_at, capture_id)), so a page arriving late in the stream still
    wins when it was fetched last.
    """
    output, ckpt = _folders(spark, "latest-quotes", out_dir, checkpoint)
    pages = parse_captures(read_stream(spark, source_dir, "captures"), ("attrs",), ("detail",))
    details = extract.detail_pages(pages).select(
        "capture_id", "run_id",
        F.timestamp_micros("fetched_us").alias("fetched_at"),
        extract.attribute_map(F.col("attrs")).alias("attrs"),
    )
    ticker, price = page_quote(F.col("attrs"))
    events = details.select("capture_id", "run_id", "fetched_at", ticker.alias("ticker"), price.alias("cotacao"))
    events = events.where(F.col("ticker").isNotNull() & F.col("cotacao").isNotNull())
    best = F.max_by(
        F.struct("cotacao", "fetched_at", "capture_id", "run_id"),
        F.struct("fetched_at", "capture_id"),
    )
    latest = events.groupBy("ticker").agg(best.alias("_e")).select("ticker", "_e.*")
    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert_log(output))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    log = spark.read.parquet(output)
    final = log.groupBy("ticker").agg(
        F.max_by(
            F.struct("cotacao", "fetched_at", "capture_id", "run_id"),
            F.struct("fetched_at", "capture_id"),
        ).alias("_e")
    )
    return final.select("ticker", "_e.*")


DIVIDEND_KEY = ["ticker", "dtpgto", "valor", "tipo", "qntacoes"]


def page_dividends(pages: DataFrame) -> DataFrame:
    """Valid dividend rows of parsed dividend pages, one per row of their tables."""
    rows = pages.select(
        "capture_id", "run_id",
        F.lower(url_param(F.col("url"), "papel")).alias("ticker"),
        F.explode("dividend_rows").alias("cells"),
    ).where(F.size("cells") >= 4)
    dt, dt_bad = parse_date(F.get("cells", 0))
    val, val_bad = parse_decimal(F.get("cells", 1))
    qnt, qnt_bad = parse_integer(F.get("cells", 3))
    valid = ~(dt_bad | val_bad | qnt_bad) & dt.isNotNull() & val.isNotNull() & qnt.isNotNull()
    return rows.where(valid).select(
        "capture_id", "run_id", "ticker", dt.alias("dtpgto"), val.alias("valor"),
        canonical_kind(F.get("cells", 2)).alias("tipo"), qnt.alias("qntacoes"),
    )


def stream_dividend_dedup(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Each distinct dividend once, across runs and retried fetches.

    A first stream parses every page once and appends its rows to ``pages``.  A
    second one reads those and appends each dividend to ``emitted`` when it
    first arrives; the seen set lives in Spark's state store, so later runs,
    retries and restarts emit nothing again.  The result is read from
    ``pages``: the dividends on captures that no later one supersedes, with
    the least capture id, which a late capture may still lower.
    """
    output, ckpt = _folders(spark, "dividend-dedup", out_dir, checkpoint)

    def append(df: DataFrame, name: str) -> None:
        sink = df.writeStream.format("parquet").outputMode("append").option("path", f"{output}/{name}")
        run_to_end(sink.option("checkpointLocation", f"{ckpt}/{name}").trigger(availableNow=True).start())

    parsed = parse_captures(read_stream(spark, source_dir, "captures"), ("dividend_rows",), ("dividend",))
    parsed = parsed.select("capture_id", "run_id", "url", "dividend_rows")
    append(parsed, "pages")
    arrived = spark.readStream.schema(parsed.schema).parquet(f"{output}/pages")
    append(page_dividends(arrived).select(*DIVIDEND_KEY).dropDuplicates(), "emitted")
    pages = latest_of(spark.read.schema(parsed.schema).parquet(f"{output}/pages"), ["run_id", "url"])
    return page_dividends(pages).groupBy(*DIVIDEND_KEY).agg(F.min("capture_id").alias("first_capture"))


def upcoming_dividends(pages: DataFrame) -> DataFrame:
    """Dividends that were still to be paid when a run listed them, with their yield at the ticker's price in that run.

    ``pages`` are the latest ones of each run and URL, with ``ticker`` and
    ``cotacao`` of detail pages and ``dividend_rows`` of dividend pages.
    """
    due = page_dividends(pages).where((F.col("qntacoes") > 0) & (F.col("dtpgto") > run_date(F.col("run_id"))))
    first = due.groupBy(*DIVIDEND_KEY).agg(F.min("run_id").alias("first_run"))
    prices = pages.where("cotacao IS NOT NULL").groupBy("ticker", F.col("run_id").alias("first_run")).agg(
        F.max_by("cotacao", "capture_id").alias("cotacao")
    )
    pay_yield = F.when(F.col("cotacao") > 0, 100 * F.col("valor") / F.col("qntacoes") / F.col("cotacao"))
    return first.join(prices, ["ticker", "first_run"], "left").select(*DIVIDEND_KEY, "first_run", "cotacao", pay_yield.alias("pay_yield"))


def alert_pages(parsed: DataFrame) -> DataFrame:
    """What :func:`upcoming_dividends` needs of parsed detail and dividend pages; pages without a ticker have an empty one.

    Most of a history was paid before the run; those rows are dropped here, by
    their date alone, and are neither kept nor read any further.
    """
    pages = parsed.withColumn("attrs", extract.attribute_map(F.col("attrs")))  # a step of its own, so that it is built once
    quoted, price = page_quote(F.col("attrs"))
    detail = F.col("kind") == "detail"
    ticker = F.when(detail, quoted).otherwise(F.lower(url_param(F.col("url"), "papel")))
    day = F.substring("run_id", 1, 10).try_cast("date")
    due = F.filter("dividend_rows", lambda cells: ~F.coalesce(parse_date(F.get(cells, 0))[0] <= day, F.lit(False)))
    return pages.select(
        "capture_id", "run_id", "url", F.coalesce(ticker, F.lit("")).alias("ticker"), F.when(detail, price).alias("cotacao"), due.alias("dividend_rows")
    )


def stream_dividend_alerts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Announce dividends still to be paid, with their yield, as pages stream in.

    Each micro-batch lands what its pages say and then works out anew the
    alerts of the tickers it touches, from all their landed pages.  So prices
    and dividends may come in any order, and a retried page takes back what
    the page before it announced.  A ticker's alerts are those of the last
    batch that touched it; a replayed batch overwrites its own.
    """
    output, ckpt = _folders(spark, "dividend-alerts", out_dir, checkpoint)
    source = alert_pages(parse_captures(read_stream(spark, source_dir, "captures"), ("attrs", "dividend_rows"), ("detail", "dividend")))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_log(f"{output}/pages")(batch, batch_id)
        landed = spark.read.schema(source.schema).parquet(f"{output}/pages")
        arrived = landed.where(F.col("batch") == batch_id).select("run_id", "url").distinct()
        # Earlier captures of the same pages may have spoken of other tickers.
        landed.join(arrived, ["run_id", "url"], "left_semi").select("ticker").distinct().write.mode("overwrite").parquet(
            f"{output}/touched/batch={batch_id}"
        )
        touched = spark.read.parquet(f"{output}/touched/batch={batch_id}")
        pages = latest_pages(landed.drop("batch")).join(touched, "ticker", "left_semi")
        upsert_log(f"{output}/alerts")(upcoming_dividends(pages), batch_id)

    query = source.writeStream.foreachBatch(write).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    run_to_end(query)
    last = latest_of(spark.read.parquet(f"{output}/touched"), ["ticker"], order="batch").withColumnRenamed("ticker", "owner")
    alerts = spark.read.parquet(f"{output}/alerts").alias("alerts")
    current = (F.coalesce("ticker", F.lit("")) == F.col("owner")) & (F.col("alerts.batch") == F.col("last.batch"))
    return alerts.join(last.alias("last"), current, "left_semi").drop("batch")


def stream_ingest(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Ingest captures as they stream in; the end state equals a batch backfill.

    Every micro-batch is parsed once and its pages appended to a landing
    table under the batch id.  Of runs that are stored already, only the tickers
    that the new pages bear on are built again, from all landed pages, and
    replaced in one commit; so a retried page or a late fetch rewrites one
    ticker's rows.  Replaying a batch after a restart rewrites the same landing
    folder and builds the same rows, so nothing is counted twice.
    """
    base = out_dir or scratch_path(spark, "stream-ingest")
    store = store or f"{base}/store"
    landing = f"{base}/pages"
    ddl = parsed_ddl(PAGE_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{landing}/batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("run_id").parquet(folder)
        # Read back what has landed, so that no page is parsed again.
        arrived = spark.read.schema(ddl).parquet(folder)
        landed = spark.read.schema(f"{ddl}, batch long").parquet(landing).drop("batch")
        ing.update_runs(landed, arrived, store)

    parsed = parse_captures(read_stream(spark, source_dir, "captures"), PAGE_FIELDS)
    q = (
        parsed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint or f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_table(spark, store, "outcome")
