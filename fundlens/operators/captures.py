"""Captured pages: page kinds, the usable capture per URL, quarantine, parsing.

A capture is *usable* when it has status 200 and a body.  Per (run, URL) the
usable capture with the greatest ``capture_id`` is the page every extraction
reads; the rest are quarantined with a reason.

Page bodies are by far the largest column, so they stay where they lie.  Jobs
that need fields of pages parse every body once, keep the compact result, and
drop superseded captures from that.  Jobs that need no field read the capture
index instead, a narrow table that is kept up from crawl to crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.pages import extractor, has_fields, parsed_ddl
from fundlens.session import path_exists, scratch_path, ship_python_helpers, stored, with_position
from fundlens.sources.tables import captures as read_captures


def url_path(url: Column) -> Column:
    return F.try_parse_url(url, F.lit("PATH"))


def url_param(url: Column, name: str) -> Column:
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(name))


def page_kind(url: Column) -> Column:
    """'listing', 'detail', 'dividend' or 'other', told apart by URL path."""
    path = url_path(url)
    papel = url_param(url, "papel")
    return (
        F.when((path == "/detalhes.php") & papel.isNull(), F.lit("listing"))
        .when(path == "/detalhes.php", F.lit("detail"))
        .when(path == "/proventos.php", F.lit("dividend"))
        .otherwise(F.lit("other"))
    )


def is_usable(df: DataFrame) -> Column:
    return (df.http_status == 200) & df.html.isNotNull()


def latest_of(df: DataFrame, keys: list[str], order: str = "capture_id") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``.

    An aggregation rather than a window, so map-side partial aggregation
    collapses a hot key before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.col(order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


INDEX_DDL = "capture_id bigint, run_id string, url string, http_status int, kind string, has_body boolean"


def capture_index(captures: DataFrame, index_dir: str) -> DataFrame:
    """What is known of every capture without its page: run, URL, status, kind and whether it has a body.

    The table lies in ``index_dir`` and gains the captures that came since it
    was last asked for; ids grow with the time of fetch, so older captures, and
    their bodies, are not read again.
    """
    spark = captures.sparkSession
    if path_exists(spark, index_dir):
        newest = spark.read.schema(INDEX_DDL).parquet(index_dir).agg(F.max("capture_id")).first()[0]
        captures = captures if newest is None else captures.where(F.col("capture_id") > newest)
    captures.select(
        "capture_id", "run_id", "url", "http_status", page_kind(F.col("url")).alias("kind"), F.col("html").isNotNull().alias("has_body")
    ).write.mode("append").parquet(index_dir)
    return spark.read.schema(INDEX_DDL).parquet(index_dir)


def superseded(usable: DataFrame) -> DataFrame:
    """Ids of usable captures that a later usable one of the same run and URL replaces."""
    usable = usable.select("capture_id", "run_id", "url")
    last = usable.groupBy("run_id", "url").agg(F.max("capture_id").alias("_last"), F.count(F.lit(1)).alias("_n"))
    again = last.where(F.col("_n") > 1)
    return usable.join(again, ["run_id", "url"]).where(F.col("capture_id") < F.col("_last")).select("capture_id")


def _without(captures: DataFrame, ids: DataFrame) -> DataFrame:
    """``captures`` less those of ``ids``, none of them moved.

    The ids are sent to the captures as bitmaps.  Ids are counted up from
    fetch to fetch, so the bitmaps take at most about a bit for each capture.
    """
    position = F.bitmap_bit_position("capture_id")
    bits = ids.groupBy(F.bitmap_bucket_number("capture_id").alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    gone = F.getbit(byte, (position % 8).cast("int")) == 1
    marked = captures.join(F.broadcast(bits), F.bitmap_bucket_number("capture_id") == F.col("_bucket"), "left")
    return marked.where(~F.coalesce(gone, F.lit(False))).select(captures.columns)


def latest_captures(captures: DataFrame, index: DataFrame) -> DataFrame:
    """The usable capture with the greatest id per (run_id, url), found in the capture ``index``."""
    replaced = superseded(index.where("http_status = 200 AND has_body"))
    return _without(captures.where(is_usable(captures)), replaced)


def quarantine(index: DataFrame) -> DataFrame:
    """Captures that latest_captures does not keep, each with its first reason.

    Reasons in order: ``unknown_page`` (path neither /detalhes.php nor
    /proventos.php), ``no_body``, ``bad_status``, ``superseded`` (a later
    usable capture of the same run and URL exists).
    """
    usable = F.coalesce((F.col("http_status") == 200) & F.col("has_body"), F.lit(False))
    last = index.where(usable).groupBy("run_id", "url").agg(F.max("capture_id").alias("_keep"))
    reason = (
        F.when(F.col("kind") == "other", F.lit("unknown_page"))
        .when(~F.col("has_body"), F.lit("no_body"))
        .when(~usable, F.lit("bad_status"))
        .otherwise(F.lit("superseded"))
    )
    kept = usable & (F.col("_keep") == F.col("capture_id"))
    found = index.join(last, ["run_id", "url"], "left").where(~F.coalesce(kept, F.lit(False)))
    return found.select("capture_id", "run_id", "url", "http_status", reason.alias("reason"))


def capture_quarantine(index: DataFrame, out_dir: str) -> DataFrame:
    """Quarantined captures with their reason, written to their own table in ``out_dir`` and read back."""
    quarantine(index).write.mode("overwrite").parquet(out_dir)
    return index.sparkSession.read.parquet(out_dir)


def capture_latency(captures: DataFrame, utc_offset: str = "-03:00") -> DataFrame:
    """Per run: how long after its start pages were fetched, and how many URLs were fetched again.

    Run ids spell the start in local time, ``utc_offset`` from UTC.  Delays
    are ranked by a distributed sort, so one large run is no burden to a task.
    A run id that spells no time has counts only.
    """
    spelled = F.col("run_id").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$")
    start = F.when(spelled, F.concat("run_id", F.lit(utc_offset)).try_cast("timestamp"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros(start)) / 1e6
    rows = captures.select("run_id", "url", delay.alias("delay"))
    per_url = rows.groupBy("run_id", "url").agg(F.count(F.lit(1)).alias("n"))
    counts = per_url.groupBy("run_id").agg(
        F.sum("n").alias("captures"), F.count(F.lit(1)).alias("urls"), F.count(F.when(F.col("n") > 1, 1)).alias("retried")
    )
    placed = with_position(rows.where("delay IS NOT NULL").select("run_id", "delay"), [F.col("delay")], within=["run_id"])
    at = lambda share: F.min(F.when(F.col("pos") >= F.ceil(F.col("captures") * share / 100), F.col("delay")))
    delays = placed.join(counts.select("run_id", "captures"), "run_id").groupBy("run_id").agg(
        at(50).alias("median_s"), at(95).alias("p95_s"), F.max("delay").alias("max_s")
    )
    return counts.join(delays, "run_id", "left")


KINDS = ("listing", "detail", "dividend", "other")


def parse_captures(captures: DataFrame, fields: tuple[str, ...], kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """The asked ``fields`` (see ``functions.pages.FIELDS``) of every usable capture of the given page kinds.

    A narrow map, so it also runs on a stream.  Pages of other kinds, and
    bodies that hold no asked field, are dropped before the parser.
    """
    parsed_kinds = [k for k in kinds if has_fields(k, fields)]
    src = captures.where(is_usable(captures)).select(
        "capture_id", "run_id", "url", page_kind(F.col("url")).alias("kind"),
        F.unix_micros("fetched_at").alias("fetched_us"), "html",
    ).where(F.col("kind").isin(*kinds))
    if len(parsed_kinds) < len(kinds):
        src = src.withColumn("html", F.when(F.col("kind").isin(*parsed_kinds), F.col("html")))
    ship_python_helpers()
    return src.mapInArrow(extractor(fields), parsed_ddl(fields))


def parse_once(
    captures: DataFrame, fields: tuple[str, ...], run: str | None = None, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """As :func:`parse_captures`, of one ``run`` or of all, stored so that each body is read and parsed once."""
    src = captures if run is None else captures.where(F.col("run_id") == F.lit(run))
    return stored(parse_captures(src, fields, kinds), "pages")


def latest_pages(parsed: DataFrame) -> DataFrame:
    """Of parsed captures, the latest of each run and URL."""
    return parsed.join(superseded(parsed), "capture_id", "left_anti").select(parsed.columns)


def parse_pages(
    captures: DataFrame, fields: tuple[str, ...], run: str | None = None, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """The asked fields of the latest usable capture of each run and URL."""
    return latest_pages(parse_once(captures, fields, run, kinds))
