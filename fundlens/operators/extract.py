"""Relational views over parsed pages: listings, detail cells, pairs, links.

All functions take the parsed-pages DataFrame of
:func:`fundlens.operators.captures.parse_pages` (one row per run and URL) with
the fields they read.  Per-page logic -- pairing cells with labels, last-wins
attributes -- is done by the page parser, so it needs no shuffle; only
cross-page matching joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.values import canonical_kind, parse_date, parse_decimal, parse_integer
from fundlens.operators.captures import latest_pages, url_path
from fundlens.sources.layout import DATE_KEYS, DECIMAL_KEYS, INTEGER_KEYS, KNOWN_KEYS


def listing_rows(pages: DataFrame) -> DataFrame:
    """Listing rows in page order with their raw cells (``cells`` kept)."""
    lst = pages.where((F.col("kind") == "listing") & F.col("listing").isNotNull())
    return lst.select(
        "run_id",
        F.col("url").alias("list_url"),
        F.posexplode("listing").alias("_i", "cells"),
    ).select(
        "run_id",
        "list_url",
        (F.col("_i") + 1).cast("int").alias("row_pos"),
        F.get("cells", 0).alias("papel"),
        F.get("cells", 1).alias("nomecomercial"),
        F.get("cells", 2).alias("razaosocial"),
        F.size("cells").cast("int").alias("n_cells"),
    )


def detail_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("kind") == "detail")


def dividend_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("kind") == "dividend")


def detail_cells(pages: DataFrame) -> DataFrame:
    """Every td of every w728 block of every detail page."""
    return detail_pages(pages).select(
        "capture_id", "run_id", "url", F.inline("cells")
    ).select(
        "capture_id", "run_id", "url", "block", "pos", "is_label", "is_data", "label", "text"
    )


def label_value_pairs(pages: DataFrame) -> DataFrame:
    return detail_pages(pages).select(
        "capture_id", "run_id", "url", F.inline("pairs")
    ).select("capture_id", "run_id", "url", "block", "pos", "label", "value")


def detail_attributes(pages: DataFrame) -> DataFrame:
    """One row per (capture, canonical key): the last pair of that key."""
    return detail_pages(pages).select(
        "capture_id", "run_id", "url", F.inline("attrs")
    ).select(
        "capture_id", "run_id", "url", "key", "value", F.col("label").alias("raw_label")
    )


def attribute_map(attrs: Column) -> Column:
    """Canonical key -> value map of a page's last-wins attributes."""
    return F.map_from_entries(F.transform(attrs, lambda a: F.struct(a["key"], a["value"])))


def dividend_links(pages: DataFrame) -> DataFrame:
    return detail_pages(pages).select("capture_id", "run_id", "url", "dividend_url")


def row_count(rows: str) -> Column:
    return F.when(F.col(rows).isNotNull(), F.size(rows)).otherwise(0)


def dividend_status(pages: DataFrame) -> DataFrame:
    """Pages as histories of dividends: 'rows', 'empty' or 'missing', with their rows."""
    status = (
        F.when(F.col("dividend_rows").isNotNull(), F.lit("rows"))
        .when(F.col("no_dividends"), F.lit("empty"))
        .otherwise(F.lit("missing"))
    )
    return pages.select(
        "capture_id", "run_id", "url", status.alias("status"),
        row_count("dividend_rows").alias("n_rows"), "dividend_rows",
    )


def dividend_page_status(pages: DataFrame) -> DataFrame:
    return dividend_status(dividend_pages(pages)).drop("dividend_rows")


def dividend_rows_extract(pages: DataFrame) -> DataFrame:
    rows = dividend_pages(pages).where(F.col("dividend_rows").isNotNull())
    return rows.select(
        "capture_id", "run_id", "url", F.posexplode("dividend_rows").alias("_i", "cells")
    ).select(
        "capture_id", "run_id", "url", (F.col("_i") + 1).cast("int").alias("row_pos"), "cells"
    )


def listing_host(list_url: Column) -> Column:
    return F.concat(
        F.try_parse_url(list_url, F.lit("PROTOCOL")), F.lit("://"),
        F.try_parse_url(list_url, F.lit("HOST")),
    )


def detail_url(list_url: Column, papel: Column) -> Column:
    """Detail page URL of a listed ticker, on the listing's scheme and host."""
    return F.concat(listing_host(list_url), F.lit("/detalhes.php?papel="), papel)


def detail_page_match(pages: DataFrame) -> DataFrame:
    """Each listing row with the usable capture of its ticker's detail page, if any."""
    rows = listing_rows(pages).withColumn(
        "detail_url",
        F.when(F.col("n_cells") >= 3, detail_url(F.col("list_url"), F.col("papel"))),
    )
    details = pages.select("run_id", F.col("url").alias("detail_url"), "capture_id")
    return rows.join(details, ["run_id", "detail_url"], "left").select(
        "run_id", "list_url", "row_pos", "papel", "detail_url", "capture_id"
    )


def dividend_page_match(pages: DataFrame) -> DataFrame:
    """Each detail page with the usable capture of its dividend link, whatever its path, if any."""
    status = dividend_status(pages).select(
        "run_id", F.col("url").alias("dividend_url"), F.col("capture_id").alias("dividend_capture_id"),
        F.when(url_path(F.col("url")) == "/proventos.php", F.col("status")).alias("status"),
    )
    return dividend_links(pages).join(status, ["run_id", "dividend_url"], "left").select(
        "capture_id", "run_id", "dividend_url", "dividend_capture_id", "status"
    )


def linked_pages(pages: DataFrame) -> DataFrame:
    """What each page is by the link that led to it, with the number of links and of dividend rows.

    Roles in order: ``listing`` by its path, ``detail`` if the run's listing
    names its ticker, ``dividend`` if a detail page of the run links to it,
    whatever its path, else ``unlinked``.
    """
    listed = detail_page_match(pages).groupBy("run_id", F.col("detail_url").alias("url")).agg(F.count(F.lit(1)).alias("listed"))
    linked = dividend_links(pages).groupBy("run_id", F.col("dividend_url").alias("url")).agg(F.count(F.lit(1)).alias("linked"))
    role = (
        F.when(F.col("kind") == "listing", F.lit("listing"))
        .when(F.col("listed") > 0, F.lit("detail"))
        .when(F.col("linked") > 0, F.lit("dividend"))
        .otherwise(F.lit("unlinked"))
    )
    links = F.when(F.col("role") == "detail", F.col("listed")).when(F.col("role") == "dividend", F.col("linked")).otherwise(F.lit(0))
    rows = F.when(F.col("role") == "dividend", row_count("dividend_rows"))
    found = pages.join(listed, ["run_id", "url"], "left").join(linked, ["run_id", "url"], "left").withColumn("role", role)
    return found.select("capture_id", "run_id", "url", "role", links.cast("bigint").alias("links"), rows.alias("n_dividends"))


def capture_coverage(parsed: DataFrame, captures: DataFrame) -> DataFrame:
    """Per run with a listing page: listed tickers and how far each got.

    ``parsed`` holds all usable captures, superseded ones too, so what is
    missing from it are the failed fetches.
    """
    pages = latest_pages(parsed)
    matched = detail_page_match(pages)
    targets = pages.select("run_id", F.col("url").alias("dividend_url"), F.col("capture_id").alias("dividend_capture_id"))
    divs = dividend_links(pages).join(targets, ["run_id", "dividend_url"], "left").select(
        F.col("capture_id"),
        F.col("dividend_url").isNotNull().alias("_link"),
        F.col("dividend_capture_id").isNotNull().alias("_page"),
    )
    per_row = matched.join(divs, "capture_id", "left")
    counts = per_row.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct("papel").alias("distinct_tickers"),
        F.count("capture_id").alias("with_detail"),
        F.count(F.when(F.col("_link"), 1)).alias("with_dividend_link"),
        F.count(F.when(F.col("_page"), 1)).alias("with_dividend_page"),
    )
    runs = pages.where(F.col("kind") == "listing").select("run_id").distinct()
    usable = parsed.groupBy("run_id").agg(F.count(F.lit(1)).alias("usable"))
    fetched = captures.groupBy("run_id").agg(F.count(F.lit(1)).alias("fetched"))
    failed = fetched.join(usable, "run_id").select("run_id", (F.col("fetched") - F.col("usable")).alias("failed_fetches"))
    out = runs.join(counts, "run_id", "left").join(failed, "run_id", "left")
    return out.select(
        "run_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in (
                "listing_rows", "distinct_tickers", "with_detail", "with_dividend_link",
                "with_dividend_page", "failed_fetches",
            )
        ],
    )


def duplicate_listings(pages: DataFrame) -> DataFrame:
    """Tickers with several listing rows in a run; only those rows' places are gathered."""
    rows = listing_rows(pages).where(F.col("papel").isNotNull())
    again = rows.groupBy("run_id", "papel").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    places = F.sort_array(F.collect_list(F.struct("list_url", "row_pos"))).alias("positions")
    return rows.join(again, ["run_id", "papel"]).groupBy("run_id", "papel", "n").agg(places)


def page_changes(pages: DataFrame) -> DataFrame:
    """Per detail or dividend URL, whether its content changed from run to run.

    Contents are compared through the parser's SHA-256 digest, so the window
    shuffles fixed-size values, not page text.
    """
    from pyspark.sql import Window

    p = pages.where(F.col("kind").isin("detail", "dividend")).select(
        "url", "run_id", F.col("content_digest").alias("_h")
    )
    w = Window.partitionBy("url").orderBy("run_id")
    return (
        p.select(
            "url",
            F.lag("run_id").over(w).alias("run_from"),
            F.col("run_id").alias("run_to"),
            (F.lag("_h").over(w) != F.col("_h")).alias("changed"),
        )
        .where(F.col("run_from").isNotNull())
    )


def canonical_labels(pages: DataFrame) -> DataFrame:
    pairs = detail_pages(pages).select("capture_id", F.inline("pairs"))
    return pairs.groupBy(F.col("label").alias("raw_label")).agg(
        F.first("key").alias("key"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("capture_id").alias("n_pages"),
    )


def unknown_labels(pages: DataFrame) -> DataFrame:
    attrs = detail_attributes(pages).where(~F.col("key").isin(*KNOWN_KEYS))
    return attrs.groupBy("key").agg(
        F.count_distinct("capture_id").alias("n_pages"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )


def canonical_codes(pages: DataFrame) -> DataFrame:
    tickers = listing_rows(pages).where(F.col("papel").isNotNull()).select(
        F.lit("ticker").alias("kind"), F.col("papel").alias("raw")
    )
    kinds = dividend_rows_extract(pages).where(F.size("cells") >= 3).select(
        F.lit("dividend_kind").alias("kind"), F.get("cells", 2).alias("raw")
    )
    both = tickers.unionByName(kinds)
    code = F.when(F.col("kind") == "ticker", F.lower("raw")).otherwise(canonical_kind("raw"))
    return both.groupBy("kind", "raw").agg(F.count(F.lit(1)).alias("n")).select(
        "kind", "raw", code.alias("code"), "n"
    )


def _typed_values(pages: DataFrame, keys: list[str], parse) -> DataFrame:
    attrs = detail_attributes(pages).where(F.col("key").isin(*keys))
    value, malformed = parse(F.col("value"))
    return attrs.select(
        "capture_id", "key", F.col("value").alias("raw"), value.alias("value"),
        malformed.alias("malformed"),
    )


def integer_values(pages: DataFrame) -> DataFrame:
    return _typed_values(pages, INTEGER_KEYS, parse_integer)


def decimal_values(pages: DataFrame) -> DataFrame:
    return _typed_values(pages, DECIMAL_KEYS, parse_decimal)


def date_values(pages: DataFrame) -> DataFrame:
    return _typed_values(pages, DATE_KEYS, parse_date)
