"""Ticker outcomes and typed company and dividend rows of a crawl run.

For every listing row the run's detail page and dividend page are joined on
URL (no HTML is shuffled: the pages arrive already parsed), and the first
failure wins in this order:

 1. ``bad_listing_row``   fewer than three listing cells
 2. ``no_detail_page``    no usable capture of the ticker's detail URL
 3. ``no_detail_blocks``  no w728 block on the page
 4. ``bad_label_cell``    a label cell without label text
 5. ``no_dividend_link``  no dh link to the dividend history
 6. ``no_dividend_page``  no usable capture of that link
 7. ``no_dividend_table`` neither a table nor the "no dividends" notice
 8. ``bad_dividend_row``  a row under four cells or a malformed date/amount/count
 9. ``bad_value``         a malformed company value
10. ``missing_required``  a required company column is null, or an amount is '-'

Rows without a failure become a company row plus its dividends.  Every check
is a column expression over the row and its page arrays, so the whole run is
a handful of joins and one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.values import canonical_kind, date_element, decimal_element, integer_element, once
from fundlens.operators import extract
from fundlens.operators.captures import page_kind
from fundlens.session import materialize
from fundlens.sources.layout import COMPANY_FIELDS, COMPANY_REQUIRED, DATE_KEYS, DECIMAL_KEYS, INTEGER_KEYS


#: What ingest reads of pages.
PAGE_FIELDS = ("listing", "n_blocks", "bad_label", "attrs", "dividend_url", "dividend_rows", "no_dividends")


def row_key(table: str, *cols: Column | str) -> Column:
    """Stable 64-bit id of a built row: a hash of the table name and its source position.

    The same captures give the same ids whatever the partitioning, row order
    or number of runs ingested.
    """
    return F.xxhash64(F.lit(table), *[F.col(c) if isinstance(c, str) else c for c in cols])


def distinct_ids(rows: DataFrame, table: str, position: list[str]) -> DataFrame:
    """``rows`` (``codigoexec``, ``id``, ``position``) with new ids for those that share one by chance.

    Of the rows of a run that share an id the first by position keeps it, and
    the others get a hash of their position and the number of the attempt, so
    the same rows get the same ids on every rerun.
    """
    place, attempt = F.struct(*position), 1
    while True:
        sharing = rows.groupBy("codigoexec", "id").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        if sharing.isEmpty():
            return rows
        again = F.when(place > F.col("_first"), row_key(f"{table} {attempt}", "codigoexec", *position)).otherwise(F.col("id"))
        rows = materialize(rows.join(sharing, ["codigoexec", "id"], "left").withColumn("id", again).select(rows.columns))
        attempt += 1


def _dividend_cells(rows: Column) -> Column:
    """Typed dividend rows from raw cell arrays; malformed ones are flagged and keep their text."""

    def one(r: Column) -> Column:
        cells = F.struct(
            date_element(F.get(r, 0)).alias("dtpgto"), decimal_element(F.get(r, 1)).alias("valor"), integer_element(F.get(r, 3)).alias("qntacoes")
        )
        return once(cells, lambda c: typed(r, c))

    def typed(r: Column, c: Column) -> Column:
        bad = F.coalesce((F.size(r) < 4) | c["dtpgto"]["bad"] | c["valor"]["bad"] | c["qntacoes"]["bad"], F.lit(True))
        return F.struct(
            c["dtpgto"]["value"].alias("dtpgto"),
            c["valor"]["value"].alias("valor"),
            canonical_kind(F.get(r, 2)).alias("tipo"),
            c["qntacoes"]["value"].alias("qntacoes"),
            bad.alias("bad"),
            F.when(bad, F.to_json(r)).alias("raw"),
        )

    return F.transform(F.coalesce(rows, F.array().cast("array<array<string>>")), one)


def _first_true(conds: list[tuple[Column, Column]]) -> Column:
    """The detail of the first condition that holds, else null."""
    expr = None
    for cond, detail in conds:
        expr = F.when(cond, detail) if expr is None else expr.when(cond, detail)
    return expr


def affected_rows(landed: DataFrame, arrived: DataFrame) -> DataFrame:
    """Listing rows (run_id, list_url, row_pos, detail_url) whose outcome the pages ``arrived`` may change.

    These are the rows of a listing page that arrived, those that a capture
    before it had included, and the rows whose detail page, or the dividend
    page that this links to, arrived.  ``landed`` are all parsed captures of
    the runs, superseded ones too.
    """
    urls = arrived.select("run_id", "url").distinct()
    links = extract.detail_pages(landed).select("run_id", "url", "dividend_url")
    leading = links.join(urls.withColumnRenamed("url", "dividend_url"), ["run_id", "dividend_url"], "left_semi")
    urls = urls.union(leading.select("run_id", "url")).distinct()
    rows = extract.listing_rows(landed).select(
        "run_id", "list_url", "row_pos", F.when(F.col("n_cells") >= 3, extract.detail_url(F.col("list_url"), F.col("papel"))).alias("detail_url")
    )
    found = [rows.join(urls.withColumnRenamed("url", key), ["run_id", key], "left_semi").select(rows.columns) for key in ("list_url", "detail_url")]
    return found[0].union(found[1]).distinct()


def urls_of_rows(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """(run_id, url) of the listing, detail and dividend pages that the listing ``rows`` are built from."""
    own = rows.select("run_id", F.col("detail_url").alias("url"))
    linked = extract.detail_pages(landed).join(own, ["run_id", "url"], "left_semi").select("run_id", F.col("dividend_url").alias("url"))
    return rows.select("run_id", F.col("list_url").alias("url")).union(own).union(linked).where("url IS NOT NULL").distinct()


def outcomes(pages: DataFrame, run: str | None = None, only: DataFrame | None = None) -> DataFrame:
    """One row per listing row: ``msg``/``detail`` plus the typed company and dividends.

    ``pages`` are parsed pages (see :func:`fundlens.operators.captures.parse_pages`)
    with ``PAGE_FIELDS``; ``run`` restricts to one run, ``only`` to the listing
    rows (run_id, list_url, row_pos) that it names.  A ticker's dividends are
    read from the page that its detail page links to, whatever its path.
    """
    rows = extract.listing_rows(pages)
    if run is not None:
        rows = rows.where(F.col("run_id") == F.lit(run))
    if only is not None:
        rows = rows.join(only, ["run_id", "list_url", "row_pos"], "left_semi")
    rows = rows.select(
        "run_id", "list_url", "row_pos", "papel", "nomecomercial", "razaosocial", "n_cells",
        F.when(F.col("n_cells") >= 3, extract.detail_url(F.col("list_url"), F.col("papel"))).alias("detail_url"),
    )
    details = extract.detail_pages(pages).select(
        "run_id",
        F.col("url").alias("detail_url"),
        F.col("capture_id").alias("detail_capture"),
        "n_blocks",
        "bad_label",
        "dividend_url",
        # Keys and values stay apart until they are parsed: lists of one kind are smaller to move.
        F.col("attrs.key").alias("attr_keys"),
        F.col("attrs.value").alias("attr_values"),
    )
    divs = extract.dividend_status(pages).select(
        "run_id",
        F.col("url").alias("dividend_url"),
        F.col("capture_id").alias("dividend_capture"),
        "status",
        _dividend_cells(F.col("dividend_rows")).alias("divs"),
    )
    j = rows.join(details, ["run_id", "detail_url"], "left").join(
        divs, ["run_id", "dividend_url"], "left"
    )

    # Stage 1: every attribute of a page is parsed once, by the parser that its
    # layout column asks for; the columns then pick their values from that map.
    # The many columns are written as SQL text, which takes the driver one call
    # each where column functions would take dozens.
    def parsed(key: Column, value: Column) -> Column:
        fields = [value.alias("raw")]
        for name, keys, parser in (("decimal", DECIMAL_KEYS, decimal_element), ("int", INTEGER_KEYS, integer_element), ("date", DATE_KEYS, date_element)):
            fields.append(F.when(key.isin(keys), parser(value)).alias(name))
        return F.struct(*fields)

    base = [
        "run_id", "list_url", "row_pos", "papel", "nomecomercial", "razaosocial", "n_cells",
        "detail_url", "detail_capture", "n_blocks", "bad_label", "dividend_url",
        "dividend_capture", "status", "divs",
    ]
    staged = j.select(*base, F.map_from_arrays("attr_keys", F.zip_with("attr_keys", "attr_values", parsed)).alias("_tm"))

    kind = {"int": "int", "decimal": "decimal", "rounded": "decimal", "date": "date"}
    typed = {"codigoexec": "run_id", "url": "detail_url", "nomecomercial": "nomecomercial", "razaosocial": "razaosocial"}
    picked, checked = [], []
    for c, _type, _required, key, rule in COMPANY_FIELDS:
        typed.setdefault(c, f"v_{c}")
        found = f"try_element_at(_tm, '{key}')"
        if rule == "text":
            picked.append(f"{found}.raw AS v_{c}")
        elif rule in kind:
            value = f"{found}.{kind[rule]}.value"
            value = f"try_cast(round({value}) AS BIGINT)" if rule == "rounded" else value
            picked += [f"{value} AS v_{c}", f"coalesce({found}.{kind[rule]}.bad, false) AS bad_{c}", f"{found}.raw AS raw_{c}"]
            checked.append(c)
    staged = staged.select(
        *base,
        *map(F.expr, picked),
        F.expr("lower(coalesce(try_element_at(_tm, 'papel').raw, papel)) AS v_papel"),
        row_key("empresa", "run_id", "list_url", "row_pos").alias("v_id"),
    )
    any_malformed = F.expr(" OR ".join(f"bad_{c}" for c in checked))
    first_malformed = F.expr("CASE " + " ".join(f"WHEN bad_{c} THEN concat('{c}: ', raw_{c})" for c in checked) + " END")
    missing = F.expr("array_compact(array(" + ", ".join(f"IF({typed[c]} IS NULL, '{c}', NULL)" for c in COMPANY_REQUIRED) + "))")
    null_amount = F.exists(F.col("divs"), lambda d: d["valor"].isNull())
    bad_div = F.filter(F.col("divs"), lambda d: d["bad"])

    failures = [
        (F.col("n_cells") < 3, F.lit("bad_listing_row"), F.to_json(F.struct("n_cells"))),
        (F.col("detail_capture").isNull(), F.lit("no_detail_page"), F.col("detail_url")),
        (F.col("n_blocks") == 0, F.lit("no_detail_blocks"), F.col("detail_url")),
        (F.col("bad_label"), F.lit("bad_label_cell"), F.col("detail_url")),
        (F.col("dividend_url").isNull(), F.lit("no_dividend_link"), F.col("detail_url")),
        (F.col("dividend_capture").isNull(), F.lit("no_dividend_page"), F.col("dividend_url")),
        (F.col("status") == "missing", F.lit("no_dividend_table"), F.col("dividend_url")),
        (F.size(bad_div) > 0, F.lit("bad_dividend_row"), F.get(bad_div, 0)["raw"]),
        (any_malformed, F.lit("bad_value"), first_malformed),
        (
            (F.size(missing) > 0) | null_amount,
            F.lit("missing_required"),
            F.when(F.size(missing) > 0, F.array_join(missing, ",")).otherwise(F.lit("valor")),
        ),
    ]
    step = staged.select(
        "*",
        *[F.coalesce(c, F.lit(False)).alias(f"_f{i}") for i, (c, _, _) in enumerate(failures)],
    )
    msg = _first_true([(F.col(f"_f{i}"), m) for i, (_, m, _) in enumerate(failures)])
    detail = _first_true([(F.col(f"_f{i}"), d) for i, (_, _, d) in enumerate(failures)])

    company = F.expr("struct(" + ", ".join(f"{typed[c]} AS {c}" for c, *_ in COMPANY_FIELDS) + ")")
    return step.select(
        F.col("run_id").alias("codigoexec"),
        "list_url",
        "row_pos",
        "papel",
        msg.alias("msg"),
        detail.alias("detail"),
        company.alias("company"),
        F.col("divs"),
    )


def ticker_outcomes(outcome: DataFrame) -> DataFrame:
    return outcome.select("codigoexec", "list_url", "row_pos", "papel", "msg")


def refetch_plan(outcome: DataFrame, captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages that a run still needs, with the rows waiting for each and the attempts so far.

    ``outcome``, ``captures`` and usable ``pages`` are those of one run.  Failures that lie in a
    captured page itself ask for nothing.
    """
    kind = F.when(F.col("msg").isin("no_detail_page", "no_detail_blocks"), "detail").when(
        F.col("msg").isin("no_dividend_page", "no_dividend_table"), "dividend"
    )
    waiting = outcome.select(kind.alias("kind"), F.col("detail").alias("url")).where("kind IS NOT NULL AND url IS NOT NULL")
    waiting = waiting.groupBy("kind", "url").agg(F.count(F.lit(1)).alias("tickers"))
    tried = captures.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", "capture_id").alias("last_status"),
    )
    listings = tried.where(page_kind(F.col("url")) == "listing").join(pages, "url", "left_anti")
    listings = listings.select(F.lit("listing").alias("kind"), "url", F.lit(0).cast("bigint").alias("tickers"))
    plan = waiting.union(listings).join(tried, "url", "left")
    return plan.select("kind", "url", "tickers", F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), "last_status")


def company_records(outcome: DataFrame) -> DataFrame:
    return outcome.where(F.col("msg").isNull()).select("company.*")


def dividend_records(outcome: DataFrame) -> DataFrame:
    stored = outcome.where(F.col("msg").isNull())
    return stored.select(
        "codigoexec", "list_url", "row_pos",
        F.col("company.id").alias("papel"),
        F.col("company.papel").alias("ticker"),
        F.posexplode("divs").alias("_i", "d"),
    ).select(
        "codigoexec", "list_url", "row_pos",
        (F.col("_i") + 1).cast("int").alias("div_pos"),
        "papel", "ticker",
        F.col("d.dtpgto").alias("dtpgto"),
        F.col("d.valor").alias("valor"),
        F.col("d.tipo").alias("tipo"),
        F.col("d.qntacoes").alias("qntacoes"),
    )


def with_distinct_companies(outcome: DataFrame) -> DataFrame:
    """The outcome with companies' ids made distinct, for their dividends to refer to."""
    keyed = distinct_ids(outcome.withColumn("id", F.col("company.id")), "empresa", ["list_url", "row_pos"])
    return keyed.withColumn("company", F.col("company").withField("id", F.col("id"))).drop("id")


def keyed_dividends(outcome: DataFrame) -> DataFrame:
    """Dividend records with an ``id``, keyed by source position."""
    position = ["list_url", "row_pos", "div_pos"]
    rows = dividend_records(outcome).withColumn("id", row_key("provento", "codigoexec", *position))
    return distinct_ids(rows, "provento", position)


def keyed_errors(outcome: DataFrame) -> DataFrame:
    """One row with an ``id`` per failed listing row."""
    position = ["list_url", "row_pos"]
    failed = outcome.where(F.col("msg").isNotNull()).select(
        row_key("errors", "codigoexec", *position).alias("id"), "codigoexec", *position,
        F.coalesce(F.col("papel"), F.lit("")).alias("papel"), "msg", "detail",
    )
    return distinct_ids(failed, "errors", position)


def run_outcome_rows(outcome: DataFrame) -> DataFrame:
    """The ingest result: one row per listing row with what was stored for it."""
    return outcome.select(
        "codigoexec", "list_url", "row_pos", "papel", "msg",
        F.when(F.col("msg").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("n_companies"),
        F.when(F.col("msg").isNull(), F.size("divs")).otherwise(F.lit(0)).cast("int").alias("n_dividends"),
    )
