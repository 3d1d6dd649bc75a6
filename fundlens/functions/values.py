"""Column jobs that read the site's pt-BR text into typed values.

Each parser returns a pair of Columns ``(value, malformed)`` so a missing
value (NULL in, NULL out) stays apart from malformed text, which fails the
ticker during ingest.  All of them are native Spark expressions: they stay in
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain integer after '.' thousands separators are removed.
_INT_RE = r"^\s*([+-]?[0-9]+)\s*\z"
# Plain decimal number: sign, digits with at most one point, optional exponent.
_DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# day/month/year with one- or two-digit day and month, four-digit year not 0000.
_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time for a row.

    The optimizer may put a column's expression wherever the column is named,
    also inside a lambda, where it would run for every element.  A lambda's
    own argument is safe from that.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _integer_of(stripped: Column) -> Column:
    digits = F.regexp_extract(stripped, _INT_RE, 1)
    return F.when(stripped.rlike(_INT_RE), digits.try_cast("bigint"))


def parse_integer(raw: Column | str) -> tuple[Column, Column]:
    """Integer text such as ``1.234.567`` or ``-1.200``.

    Every '.' is removed; the rest must be ASCII digits with one optional
    sign and optional surrounding white space, and fit a signed 64-bit
    integer.  ``-``, empty text, commas and inner spaces are malformed.
    """
    raw = _col(raw)
    value = _integer_of(F.translate(raw, ".", ""))
    return value, raw.isNotNull() & value.isNull()


def _decimal_text(raw: Column) -> Column:
    # One translate does the per-character steps: ',' -> '.', and '.', ' ',
    # '%' removed (each character is mapped once, so the order is kept).
    return F.replace(F.translate(raw, ",. %", "."), F.lit("R$"), F.lit(""))


def _unscaled(s: Column) -> Column:
    return F.when(F.contains(s, F.lit("B")), F.translate(s, "B", "")).when(F.contains(s, F.lit("M")), F.translate(s, "M", "")).otherwise(s)


def _decimal_of(s: Column) -> Column:
    body = _unscaled(s)
    scale = F.when(F.contains(s, F.lit("B")), F.lit(1e9)).when(F.contains(s, F.lit("M")), F.lit(1e6)).otherwise(F.lit(1.0))
    return F.when(body.rlike(_DEC_RE), body.try_cast("double") * scale)


def _finite(number: Column) -> Column:
    # NaN and infinities fail the comparison, so only finite numbers pass.
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def parse_decimal(raw: Column | str) -> tuple[Column, Column]:
    """Brazilian decimal text such as ``R$ 1.234,56``, ``7,5%`` or ``3,12 B``.

    In order: spaces and '.' are removed, ',' becomes '.', '%' and 'R$' are
    removed.  An upper-case B left over scales by 10^9 (all B removed), else an
    M scales by 10^6.  A lone '-' then means no value.  Otherwise
    the rest must be a plain number; percentages are not divided by 100.
    """
    raw = _col(raw)
    s = _decimal_text(raw)
    value = _finite(_decimal_of(s))
    none = _unscaled(s) == F.lit("-")
    malformed = raw.isNotNull() & ~none & value.isNull()
    return value, malformed


def parse_date(raw: Column | str) -> tuple[Column, Column]:
    """Date text ``dd/mm/yyyy``; one-digit day and month are allowed.

    Impossible dates, two-digit years, year 0000, ``-``, empty text and any
    surrounding spaces are malformed.
    """
    raw = _col(raw)
    value = F.when(raw.rlike(_DATE_RE), F.try_to_date(raw, "d/M/yyyy"))
    return value, raw.isNotNull() & value.isNull()


def _checked(value: Column, raw: Column) -> Column:
    return once(value, lambda v: F.struct(v.alias("value"), (raw.isNotNull() & v.isNull()).alias("bad")))


def integer_element(raw: Column) -> Column:
    """What :func:`parse_integer` finds in an element of an array, as a struct (value, bad).

    Inside a lambda Spark computes an expression anew wherever it is named, so
    this and the next two functions bind each step and parse a text once.
    """
    return _checked(once(F.translate(raw, ".", ""), _integer_of), raw)


def decimal_element(raw: Column) -> Column:
    """What :func:`parse_decimal` finds in an element of an array, as a struct (value, bad)."""

    def read(s: Column) -> Column:
        return once(
            once(_decimal_of(s), _finite),
            lambda v: F.struct(v.alias("value"), (raw.isNotNull() & v.isNull() & (_unscaled(s) != F.lit("-"))).alias("bad")),
        )

    return once(_decimal_text(raw), read)


def date_element(raw: Column) -> Column:
    """What :func:`parse_date` finds in an element of an array, as a struct (value, bad)."""
    return _checked(parse_date(raw)[0], raw)


def canonical_code(raw: Column | str) -> Column:
    """Ticker code: lower-cased."""
    return F.lower(_col(raw))


def canonical_kind(raw: Column | str) -> Column:
    """Dividend kind: ASCII spaces removed, lower-cased, accents kept."""
    return F.lower(F.translate(_col(raw), " ", ""))


def round_display(value: Column | str, places: int = 2) -> Column:
    """Round a double for display, halves away from zero, as an exact decimal.

    The double is read through its shortest decimal text, so 1.005 gives 1.01
    where binary rounding would give 1.0.  A value too large for the decimal
    (or not finite) is returned unchanged.
    """
    value = _col(value)
    exact = value.cast("string").try_cast("decimal(38,18)")
    return F.coalesce(F.round(exact, places).cast("double"), value)


def canonical_label_text(label: str | None) -> str | None:
    """Canonical key of a page label.

    ASCII spaces removed, lower-cased, NFKD-decomposed, then every non-ASCII
    character dropped; punctuation stays.  ``Nro. Ações`` gives ``nro.acoes``.
    """
    if label is None:
        return None
    folded = unicodedata.normalize("NFKD", label.replace(" ", "").lower())
    return folded.encode("ascii", "ignore").decode("ascii")
