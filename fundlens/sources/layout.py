"""The stored company layout: one table drives schema, parsing and checks.

Each entry is (column, Spark type, required, page key, rule).  The page key is
the canonical label key found on a detail page (see
``functions.values.canonical_label_text``); rule says how its text is read:

* ``int``     -- integer text, thousands separated by '.'
* ``decimal`` -- Brazilian decimal text with optional B/M suffix and '%'
* ``date``    -- day/month/year
* ``text``    -- kept as is
* ``rounded`` -- decimal text stored rounded half away from zero as an integer

Columns with page key ``None`` come from the run, the listing or the URL.
The page keys below are the site's label spellings after canonicalisation and
must match them exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (column, type, required, page key, rule) in stored column order.
COMPANY_FIELDS: list[tuple[str, str, bool, str | None, str]] = [
    ("id", "bigint", True, None, "key"),
    ("codigoexec", "string", True, None, "run"),
    ("url", "string", True, None, "url"),
    ("papel", "string", True, "papel", "ticker"),
    ("nomecomercial", "string", True, None, "listing"),
    ("razaosocial", "string", True, None, "listing"),
    ("empresa", "string", False, "empresa", "text"),
    ("setor", "string", True, "setor", "text"),
    ("subsetor", "string", True, "subsetor", "text"),
    ("cotacao", "double", True, "cotacao", "decimal"),
    ("dtultimacotacao", "date", True, "dataultcot", "date"),
    ("tipo", "string", True, "tipo", "text"),
    ("dtultimobalanco", "date", True, "ultbalancoprocessado", "date"),
    ("valordemercado", "double", False, "valordemercado", "decimal"),
    ("valordefirma", "double", False, "valordafirma", "decimal"),
    ("nroacoes", "bigint", True, "nro.acoes", "int"),
    ("pl", "double", False, "p/l", "decimal"),
    ("pvp", "double", False, "p/vp", "decimal"),
    ("pebit", "double", False, "p/ebit", "decimal"),
    ("psr", "double", False, "psr", "decimal"),
    ("pativos", "double", False, "p/ativos", "decimal"),
    ("pcg", "double", False, "p/cap.giro", "decimal"),
    ("pacliq", "double", False, "p/ativcircliq", "decimal"),
    ("dy", "double", False, "div.yield", "decimal"),
    ("evebitda", "double", False, "ev/ebitda", "decimal"),
    ("evebit", "double", False, "ev/ebit", "decimal"),
    ("lpa", "double", False, "lpa", "decimal"),
    ("vpa", "double", False, "vpa", "decimal"),
    ("margbruta", "double", False, "marg.bruta", "decimal"),
    ("margebit", "double", False, "marg.ebit", "decimal"),
    ("margliq", "double", False, "marg.liquida", "decimal"),
    ("ebitativo", "double", False, "ebit/ativo", "decimal"),
    ("roic", "double", False, "roic", "decimal"),
    ("roe", "double", False, "roe", "decimal"),
    ("liqcorr", "double", False, "liquidezcorr", "decimal"),
    ("divbrutapat", "double", False, "divbr/patrim", "decimal"),
    ("giroativos", "double", False, "giroativos", "decimal"),
    ("cresrec", "double", False, "cres.rec(5a)", "decimal"),
    ("ativo", "bigint", False, "ativo", "int"),
    ("divbruta", "bigint", False, "div.bruta", "int"),
    ("disponibilidades", "bigint", False, "disponibilidades", "int"),
    ("divliq", "bigint", False, "div.liquida", "int"),
    ("ativocirculante", "bigint", False, "ativocirculante", "int"),
    ("patrimonioliq", "bigint", False, "patrim.liq", "int"),
    ("receitaliq", "bigint", False, "receitaliquida", "int"),
    ("ebit", "bigint", False, "ebit", "int"),
    ("lucroliq", "bigint", False, "lucroliquido", "int"),
    ("cartdecredito", "bigint", False, "cart.decredito", "int"),
    ("depositos", "bigint", False, "depositos", "int"),
    ("liquidezcorr", "bigint", False, "liquidezcorr", "rounded"),
    ("recservicos", "bigint", False, "recservicos", "int"),
    ("resultintfinanc", "bigint", False, "resultintfinanc", "int"),
]

COMPANY_COLUMNS = [c for c, *_ in COMPANY_FIELDS]
COMPANY_REQUIRED = [c for c, _, req, _, _ in COMPANY_FIELDS if req]

# Page keys the layout reads, in layout order, without repeats.
KNOWN_KEYS: list[str] = list(
    dict.fromkeys(k for _, _, _, k, _ in COMPANY_FIELDS if k is not None)
)
INTEGER_KEYS = [k for _, _, _, k, r in COMPANY_FIELDS if r == "int"]
DECIMAL_KEYS = list(
    dict.fromkeys(k for _, _, _, k, r in COMPANY_FIELDS if r in ("decimal", "rounded"))
)
DATE_KEYS = [k for _, _, _, k, r in COMPANY_FIELDS if r == "date"]

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
}


def company_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(c, _SPARK_TYPES[t], True) for c, t, *_ in COMPANY_FIELDS]
    )


def struct_of(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type"``."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SPARK_TYPES[typ], True))
    return T.StructType(fields)
