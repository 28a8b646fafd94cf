"""Parsers for the source formats, as native expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_col

# Portuguese month names as they appear in price periods, with the accent-free
# spelling "marco" accepted for "março".
MONTH_NUMBER_PT = {
    "janeiro": 1, "fevereiro": 2, "março": 3, "marco": 3, "abril": 4, "maio": 5, "junho": 6,
    "julho": 7, "agosto": 8, "setembro": 9, "outubro": 10, "novembro": 11, "dezembro": 12,
}

# Brazilian currency text: "R$", optional spaces, digits grouped by '.', ',' and two decimals.
_BRL_RE = r"^R\$ *([0-9]{1,3}(\.[0-9]{3})*|[0-9]+),[0-9]{2}$"


def brl_amount(c, precision: int = 12, scale: int = 2) -> Column:
    """``R$ 62.540,00`` -> ``62540.00`` as DECIMAL; other text or null gives null."""
    c = as_col(c)
    digits = F.regexp_replace(F.regexp_replace(c, r"^R\$ *", ""), r"\.", "")
    number = F.replace(digits, F.lit(","), F.lit("."))
    return F.when(c.rlike(_BRL_RE), number.try_cast(f"decimal({precision},{scale})"))


def leading_int(c, sep: str = "-") -> Column:
    """Integer before the first ``sep`` (``2020-1`` -> 2020); null unless it is all digits."""
    head = F.substring_index(as_col(c), sep, 1)
    return F.when(head.rlike(r"^-?[0-9]+$"), head.try_cast("int"))


def after_first_space(c) -> Column:
    """``2020 Gasolina`` -> ``Gasolina``; no space gives ``''``; null stays null."""
    c = as_col(c)
    pos = F.instr(c, " ")
    return F.when(pos == 0, F.lit("")).otherwise(c.substr(pos + 1, F.length(c)))


def month_period(c) -> tuple[Column, Column]:
    """``março/2024`` (any case, trimmed) -> (month number or null, year after ``/``)."""
    text = F.lower(F.trim(as_col(c)))
    name = F.substring_index(text, "/", 1)
    year_text = F.when(F.instr(text, "/") > 0, F.substring_index(text, "/", -1))
    lookup = F.create_map(*[x for k, v in MONTH_NUMBER_PT.items() for x in (F.lit(k), F.lit(v))])
    month = F.try_element_at(lookup, name).cast("int")
    year = F.when(year_text.rlike(r"^[0-9]+$"), year_text.try_cast("int"))
    return month, year


def id_from_url(c) -> Column:
    """Last non-empty path segment as BIGINT (``/item/12/`` -> 12); non-integers give null."""
    seg = F.regexp_extract(as_col(c), r"([^/]+)/*$", 1)
    return F.when(seg.rlike(r"^[0-9]+$"), seg.try_cast("bigint"))


def split_zone(c) -> tuple[Column, Column]:
    """Trimmed ``America/Sao_Paulo`` -> (``America``, ``Sao_Paulo``); no ``/`` -> (text, null)."""
    tz = F.trim(as_col(c))
    pos = F.instr(tz, "/")
    first = F.when(pos > 0, tz.substr(F.lit(1), pos - 1)).otherwise(tz)
    rest = F.when(pos > 0, tz.substr(pos + 1, F.length(tz)))
    return first, rest


def join_zone(first, rest) -> Column:
    """Inverse of :func:`split_zone`; a null first part gives null."""
    first, rest = as_col(first), as_col(rest)
    return F.when(rest.isNull(), first).otherwise(F.concat(first, F.lit("/"), rest))


def bill_parts(c) -> tuple[Column, Column, Column]:
    """``PL 1234/2024`` -> (``PL``, ``1234``, ``2024``); tokens split on spaces or ``/``."""
    tokens = F.filter(F.split(F.trim(as_col(c)), r"[\s/]+"), lambda t: t != "")
    return (
        F.get(tokens, 0),
        F.get(tokens, 1),
        F.get(tokens, 2),
    )


def map_field(c, key: str, cast: str | None = None) -> Column:
    """Value of ``key`` in a map column (null when absent), optionally cast leniently."""
    value = F.try_element_at(as_col(c), F.lit(key))
    return value.try_cast(cast) if cast else value


def first_element(c, element_schema: str, field: str) -> Column:
    """A field of the first element of a JSON array text (null for empty or bad JSON)."""
    return F.get(F.from_json(as_col(c), f"ARRAY<STRUCT<{element_schema}>>"), 0)[field]
