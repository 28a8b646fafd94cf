"""Text cleaning expressions."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_col


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other blanks stay)."""
    return F.trim(as_col(c))


def clean_text(c, case: str | None = None) -> Column:
    """Trim spaces, then optionally fold case (``"upper"`` or ``"lower"``)."""
    out = trim_spaces(c)
    if case == "upper":
        return F.upper(out)
    if case == "lower":
        return F.lower(out)
    if case is not None:
        raise ValueError(f"unknown case {case!r}")
    return out


def slug_to_snake(c) -> Column:
    """``red-cave-area`` -> ``red_cave_area``."""
    return F.replace(as_col(c), F.lit("-"), F.lit("_"))


def is_blank(c) -> Column:
    """True when the value is null or only spaces."""
    c = as_col(c)
    return c.isNull() | (F.trim(c) == "")


@cache
def _accented() -> tuple[str, str]:
    """All letters that decompose into one of A-Z or a-z and accents, and those letters."""
    bases = {chr(i): unicodedata.normalize("NFD", chr(i))[0] for i in range(128, sys.maxunicode + 1)}
    found = {letter: base for letter, base in bases.items() if base.isascii() and base.isalpha()}
    return "".join(found), "".join(found.values())


def letters_and_digits(c) -> Column:
    """A text's letters A-Z without accents and in upper case, and its digits 0-9; null if it has none.

    Texts that differ only in case, accents, spaces or punctuation give the same result.
    """
    bare = F.upper(F.regexp_replace(F.translate(as_col(c), *_accented()), "[^A-Za-z0-9]", ""))
    return F.nullif(bare, F.lit(""))
