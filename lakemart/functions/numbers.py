"""Exact arithmetic on amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(top: Column, bottom: Column) -> Column:
    """``top / bottom`` rounded half up to 2 places, once; null where ``bottom`` is zero or null.

    Decimal division rounds to its own scale first, so rounding its result can be off by
    0.01. Whole-number division of the doubled hundredths has no such step.
    """
    a, b = F.abs(top).cast("decimal(30,2)"), F.nullif(F.abs(bottom).cast("decimal(30,2)"), F.lit(0).cast("decimal(30,2)"))
    hundredths = F.call_function("div", a * 200 + b, b * 2)
    signed = F.when((top < 0) != (bottom < 0), -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(20,0)") / 100).cast("decimal(38,2)")
