"""Scalar ``Column`` expressions. All are built-in Spark expressions, so they stay in
whole-stage code generation and run on the JVM."""

from lakemart.functions.dates import (
    calendar_columns,
    date_key,
    iso_date,
    iso_timestamp,
    month_label,
    southern_season,
)
from lakemart.functions.hashing import row_fingerprint, surrogate_key
from lakemart.functions.parsing import (
    after_first_space,
    bill_parts,
    brl_amount,
    first_element,
    id_from_url,
    join_zone,
    leading_int,
    map_field,
    month_period,
    split_zone,
)
from lakemart.functions.regions import REGION_STATES, region_of
from lakemart.functions.text import clean_text, is_blank, slug_to_snake, trim_spaces

__all__ = [
    "REGION_STATES", "after_first_space", "bill_parts", "brl_amount", "calendar_columns",
    "clean_text", "date_key", "id_from_url", "is_blank", "iso_date", "iso_timestamp",
    "join_zone", "leading_int", "map_field", "first_element", "month_label", "month_period", "region_of", "row_fingerprint",
    "slug_to_snake", "southern_season", "split_zone", "surrogate_key", "trim_spaces",
]
