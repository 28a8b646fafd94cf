"""Brazilian state codes grouped into the five official regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_col

# The five regions and the two-letter codes of their states.
REGION_STATES = {
    "Norte": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MT", "MS"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}


def region_of(uf) -> Column:
    """Region name of an exact two-letter state code; anything else gives null."""
    uf = as_col(uf)
    out = None
    for region, states in REGION_STATES.items():
        out = (F.when if out is None else out.when)(uf.isin(*states), F.lit(region))
    return out
