"""Property checks of the parsers over generated values (one Spark job per property)."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.functions import brl_amount, join_zone, split_zone


def brl(cents: int) -> str:
    whole, frac = divmod(cents, 100)
    grouped = f"{whole:,}".replace(",", ".")
    return f"R$ {grouped},{frac:02d}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12 - 1), min_size=1, max_size=200))
def test_formatted_amounts_parse_back_exactly(spark, cents):
    df = spark.createDataFrame([(brl(c),) for c in cents], "v string")
    got = [r.a for r in df.select(brl_amount("v").alias("a")).collect()]
    assert got == [Decimal(c).scaleb(-2) for c in cents]


zone_part = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=126, blacklist_characters="/"), min_size=1, max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(zone_part, min_size=1, max_size=3).map("/".join), min_size=1, max_size=100))
def test_zone_split_then_join_is_identity(spark, zones):
    df = spark.createDataFrame([(z,) for z in zones], "z string")
    first, rest = split_zone("z")
    got = [r.j for r in df.select(join_zone(first, rest).alias("j")).collect()]
    assert got == zones
