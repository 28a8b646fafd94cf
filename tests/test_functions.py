import datetime as dt

import xxhash
from lakemart.functions import (
    after_first_space,
    bill_parts,
    brl_amount,
    calendar_columns,
    id_from_url,
    iso_date,
    iso_timestamp,
    join_zone,
    leading_int,
    month_period,
    region_of,
    row_fingerprint,
    split_zone,
    surrogate_key,
    trim_spaces,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_split_and_rejoin_zone(spark):
    df = one_col(spark, ["America/Sao_Paulo", "UTC", "America/Argentina/Salta", None, " America/Boa_Vista "])
    first, rest = split_zone("c")
    rows = df.select(first.alias("a"), rest.alias("b"), join_zone(first, rest).alias("j")).collect()
    assert [(r.a, r.b) for r in rows] == [
        ("America", "Sao_Paulo"), ("UTC", None), ("America", "Argentina/Salta"), (None, None), ("America", "Boa_Vista"),
    ]
    assert [r.j for r in rows] == ["America/Sao_Paulo", "UTC", "America/Argentina/Salta", None, "America/Boa_Vista"]


def test_model_year_and_fuel_label(spark):
    df = one_col(spark, ["2020 Gasolina", "2019 Gas Natural", "2020", None])
    rows = df.select(after_first_space("c").alias("f")).collect()
    assert [r.f for r in rows] == ["Gasolina", "Gas Natural", "", None]
    codes = one_col(spark, ["2020-1", "32000-3", "abc-1", None]).select(leading_int("c").alias("y")).collect()
    assert [r.y for r in codes] == [2020, 32000, None, None]


def test_month_period_any_case_and_unknown(spark):
    month, year = month_period("c")
    rows = one_col(spark, ["Março/2026", "marco/2026", "xyz/2026", " JULHO/2024 "]).select(month.alias("m"), year.alias("y")).collect()
    assert [(r.m, r.y) for r in rows] == [(3, 2026), (3, 2026), (None, 2026), (7, 2024)]


def test_brl_amount(spark):
    rows = one_col(spark, ["R$ 1.234.567,89", "R$5,00", "n/d", None, "R$ 62.540,00", "R$ 1.23,45"]).select(
        brl_amount("c").alias("v")
    ).collect()
    assert [None if r.v is None else float(r.v) for r in rows] == [1234567.89, 5.0, None, None, 62540.0, None]


def test_id_from_url(spark):
    rows = one_col(spark, ["/item/12/", "/item/abc/", None, "https://x/v2/ability/101", "/item/x181/"]).select(
        id_from_url("c").alias("i")
    ).collect()
    assert [r.i for r in rows] == [12, None, None, 101, None]


def test_fingerprint_separates_null_empty_and_shifted_values(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("", None), ("ab", "c"), ("a", "bc")], "x string, y string")
    hashes = [r.h for r in df.select(row_fingerprint("x", "y").alias("h")).collect()]
    assert len(set(hashes)) == len(hashes)


def test_surrogate_key_matches_xxhash64_seed_42(spark):
    df = spark.createDataFrame([(1, "a", "b")], "i bigint, x string, y string")
    row = df.select(surrogate_key("i").alias("k1"), surrogate_key("x", "y").alias("k2")).first()
    assert row.k1 == -928762887014768240
    expected_one = xxhash.xxh64_intdigest(b"1", seed=42)
    assert row.k1 == expected_one - (1 << 64 if expected_one >= 1 << 63 else 0)
    inner = xxhash.xxh64_intdigest(b"a", seed=42)
    chained = xxhash.xxh64_intdigest(b"b", seed=inner)
    assert row.k2 == chained - (1 << 64 if chained >= 1 << 63 else 0)


def test_bill_parts(spark):
    a, b, c = bill_parts("c")
    rows = one_col(spark, ["PL 1234/2024", "PL 1234 /2024", "PL"]).select(a.alias("t"), b.alias("n"), c.alias("y")).collect()
    assert [(r.t, r.n, r.y) for r in rows] == [("PL", "1234", "2024"), ("PL", "1234", "2024"), ("PL", None, None)]


def test_iso_parsing_is_strict(spark):
    df = one_col(spark, ["2024-03-05", "2024-03-05T00:00:00", "2024-02-30", "", None, "05/03/2024"])
    rows = df.select(iso_date("c", prefix=True).alias("d"), iso_date("c").alias("strict")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None]
    assert [r.strict for r in rows] == [dt.date(2024, 3, 5), None, None, None, None, None]
    ts = one_col(spark, ["2024-03-05T10:00", "2024-03-05T10:00:22", "05/03/2024 10:00", "2024-03-05 10:00"]).select(
        iso_timestamp("c").alias("t"), iso_timestamp("c", with_seconds=False).alias("m")
    ).collect()
    assert [r.t for r in ts] == [dt.datetime(2024, 3, 5, 10), dt.datetime(2024, 3, 5, 10, 0, 22), None, None]
    assert [r.m for r in ts] == [dt.datetime(2024, 3, 5, 10), None, None, None]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(*calendar_columns("d", extended=True)).collect()
    sunday, new_year = rows
    assert (sunday.sk_data, sunday.dia_semana, sunday.nome_dia_semana, sunday.eh_fim_semana, sunday.estacao) == (
        20240107, 1, "Domingo", True, "Verão",
    )
    assert (new_year.semana_ano, new_year.ano, new_year.nome_mes, new_year.semestre) == (53, 2021, "Janeiro", 1)


def test_trim_spaces_keeps_tabs_and_region_needs_exact_code(spark):
    rows = one_col(spark, ["  SP ", "\tRS\t", "sp", None]).select(trim_spaces("c").alias("t")).collect()
    assert [r.t for r in rows] == ["SP", "\tRS\t", "sp", None]
    regions = one_col(spark, ["SP", "RS", "sp", "XX", None]).select(region_of("c").alias("r")).collect()
    assert [r.r for r in regions] == ["Sudeste", "Sul", None, None, None]
