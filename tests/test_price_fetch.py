import datetime as dt

from lakemart.plans.vehicles.fetching import load_prices
from lakemart.sinks import tables

WORK = "id_referencia bigint, mes_referencia string, id_marca bigint, nome_marca string, id_modelo bigint, nome_modelo string, id_ano string, nome_ano string"


class Answers:
    """Made-up price answers for the test."""

    def __call__(self, url, attempt, row):
        if "modelos/2/" in url:
            return 404, None
        if "modelos/3/" in url:
            return 500, None
        return 200, '{"price": "R$ 10.000,00", "model": "M", "modelYear": 2020, "fuel": "Gasolina", "codeFipe": "001-1", "referenceMonth": "maio de 2024"}'


def test_prices_are_inserted_once_and_failures_kept(spark, scratch_dir):
    work = spark.createDataFrame(
        [(320, "maio/2024", 1, "B", m, f"m{m}", "2020-1", "2020 Gasolina") for m in (1, 2, 3)], WORK
    )
    bronze, dead, state = f"{scratch_dir}/b", f"{scratch_dir}/d", f"{scratch_dir}/c"
    first = load_prices(spark, work, Answers(), bronze, dead, state, dt.datetime(2025, 1, 1), "https://x.test", sleep=lambda s: None)
    assert [(r.id_modelo, r.valor, r.ano_modelo) for r in first.collect()] == [(1, "R$ 10.000,00", 2020)]
    assert [("modelos/3/" in r.url, r.status) for r in tables.read(spark, dead).collect()] == [(True, 500)]
    again = load_prices(spark, work, Answers(), bronze, dead, state, dt.datetime(2025, 1, 2), "https://x.test", sleep=lambda s: None)
    assert again.count() == 0 and tables.read(spark, bronze).count() == 1


def test_a_vehicle_with_an_unreadable_price_is_asked_until_one_can_be_read(spark, scratch_dir):
    work = spark.createDataFrame([(320, "maio/2024", 1, "B", m, f"m{m}", "2020-1", "2020 Gasolina") for m in (1, 2)], WORK)
    stored = []
    for day, price in enumerate(["null", '"R$ ?"', '"R$ 9.500,00"', '"R$ 1,00"'], 1):  # made-up answers for model 2

        def answer(url, attempt, row, price=price):
            return 200, '{"price": %s}' % (price if row["id_modelo"] == 2 else '"R$ 10.000,00"')

        paths = [f"{scratch_dir}/{name}" for name in "bdc"]
        load_prices(spark, work, answer, *paths, dt.datetime(2025, 1, day), "https://x.test", sleep=lambda s: None)
        stored.append(sorted((r.id_modelo, r.valor or "") for r in tables.read(spark, paths[0]).collect()))
    first = [(1, "R$ 10.000,00"), (2, "")]
    assert stored == [first, first, [*first, (2, "R$ 9.500,00")], [*first, (2, "R$ 9.500,00")]]
