"""Operators without a SQL twin are checked against direct Python computations on small,
hand-built rows that include the awkward cases."""

import datetime as dt
import random

from lakemart.plans.catalogue.mart import CREATURE_SCHEMA, CatalogueMart
from lakemart.plans.catalogue.queries import breeding_pairs
from lakemart.plans.legislature.queries import name_mentions


def test_name_mentions_equals_substring_search(spark):
    # Made-up names and texts for the test.
    names = ["Ana", "Ana Lu", "Lu", "João Paulo Silva", "X", "Maria das Dores Ferreira Lima", "", "ana"]
    texts = [
        "Requerimento de Ana Lu sobre banana",
        "Emenda de JOÃO PAULO SILVA",
        "Parecer de João Paulo Silva e de Maria das Dores Ferreira Lima",
        "sem nomes aqui",
        "X",
        None,
        "Lu Lu Lu",
    ]
    text_df = spark.createDataFrame(list(enumerate(texts)), "tid bigint, texto string")
    name_df = spark.createDataFrame(list(enumerate(names)), "nid bigint, nome string")
    got = sorted((r.tid, r.nid) for r in name_mentions(text_df, "tid", "texto", name_df, "nome", gram=4).collect())
    want = sorted((t, n) for t, text in enumerate(texts) if text is not None for n, name in enumerate(names) if name in text)
    assert got == want


def creature(cid, groups, rate=4):
    return (
        cid, f"c{cid}", True, cid, 1, 1, 1, [], [], [], [(g, name) for g, name in groups], rate, [], dt.datetime(2024, 1, 1),
    )


def test_breeding_pairs_match_all_pairs_top_k(spark):
    rng = random.Random(7)
    groups = [(1, "Monster"), (2, "Water"), (3, "No Eggs"), (4, "Ditto"), (5, "Bug")]
    rows = []
    for cid in range(1, 160):
        picked = rng.sample(groups, rng.choice([0, 1, 2]))
        if cid < 70:
            picked = [(1, "Monster")] + [g for g in picked if g[1] != "Monster"]
        rows.append(creature(cid, picked, rng.choice([-1, 0, 1, 4, 8])))
    df = spark.createDataFrame(rows, CREATURE_SCHEMA)
    pages = spark.createDataFrame([], "endpoint string, url string, status bigint, attempt bigint, collected_at timestamp_ntz, body string")
    got = [tuple(r) for r in breeding_pairs(CatalogueMart(pages, df)).collect()]

    members = {}
    for r in rows:
        for _, name in r[10]:
            if name not in ("No Eggs", "Ditto"):
                members.setdefault(name, set()).add((r[0], r[1], r[11]))
    pairs = []
    for g, ms in members.items():
        ms = sorted(ms)
        for i, a in enumerate(ms):
            for b in ms[i + 1:]:
                pairs.append((g, a, b))
    pairs.sort(key=lambda p: (p[0], p[1][0], p[2][0]))

    def level(x, y):
        if 1 <= x <= 7 and 1 <= y <= 7:
            return "Alta Compatibilidade"
        if x in (0, 8) or y in (0, 8):
            return "Sem Gênero/Ditto Necessário"
        return "Média Compatibilidade"

    want = [(a[0], a[1], b[0], b[1], g, level(a[2], b[2])) for g, a, b in pairs[:50]]
    assert got == want


def test_daily_air_beside_weather_matches_named_places(spark, data_dir):
    """Place keys are hashes, so days are compared under their places' names."""
    from lakemart.plans import oracle
    from lakemart.plans.weather import api
    from tests.compare import assert_same, duckdb_rows

    root = f"{data_dir}/sf0.01"
    places = api.dim_localidade(spark, root).select("sk_localidade", "capital", "uf")
    found = api.daily_air_and_weather(spark, root).join(places, "sk_localidade").drop("sk_localidade")
    base = oracle.domain_sql("weather")["cleaned_air_quality"].rsplit("SELECT", 1)[0]
    cols, rows = duckdb_rows(root, base + """
        SELECT a.*, w.temperature_2m_mean AS temperatura_media, w.precipitation_sum AS precipitacao_total,
               w.wind_speed_10m_max AS velocidade_vento_max
        FROM (SELECT capital, uf, time::DATE AS data, count(*) AS horas, avg(pm2_5) AS pm2_5_medio, avg(pm10) AS pm10_medio,
                     avg(ozone) AS ozonio_medio, max(us_aqi) AS aqi_eua_maximo
              FROM caq WHERE time IS NOT NULL GROUP BY ALL) a
        LEFT JOIN chw w ON a.capital = w.capital AND a.uf = w.uf AND a.data = w.time""")
    assert_same(cols, found.select(*cols).collect(), cols, rows)
