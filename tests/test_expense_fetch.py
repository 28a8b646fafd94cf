import datetime as dt

from pyspark.sql import functions as F

from lakemart.plans.legislature.fetching import load_expense_months
from lakemart.sinks import control, tables

BASE = "https://api.example.test/v2"


def url(dep, ano, mes, page):
    return f"{BASE}/deputados/{dep}/despesas?ano={ano}&mes={mes}&itens=100&ordem=ASC&pagina={page}"


def body(codes, dep, ano, mes, pages):
    # Made-up expense pages for the test.
    docs = ",".join(f'{{"codDocumento": "{c}", "valorDocumento": 10.5, "valorLiquido": null}}' for c in codes)
    return f'{{"dados": [{docs}], "links": [{{"rel": "last", "href": "{url(dep, ano, mes, pages)}"}}]}}'


PAGES = {
    url(1, 2024, 1, 1): (200, body(["a1", "a2"], 1, 2024, 1, 2)),
    url(1, 2024, 1, 2): (200, body(["a3"], 1, 2024, 1, 2)),
    url(1, 2024, 2, 1): (404, None),
    url(2, 2024, 1, 1): (200, body(["c1"], 2, 2024, 1, 2)),
    url(2, 2024, 1, 2): (500, None),
}


class Recorded:
    def __call__(self, u, attempt, row):
        return PAGES.get(u, (404, None))


def test_pages_defaults_empty_months_and_held_back_months(spark, scratch_dir):
    work = spark.createDataFrame([(1, 2024, 1), (1, 2024, 2), (2, 2024, 1)], "id_deputado bigint, ano bigint, mes bigint")
    bronze, dead, state = f"{scratch_dir}/b", f"{scratch_dir}/d", f"{scratch_dir}/c"
    at = dt.datetime(2025, 1, 1)
    loaded = load_expense_months(spark, work, Recorded(), bronze, dead, state, at, BASE, sleep=lambda s: None)
    rows = sorted((r.id_deputado, r.mes, r.cod_documento, r.valor_liquido, r.parcela) for r in loaded.collect())
    assert rows == [(1, 1, "a1", 0.0, 0), (1, 1, "a2", 0.0, 0), (1, 1, "a3", 0.0, 0)]
    assert [(r.url.endswith("pagina=2"), r.status) for r in tables.read(spark, dead).collect()] == [(True, 500)]
    state_row = control.read_state(spark, state, "despesas")
    assert state_row["status"] == control.FAILED and state_row["mark_time"] == dt.datetime(2024, 1, 1)
    assert tables.read(spark, bronze).filter(F.col("id_deputado") == 2).count() == 0


class Healthy:
    def __call__(self, u, attempt, row):
        if u == url(2, 2024, 1, 2):
            return 200, body(["c2"], 2, 2024, 1, 2)
        return PAGES.get(u, (404, None))


def test_a_failed_month_keeps_its_stored_rows(spark, scratch_dir):
    work = spark.createDataFrame([(1, 2024, 1), (2, 2024, 1)], "id_deputado bigint, ano bigint, mes bigint")
    bronze, dead, state = f"{scratch_dir}/b", f"{scratch_dir}/d", f"{scratch_dir}/c"
    load_expense_months(spark, work, Healthy(), bronze, dead, state, dt.datetime(2025, 1, 1), BASE, sleep=lambda s: None)
    load_expense_months(spark, work, Recorded(), bronze, dead, state, dt.datetime(2025, 1, 2), BASE, sleep=lambda s: None)
    stored = sorted((r.id_deputado, r.cod_documento, r.data_ingestao.day) for r in tables.read(spark, bronze).collect())
    assert stored == [(1, "a1", 2), (1, "a2", 2), (1, "a3", 2), (2, "c1", 1), (2, "c2", 1)]


VOTE_PAGE = (
    # Made-up vote page for the test.
    '{"dados": ['
    '{"id": "1-1", "data": "2024-05-02", "dataHoraRegistro": "2024-05-02T10:00", "proposicaoObjeto": "PL 1234/2024", "aprovacao": 1},'
    '{"id": "1-2", "data": "2024-05-03", "dataHoraRegistro": "2024-05-03T10:00:30", "proposicaoObjeto": "PL 1234 /2024"},'
    '{"id": "1-3", "data": "2024-05-04", "dataHoraRegistro": "03/05/2024 10:00", "proposicaoObjeto": "PEC"},'
    '{"id": "1-4", "data": "2024-04-01", "dataHoraRegistro": "2024-04-01T10:00", "proposicaoObjeto": null}'
    '], "links": []}'
)


class OneVotePage:
    def __call__(self, u, attempt, row):
        return 200, VOTE_PAGE


def test_vote_pages_split_bills_keep_text_and_apply_the_mark(spark, scratch_dir):
    from lakemart.plans.legislature.fetching import load_vote_pages, vote_windows

    windows = vote_windows(spark, dt.date(2024, 5, 1), dt.date(2024, 5, 31))
    got = load_vote_pages(
        spark, windows, OneVotePage(), f"{scratch_dir}/b", f"{scratch_dir}/d", f"{scratch_dir}/c",
        dt.datetime(2024, 4, 30), BASE,
    )
    rows = sorted((r.id, r.proposicao_cod_tipo, r.proposicao_numero, r.proposicao_ano, r.aprovacao) for r in got.collect())
    assert rows == [("1-1", "PL", "1234", "2024", "1"), ("1-2", "PL", "1234", "2024", None), ("1-3", "PEC", None, None, None)]
    assert control.read_state(spark, f"{scratch_dir}/c", "votacoes")["mark_time"] == dt.datetime(2024, 5, 3, 10, 0, 30)
