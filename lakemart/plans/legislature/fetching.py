"""Loading expenses from the public API, deputy by month, inside executors.

Each request is one deputy-month. Page 1 of a month names its last page in the ``links``
list (``rel="last"``, ``pagina=n``); pages 2..n are then generated and fetched in parallel.
Records are taken from the ``dados`` envelope, renamed to bronze columns and given their
defaults. A 404 means the deputy has no expenses that month. A month whose pages did not
all succeed is held back: its stored slice stays as it was, its failures are kept as dead
letters, and the month mark stops before it so the next run asks again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.payloads import fill_defaults, stamp, unwrap_records
from lakemart.plans.legislature.loads import EXPENSE_MONTH, expense_month
from lakemart.plans.legislature.mart import EXPENSE_SCHEMA
from lakemart.session import written
from lakemart.sinks import control, tables
from lakemart.sources.fetch import Transport, fetch_per_row, numbered_pages, split_failures

# Fields of an expense record in the API and the bronze columns they load into.
EXPENSE_API_FIELDS = {
    "tipoDespesa": "tipo_despesa",
    "codDocumento": "cod_documento",
    "tipoDocumento": "tipo_documento",
    "codTipoDocumento": "cod_tipo_documento",
    "dataDocumento": "data_documento",
    "numDocumento": "num_documento",
    "valorDocumento": "valor_documento",
    "urlDocumento": "url_documento",
    "nomeFornecedor": "nome_fornecedor",
    "cnpjCpfFornecedor": "cnpj_cpf_fornecedor",
    "valorLiquido": "valor_liquido",
    "valorGlosa": "valor_glosa",
    "numRessarcimento": "num_ressarcimento",
    "codLote": "cod_lote",
    "parcela": "parcela",
}
# Missing amounts and codes load as 0.
EXPENSE_DEFAULTS = {
    "cod_tipo_documento": 0, "valor_documento": 0.0, "valor_liquido": 0.0, "valor_glosa": 0.0, "cod_lote": 0, "parcela": 0,
}
EXPENSE_RECORD = (
    "tipoDespesa STRING, codDocumento STRING, tipoDocumento STRING, codTipoDocumento BIGINT, dataDocumento STRING, "
    "numDocumento STRING, valorDocumento DOUBLE, urlDocumento STRING, nomeFornecedor STRING, "
    "cnpjCpfFornecedor STRING, valorLiquido DOUBLE, valorGlosa DOUBLE, numRessarcimento STRING, codLote BIGINT, "
    "parcela BIGINT"
)
LINKS = "links ARRAY<STRUCT<rel: STRING, href: STRING>>"
PAGE_SIZE = 100
NO_EXPENSES = 404
MONTH = ["id_deputado", "ano", "mes"]
PROCESS = "despesas"


def expense_requests(work_list: DataFrame, base_url: str) -> DataFrame:
    """Page-1 request of every deputy-month of a work list."""
    url = F.format_string(
        f"{base_url.rstrip('/')}/deputados/%d/despesas?ano=%d&mes=%d&itens={PAGE_SIZE}&ordem=ASC&pagina=1",
        "id_deputado", "ano", "mes",
    )
    return work_list.select(*MONTH, url.alias("url"))


def last_page(body: str = "body") -> F.Column:
    """Page count named by the ``rel="last"`` link (1 when there is none)."""
    links = F.from_json(F.col(body), LINKS)["links"]
    last = F.get(F.filter(links, lambda l: l["rel"] == "last"), 0)["href"]
    number = F.regexp_extract(last, r"pagina=([0-9]+)", 1)
    return F.coalesce(F.when(number != "", number.cast("int")), F.lit(1))


def fetch_expense_pages(
    requests: DataFrame, transport: Transport, prepare: Callable[[DataFrame], DataFrame] | None = None, **options
) -> DataFrame:
    """Responses of every page of every requested deputy-month, page 1 first, then the rest
    of each month in parallel. One row per page request.

    ``prepare`` may add columns to each batch of requests before it is fetched (per-request
    credentials, or recorded answers in tests); the transport receives the whole row. Each
    round is written once, so each page is fetched once even though the responses are read
    several times, mostly without their bodies.
    """
    prepare = prepare or (lambda df: df)
    fetched = lambda df: written(fetch_per_row(prepare(df), "url", transport, keep=MONTH, **options), "expense_pages", "zstd")
    first = fetched(requests)
    more = first.filter((F.col("status") == 200) & (last_page() > 1)).select(*MONTH, "url", last_page().alias("_last"))
    rest = numbered_pages(more, "url", F.col("_last")).select(*MONTH, "url")
    return first.unionByName(fetched(rest))


def decode_expenses(responses: DataFrame, at: dt.datetime) -> DataFrame:
    """Bronze expense rows from successful pages: renamed fields, defaults, load time."""
    rows = unwrap_records(responses, "body", EXPENSE_RECORD, "dados", rename=EXPENSE_API_FIELDS, keep=MONTH)
    rows = fill_defaults(rows, EXPENSE_DEFAULTS)
    columns = [f.split(" ")[0] for f in EXPENSE_SCHEMA.split(", ")]
    typed = stamp(rows, "data_ingestao", at).select(
        *[F.col(c).cast(t).alias(c) for c, t in (f.split(" ", 1) for f in EXPENSE_SCHEMA.split(", "))]
    )
    return typed.select(*columns)


def load_expense_months(
    spark: SparkSession,
    work_list: DataFrame,
    transport: Transport,
    bronze: str,
    dead_letters: str,
    state: str,
    at: dt.datetime,
    base_url: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> DataFrame:
    """Fetch every deputy-month of the work list and replace its slice of the bronze table, of which
    only the months asked for are rewritten. A deputy-month that has no expenses any more is emptied.

    Months with a failed page keep their stored rows; their failed responses are appended
    to the dead-letter table. Returns the rows loaded by this run.
    """
    responses = fetch_expense_pages(expense_requests(work_list, base_url), transport, prepare, **options)
    ok, dead = split_failures(responses, empty_ok=[NO_EXPENSES])
    failed_months = dead.select(*MONTH).distinct()
    complete = work_list.select(*MONTH).distinct().join(failed_months, MONTH, "left_anti")
    loaded = decode_expenses(ok, at)
    if not dead.isEmpty():  # else every month is complete, and its rows need not be moved to find out
        loaded = loaded.join(complete, MONTH, "left_semi")
    staging = f"{bronze.rstrip('/')}_batches/{at.strftime('%Y%m%dT%H%M%S')}"
    tables.overwrite(loaded, staging)
    batch = spark.read.parquet(staging)
    rows = batch.withColumn(EXPENSE_MONTH, expense_month())
    months = [r[0] for r in complete.select(expense_month()).distinct().collect()]
    if tables.exists_for_write(spark, bronze):
        stored = tables.read(spark, bronze).filter(F.col(EXPENSE_MONTH).isin(months))
        rows = stored.join(complete, MONTH, "left_anti").select(*stored.columns).unionByName(rows)
    tables.replace_partitions(spark, bronze, rows, EXPENSE_MONTH, months)
    tables.append(dead, dead_letters)
    first_failed = failed_months.agg(F.min(F.struct("ano", "mes")).alias("m")).first()["m"]
    last_done = complete.agg(F.max(F.struct("ano", "mes")).alias("m")).first()["m"]
    month = first_failed if first_failed is not None else last_done
    if month is not None:
        mark = dt.datetime(int(month["ano"]), int(month["mes"]), 1)
        status = control.FAILED if first_failed is not None else control.SUCCESS
        control.write_state(spark, state, PROCESS, mark_time=mark, status=status, row_count=batch.count())
    return batch


# Fields of a vote record in the API and the bronze columns they load into; the bill
# reference text (``proposicaoObjeto``) is split into type, number and year.
VOTE_API_FIELDS = {
    "id": "id",
    "data": "data",
    "dataHoraRegistro": "data_hora_registro",
    "siglaOrgao": "sigla_orgao",
    "idOrgao": "id_orgao",
    "uriOrgao": "uri_orgao",
    "uriEvento": "uri_evento",
    "uriProposicaoObjeto": "uri_proposicao_votada",
    "aprovacao": "aprovacao",
    "descricao": "objeto_votacao",
}
VOTE_RECORD = (
    "id STRING, data STRING, dataHoraRegistro STRING, siglaOrgao STRING, idOrgao STRING, uriOrgao STRING, "
    "uriEvento STRING, proposicaoObjeto STRING, uriProposicaoObjeto STRING, aprovacao STRING, descricao STRING"
)
VOTE_WINDOW = ["data_inicio", "data_fim"]


def vote_windows(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One request window per calendar month from ``start`` through ``end`` (both included)."""
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(dt.date(start.year, start.month, 1)), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    return months.select(
        F.greatest(F.col("m"), F.lit(start)).alias("data_inicio"),
        F.least(F.last_day("m"), F.lit(end)).alias("data_fim"),
    )


def vote_requests(windows: DataFrame, base_url: str) -> DataFrame:
    url = F.format_string(
        f"{base_url.rstrip('/')}/votacoes?dataInicio=%s&dataFim=%s&ordem=ASC&ordenarPor=dataHoraRegistro"
        f"&itens={PAGE_SIZE}&pagina=1",
        F.col("data_inicio").cast("string"), F.col("data_fim").cast("string"),
    )
    return windows.select(*VOTE_WINDOW, url.alias("url"))


def decode_votes(responses: DataFrame) -> DataFrame:
    """Bronze vote rows, every field as text, bill reference split into its three parts."""
    from lakemart.functions import bill_parts
    from lakemart.operators.payloads import stringify

    rows = unwrap_records(responses, "body", VOTE_RECORD, "dados")
    kind, number, year = bill_parts("proposicaoObjeto")
    named = rows.select(
        *[F.col(api).alias(col) for api, col in VOTE_API_FIELDS.items()],
        kind.alias("proposicao_cod_tipo"), number.alias("proposicao_numero"), year.alias("proposicao_ano"),
    )
    ordered = [
        "id", "data", "data_hora_registro", "sigla_orgao", "id_orgao", "uri_orgao", "uri_evento", "proposicao_cod_tipo",
        "proposicao_numero", "proposicao_ano", "uri_proposicao_votada", "aprovacao", "objeto_votacao",
    ]
    return stringify(named.select(*ordered))


def load_vote_pages(
    spark: SparkSession,
    windows: DataFrame,
    transport: Transport,
    bronze: str,
    dead_letters: str,
    state: str,
    mark: dt.datetime,
    base_url: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> DataFrame:
    """Fetch every page of every date window and insert votes registered after ``mark``
    (or with an unparsable registration time) by vote id; store the new time mark after
    the insert. While any page fails the mark stays, so that its votes are not taken for old
    ones once it answers. Returns the inserted votes."""
    from lakemart.functions import iso_timestamp
    from lakemart.operators.incremental import after_time_mark

    prepare = prepare or (lambda df: df)
    first = fetch_per_row(prepare(vote_requests(windows, base_url)), "url", transport, keep=VOTE_WINDOW, **options).checkpoint()
    more = first.filter((F.col("status") == 200) & (last_page() > 1)).select(*VOTE_WINDOW, "url", last_page().alias("_last"))
    rest = numbered_pages(more, "url", F.col("_last")).select(*VOTE_WINDOW, "url")
    others = fetch_per_row(prepare(rest), "url", transport, keep=VOTE_WINDOW, **options)
    responses = first.unionByName(others).checkpoint()
    ok, dead = split_failures(responses)
    registered = iso_timestamp("data_hora_registro")
    votes = after_time_mark(decode_votes(ok), registered, mark).dropDuplicates(["id"])
    inserted = tables.insert_new(spark, bronze, votes, ["id"])
    tables.append(dead, dead_letters)
    failed = not dead.isEmpty()
    newest = votes.agg(F.max(registered)).first()[0]
    if failed or newest:
        control.write_state(
            spark, state, "votacoes", mark_time=mark if failed or not newest else max(mark, newest),
            status=control.FAILED if failed else control.SUCCESS, row_count=inserted.count(),
        )
    return inserted
