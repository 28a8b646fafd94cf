"""Legislature mart: bronze expenses with month replacement, cleaned tables and the
expense/vote star schema.

Every function is a pure ``DataFrame -> DataFrame`` transform, so the same code serves a
batch refresh, a streaming refresh and the analytical queries that build on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import (
    calendar_columns,
    clean_text,
    date_key,
    iso_date,
    iso_timestamp,
    surrogate_key,
)
from lakemart.operators.dedupe import latest_per_key, latest_slice, most_frequent
from lakemart.operators.history import validity_periods
from lakemart.operators.quality import conform, violation_counts

EXPENSE_SCHEMA = (
    "id_deputado BIGINT, ano BIGINT, mes BIGINT, tipo_despesa STRING, cod_documento STRING, "
    "tipo_documento STRING, cod_tipo_documento BIGINT, data_documento STRING, num_documento STRING, "
    "valor_documento DOUBLE, url_documento STRING, nome_fornecedor STRING, cnpj_cpf_fornecedor STRING, "
    "valor_liquido DOUBLE, valor_glosa DOUBLE, num_ressarcimento STRING, cod_lote BIGINT, parcela BIGINT, "
    "data_ingestao TIMESTAMP_NTZ"
)
DEPUTY_SCHEMA = (
    "id BIGINT, uri STRING, nome STRING, sigla_partido STRING, uri_partido STRING, sigla_uf STRING, "
    "id_legislatura BIGINT, url_foto STRING, email STRING, data_ingestao TIMESTAMP_NTZ"
)
PARTY_SCHEMA = "id BIGINT, sigla STRING, nome STRING, uri STRING, status STRING"
VOTE_SCHEMA = (
    "id STRING, data STRING, data_hora_registro STRING, sigla_orgao STRING, id_orgao STRING, "
    "uri_orgao STRING, uri_evento STRING, proposicao_cod_tipo STRING, proposicao_numero STRING, "
    "proposicao_ano STRING, uri_proposicao_votada STRING, aprovacao STRING, objeto_votacao STRING"
)

MONEY = "decimal(15,2)"
# Supplier tax ids that are missing hash under this marker; missing voting bodies under the other.
NO_TAX_ID = "SEM_CNPJ"
UNKNOWN_BODY = "DESCONHECIDO"


# --------------------------------------------------------------------------- bronze


# Expense rows equal in these columns are copies of one another.
EXPENSE_COPY_KEY = ["cod_documento", "data_ingestao"]
MONTH_KEY = ["id_deputado", "ano", "mes"]
# Columns every cleaned-expense projection keeps: the deputy-month, the load time, the copy
# key and the amount the cleaning rule tests.
EXPENSE_CORE = [*MONTH_KEY, "data_ingestao", "cod_documento", "valor_documento"]


def month_replaced_expenses(expenses: DataFrame) -> DataFrame:
    """Bronze expenses where each deputy-month holds only its newest load.

    A reload of a deputy-month replaces the earlier one entirely: revised amounts win and
    documents missing from the reload disappear. Exact repeated rows are kept once (a
    hash-based distinct). Rows that agree on document code and load time are copies, so the
    distinct stays exact on any projection that keeps those two columns; queries use that
    to read and shuffle only the columns they need (see ``cleaned_expenses_with``).

    Hardly any row is a copy, so collapsing copies before the shuffle would only hold all rows
    of a scan task in memory, however large its file is. The rows are dealt out by their keys
    first, which bounds a task by the size of a shuffle partition.
    """
    keyed = expenses.filter(F.col("id_deputado").isNotNull())
    newest = latest_slice(keyed, MONTH_KEY, "data_ingestao")
    return newest.repartition(*MONTH_KEY, *EXPENSE_COPY_KEY).distinct()


# --------------------------------------------------------------------------- silver


def clean_deputies(deputies: DataFrame) -> DataFrame:
    """Trimmed names, upper-case party and state, lower-case e-mail; needs id and name."""
    return deputies.filter(F.col("id").isNotNull() & F.col("nome").isNotNull()).select(
        "id",
        "uri",
        clean_text("nome").alias("nome"),
        clean_text("sigla_partido", "upper").alias("sigla_partido"),
        "uri_partido",
        clean_text("sigla_uf", "upper").alias("sigla_uf"),
        "id_legislatura",
        "url_foto",
        clean_text("email", "lower").alias("email"),
        "data_ingestao",
        F.current_timestamp().alias("data_processamento"),
    )


def clean_parties(parties: DataFrame) -> DataFrame:
    """Upper-case trimmed party code and trimmed name; needs id and code."""
    return parties.filter(F.col("id").isNotNull() & F.col("sigla").isNotNull()).select(
        "id",
        clean_text("sigla", "upper").alias("sigla"),
        clean_text("nome").alias("nome"),
        "uri",
        "status",
        F.current_timestamp().alias("data_processamento"),
    )


def expense_rules() -> dict[str, Column]:
    """The cleaning and key rules of an expense row, by name (a good row satisfies each)."""
    doc_date = F.col("data_documento")
    return {
        "id_deputado_present": F.col("id_deputado").isNotNull(),
        "ano_present": F.col("ano").isNotNull(),
        "mes_present": F.col("mes").isNotNull(),
        "valor_positivo": F.col("valor_documento") > 0,
        "data_documento_valida": doc_date.isNotNull() & iso_date(doc_date, prefix=True).isNotNull(),
        "cod_documento_present": F.col("cod_documento").isNotNull(),
    }


def clean_expenses(month_replaced: DataFrame) -> DataFrame:
    """Typed expense documents: dates, DECIMAL(15,2) amounts (half-up), trimmed text.

    Works on a projection of the bronze columns too: each output column is produced when
    its source column is present.
    """
    kept = month_replaced.filter(
        F.col("id_deputado").isNotNull()
        & F.col("ano").isNotNull()
        & F.col("mes").isNotNull()
        & (F.col("valor_documento") > 0)
    )
    rules = {
        "tipo_despesa": clean_text("tipo_despesa"),
        "tipo_documento": clean_text("tipo_documento"),
        "data_documento": iso_date("data_documento", prefix=True),
        "num_documento": clean_text("num_documento"),
        "valor_documento": F.col("valor_documento").cast(MONEY),
        "nome_fornecedor": clean_text("nome_fornecedor"),
        "cnpj_cpf_fornecedor": clean_text("cnpj_cpf_fornecedor"),
        "valor_liquido": F.col("valor_liquido").cast(MONEY),
        "valor_glosa": F.col("valor_glosa").cast(MONEY),
    }
    present = set(month_replaced.columns)
    out = [rules.get(c, F.col(c)).alias(c) for c in CLEANED_EXPENSE_COLUMNS if c in present]
    return kept.select(*out, F.current_timestamp().alias("data_processamento"))


CLEANED_EXPENSE_COLUMNS = [
    "id_deputado", "ano", "mes", "tipo_despesa", "cod_documento", "tipo_documento", "cod_tipo_documento",
    "data_documento", "num_documento", "valor_documento", "url_documento", "nome_fornecedor", "cnpj_cpf_fornecedor",
    "valor_liquido", "valor_glosa", "num_ressarcimento", "cod_lote", "parcela",
]


def expense_quality_report(expenses: DataFrame) -> DataFrame:
    """Rows violating each expense rule, over the distinct input rows, in one pass.

    Copies agree on the copy key, so the distinct runs over the rule columns plus that key.
    """
    cols = list(dict.fromkeys([*EXPENSE_COPY_KEY, *MONTH_KEY, "valor_documento", "data_documento"]))
    return violation_counts(expenses.select(*cols).distinct(), expense_rules())


def clean_votes(votes: DataFrame, one_per_id: bool = True) -> DataFrame:
    """Typed votes, one row per trimmed vote id; needs id and date text.

    A streaming caller passes ``one_per_id=False`` and deduplicates against the stored
    table instead, so no streaming state is kept per id.
    """
    trimmed = votes.withColumn("id", clean_text("id")).filter(
        F.col("id").isNotNull() & F.col("data").isNotNull()
    )
    if one_per_id:
        trimmed = trimmed.dropDuplicates(["id"])
    return trimmed.select(
        "id",
        iso_date("data").alias("data"),
        iso_timestamp("data_hora_registro").alias("data_hora_registro"),
        clean_text("sigla_orgao", "upper").alias("sigla_orgao"),
        "id_orgao",
        "uri_orgao",
        "uri_evento",
        "proposicao_cod_tipo",
        "proposicao_numero",
        "proposicao_ano",
        "uri_proposicao_votada",
        F.col("aprovacao").try_cast("int").alias("aprovacao"),
        clean_text("objeto_votacao").alias("objeto_votacao"),
        F.current_timestamp().alias("data_processamento"),
    )


# --------------------------------------------------------------------------- gold


def deputy_key(id_col="id") -> Column:
    return surrogate_key(id_col)


def expense_type_key() -> Column:
    return surrogate_key("tipo_despesa", "cod_tipo_documento")


def supplier_key(col="cnpj_cpf_fornecedor") -> Column:
    return surrogate_key(col, null_as=NO_TAX_ID)


def dim_deputado(cleaned_deputies: DataFrame) -> DataFrame:
    """One current row per deputy id (newest load wins) under a hashed key."""
    cols = ["id", "nome", "sigla_partido", "sigla_uf", "id_legislatura", "url_foto", "email", "data_ingestao"]
    current = latest_per_key(cleaned_deputies.select(*cols), ["id"], "data_ingestao")
    return current.select(deputy_key().alias("sk_deputado"), *cols[:-1])


#: What a deputy's history follows.
DEPUTY_CONTENT = ["nome", "sigla_partido", "sigla_uf"]


def deputy_states(deputies: DataFrame) -> DataFrame:
    """Each load's name, party and state of a deputy, without spaces and tabs around them."""
    bare = lambda c: F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    named = deputies.filter(F.col("id").isNotNull() & F.col("nome").isNotNull())
    return named.select(
        "id", "data_ingestao", bare("nome").alias("nome"), *[F.upper(bare(c)).alias(c) for c in ("sigla_partido", "sigla_uf")]
    )


def dim_deputado_historico(deputies: DataFrame) -> DataFrame:
    """Deputies with history: one row per period in which name, party and state stayed the same."""
    return validity_periods(deputy_states(deputies), "id", "data_ingestao", DEPUTY_CONTENT)


def dim_partido(cleaned_parties: DataFrame) -> DataFrame:
    """One row per natural party id."""
    return cleaned_parties.select("id", "sigla", "nome", "uri", "status").dropDuplicates(["id"])


def dim_tipo_despesa(cleaned_expenses: DataFrame) -> DataFrame:
    """Expense category x document-type code, with its most frequent document-type label."""
    rows = cleaned_expenses.filter(F.col("tipo_despesa").isNotNull())
    dim = most_frequent(rows, ["tipo_despesa", "cod_tipo_documento"], "tipo_documento")
    return dim.select(expense_type_key().alias("sk_tipo_despesa"), "tipo_despesa", "cod_tipo_documento", "tipo_documento")


def dim_fornecedor(cleaned_expenses: DataFrame) -> DataFrame:
    """One row per supplier tax id (null and empty are separate ids) with its most used name."""
    rows = cleaned_expenses.filter(F.col("nome_fornecedor").isNotNull()).withColumnRenamed(
        "cnpj_cpf_fornecedor", "cnpj_cpf"
    )
    dim = most_frequent(rows, ["cnpj_cpf"], "nome_fornecedor")
    return dim.select(supplier_key("cnpj_cpf").alias("sk_fornecedor"), "cnpj_cpf", "nome_fornecedor")


def dim_orgao(cleaned_votes: DataFrame) -> DataFrame:
    """One row per voting-body id with its most frequent code and URI."""
    rows = cleaned_votes.filter(F.col("id_orgao").isNotNull())
    dim = rows.groupBy("id_orgao").agg(
        F.mode("sigla_orgao", True).alias("sigla_orgao"), F.mode("uri_orgao", True).alias("uri_orgao")
    )
    return dim.select(surrogate_key("id_orgao").alias("sk_orgao"), "id_orgao", "sigla_orgao", "uri_orgao")


def observed_dates(*dates: DataFrame) -> DataFrame:
    """Distinct non-null dates of several single-column frames, as column ``d``."""
    out = None
    for df in dates:
        one = df.toDF("d").filter(F.col("d").isNotNull())
        out = one if out is None else out.unionByName(one)
    return out.distinct()


def dim_tempo(cleaned_expenses: DataFrame, cleaned_votes: DataFrame) -> DataFrame:
    """Calendar of every observed expense or vote date (not a dense range)."""
    days = observed_dates(cleaned_expenses.select("data_documento"), cleaned_votes.select("data"))
    return days.select(*calendar_columns("d"))


def fact_despesas(cleaned_expenses: DataFrame) -> DataFrame:
    """One row per cleaned document; keys are hashed from the row itself (no lookups).

    On a projection of the cleaned columns, a key or measure is produced when its source
    columns are present.
    """
    rows = cleaned_expenses.filter(
        F.col("cod_documento").isNotNull() & F.col("id_deputado").isNotNull() & F.col("data_documento").isNotNull()
    )
    present = set(cleaned_expenses.columns)
    keys = [
        (deputy_key("id_deputado").alias("sk_deputado"), {"id_deputado"}),
        (date_key("data_documento").alias("sk_data"), {"data_documento"}),
        (expense_type_key().alias("sk_tipo_despesa"), {"tipo_despesa", "cod_tipo_documento"}),
        (supplier_key().alias("sk_fornecedor"), {"cnpj_cpf_fornecedor"}),
    ]
    out = [col for col, needs in keys if needs <= present]
    out += [c for c in FACT_EXPENSE_COLUMNS if c in present]
    return rows.select(*out)


FACT_EXPENSE_COLUMNS = [
    "cod_documento", "num_documento", "valor_documento", "valor_liquido", "valor_glosa", "num_ressarcimento",
    "url_documento", "cod_lote", "parcela",
]


def fact_votacoes(cleaned_votes: DataFrame) -> DataFrame:
    """One row per cleaned vote with body and date keys."""
    return cleaned_votes.select(
        surrogate_key("id").alias("sk_votacao"),
        surrogate_key("id_orgao", null_as=UNKNOWN_BODY).alias("sk_orgao"),
        date_key("data").alias("sk_data"),
        "data_hora_registro",
        "proposicao_cod_tipo",
        "proposicao_numero",
        "proposicao_ano",
        F.col("uri_proposicao_votada").alias("uri_proposicao"),
        "aprovacao",
        "objeto_votacao",
    )


class LegislatureMart:
    """The legislature datasets over one set of raw tables, built lazily as plans."""

    def __init__(self, deputies: DataFrame, parties: DataFrame, expenses: DataFrame, votes: DataFrame):
        self.deputies = conform(deputies, DEPUTY_SCHEMA)
        self.parties = conform(parties, PARTY_SCHEMA)
        self.expenses = conform(expenses, EXPENSE_SCHEMA)
        self.votes = conform(votes, VOTE_SCHEMA)

    @property
    def expenses_month_replace(self) -> DataFrame:
        return month_replaced_expenses(self.expenses)

    @property
    def cleaned_deputados(self) -> DataFrame:
        return clean_deputies(self.deputies)

    @property
    def cleaned_partidos(self) -> DataFrame:
        return clean_parties(self.parties)

    @property
    def cleaned_despesas(self) -> DataFrame:
        return clean_expenses(self.expenses_month_replace)

    def cleaned_expenses_with(self, *cols: str) -> DataFrame:
        """Cleaned expenses carrying only ``cols`` (and what cleaning needs).

        The bronze rows are projected before the month replacement, so the scan reads and
        the deduplicating shuffle moves only these columns; the result equals the same
        columns of ``cleaned_despesas``.
        """
        needed = list(dict.fromkeys([*EXPENSE_CORE, *cols]))
        return clean_expenses(month_replaced_expenses(self.expenses.select(*needed)))

    def facts_with(self, *cols: str) -> DataFrame:
        """``fact_despesas`` built from only the cleaned columns it needs for ``cols``."""
        sources = {
            "sk_deputado": ["id_deputado"], "sk_data": ["data_documento"],
            "sk_tipo_despesa": ["tipo_despesa", "cod_tipo_documento"], "sk_fornecedor": ["cnpj_cpf_fornecedor"],
        }
        needed = ["data_documento"] + [s for c in cols for s in sources.get(c, [c])]
        return fact_despesas(self.cleaned_expenses_with(*needed))

    @property
    def cleaned_votacoes(self) -> DataFrame:
        return clean_votes(self.votes)

    @property
    def dim_deputado(self) -> DataFrame:
        return dim_deputado(self.cleaned_deputados)

    @property
    def dim_deputado_historico(self) -> DataFrame:
        return dim_deputado_historico(self.deputies)

    @property
    def dim_partido(self) -> DataFrame:
        return dim_partido(self.cleaned_partidos)

    @property
    def dim_tipo_despesa(self) -> DataFrame:
        return dim_tipo_despesa(self.cleaned_expenses_with("tipo_despesa", "cod_tipo_documento", "tipo_documento"))

    @property
    def dim_fornecedor(self) -> DataFrame:
        return dim_fornecedor(self.cleaned_expenses_with("nome_fornecedor", "cnpj_cpf_fornecedor"))

    @property
    def dim_orgao(self) -> DataFrame:
        return dim_orgao(self.cleaned_votacoes)

    @property
    def dim_tempo(self) -> DataFrame:
        return dim_tempo(self.cleaned_expenses_with("data_documento"), self.cleaned_votacoes)

    @property
    def fact_despesas(self) -> DataFrame:
        return fact_despesas(self.cleaned_despesas)

    @property
    def fact_votacoes(self) -> DataFrame:
        return fact_votacoes(self.cleaned_votacoes)
