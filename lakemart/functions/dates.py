"""Date and time expressions: lenient ISO parsing, integer date keys and calendar attributes.

Parsing never depends on the session time zone: source times are wall-clock text and
become ``TIMESTAMP_NTZ`` through a zone-free cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions._cols import as_col

# Portuguese month names, January to December.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Portuguese weekday names, Sunday (1) to Saturday (7).
WEEKDAY_NAMES_PT = [
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira",
    "Quinta-feira", "Sexta-feira", "Sábado",
]

# Southern-hemisphere seasons by month: Dec-Feb summer, Mar-May autumn, Jun-Aug winter, else spring.
SEASON_SUMMER, SEASON_AUTUMN, SEASON_WINTER, SEASON_SPRING = "Verão", "Outono", "Inverno", "Primavera"

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MINUTES_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
_SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def iso_date(c, prefix: bool = False) -> Column:
    """``yyyy-MM-dd`` text to DATE; anything else (or an impossible date) gives null.

    With ``prefix=True`` only the first ten characters are read, so
    ``2024-03-05T00:00:00`` is accepted as well.
    """
    c = as_col(c)
    text = F.substring(c, 1, 10) if prefix else c
    return F.when(text.rlike(_DATE_RE), text.try_cast("date"))


def iso_timestamp(c, with_seconds: bool = True) -> Column:
    """``yyyy-MM-ddTHH:mm`` (and, if allowed, ``yyyy-MM-ddTHH:mm:ss``) to TIMESTAMP_NTZ, else null."""
    c = as_col(c)
    ok = c.rlike(_MINUTES_RE)
    if with_seconds:
        ok = ok | c.rlike(_SECONDS_RE)
    return F.when(ok, c.try_cast("timestamp_ntz"))


def date_key(c) -> Column:
    """DATE or timestamp to the integer ``yyyyMMdd``."""
    c = as_col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_label(c) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(as_col(c), "yyyy-MM")


def _pick(names: list[str], index: Column) -> Column:
    """1-based lookup into a literal list."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def month_name_pt(c) -> Column:
    return _pick(MONTH_NAMES_PT, F.month(as_col(c)))


def weekday_name_pt(c) -> Column:
    return _pick(WEEKDAY_NAMES_PT, F.dayofweek(as_col(c)))


def southern_season(c) -> Column:
    m = F.month(as_col(c))
    return (
        F.when(m.isin(12, 1, 2), SEASON_SUMMER)
        .when(m.isin(3, 4, 5), SEASON_AUTUMN)
        .when(m.isin(6, 7, 8), SEASON_WINTER)
        .when(m.isNotNull(), SEASON_SPRING)
    )


def calendar_columns(c, extended: bool = False) -> list[Column]:
    """Calendar attributes of a DATE column, in the published column order.

    Base: ``sk_data, data, ano, mes, trimestre, semestre, nome_mes, dia_semana,
    nome_dia_semana, eh_fim_semana``. Extended adds ``dia_ano`` and ``semana_ano`` (ISO
    week) after ``nome_mes`` and ``estacao`` at the end.
    """
    d = as_col(c)
    dow = F.dayofweek(d)
    cols = [
        date_key(d).alias("sk_data"),
        d.alias("data"),
        F.year(d).alias("ano"),
        F.month(d).alias("mes"),
        F.quarter(d).alias("trimestre"),
        F.when(F.month(d) <= 6, 1).otherwise(2).alias("semestre"),
        month_name_pt(d).alias("nome_mes"),
    ]
    if extended:
        cols += [F.dayofyear(d).alias("dia_ano"), F.weekofyear(d).alias("semana_ano")]
    cols += [
        dow.alias("dia_semana"),
        weekday_name_pt(d).alias("nome_dia_semana"),
        dow.isin(1, 7).alias("eh_fim_semana"),
    ]
    if extended:
        cols.append(southern_season(d).alias("estacao"))
    return cols
