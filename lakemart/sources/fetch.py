"""Fetching API responses inside executors.

A fetch is a Spark job over a *request table*: each row names a URL (and carries its
request keys). ``mapInPandas`` hands each task an Arrow batch of requests; the task calls
the transport for every row, retrying rate limits, and emits one response row per request.
Parallelism, and with it the request rate, is bounded by the number of partitions. The
transport is a picklable callable supplied by the caller (an HTTP client in production,
recorded responses in tests), so nothing here opens a socket by itself.

Spark may re-run a task, which would fetch again; land the responses once
(:func:`lakemart.sources.landed.land_responses`) and decode from the landed copy.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_LIMITED = 429
OK = 200

# transport(url, attempt, request_row) -> (status, body or None)
Transport = Callable[[str, int, dict], tuple[int, "str | None"]]

RESPONSE_FIELDS = [
    T.StructField("status", T.LongType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("collected_at", T.TimestampNTZType()),
]


def linear_backoff(attempt: int) -> float:
    """Seconds to wait after a rate-limited attempt: 5 x attempt."""
    return 5.0 * attempt


def fetch_once(
    url: str,
    transport: Transport,
    row: dict,
    max_attempts: int,
    backoff: Callable[[int], float],
    sleep: Callable[[float], None],
) -> dict:
    """The response to one request as a record of ``RESPONSE_FIELDS``, after retrying rate limits."""
    status, body, error, attempt = None, None, None, 0
    while attempt < max_attempts:
        attempt += 1
        try:
            status, body = transport(url, attempt, row)
            error = None
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            break
        if status != RATE_LIMITED:
            break
        if attempt < max_attempts:
            sleep(backoff(attempt))
    if status == RATE_LIMITED:
        error = f"rate limited after {attempt} attempts"
    elif status is not None and status != OK and error is None:
        error = f"status {status}"
    collected_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return {"status": status, "attempts": attempt, "body": body, "error": error, "collected_at": collected_at}


def fetch_per_row(
    requests: DataFrame,
    url_col: str,
    transport: Transport,
    keep: Sequence[str] = (),
    max_attempts: int = 3,
    backoff: Callable[[int], float] = linear_backoff,
    sleep: Callable[[float], None] = time.sleep,
    partitions: int | None = None,
    stop_at_limit: bool = False,
) -> DataFrame:
    """One response row per request: ``keep`` columns, the URL, status, attempts, body,
    error and collection time (UTC wall clock).

    A 429 is retried after ``backoff(attempt)`` seconds up to ``max_attempts``; any other
    status ends the request. A transport exception becomes an error row, never a failed task.
    With ``stop_at_limit``, a task asks nothing more after a request that stayed rate-limited;
    requests left unasked have no response row.
    """
    keep = list(keep)
    cols = list(dict.fromkeys([*keep, url_col, *[c for c in requests.columns if c not in keep and c != url_col]]))
    source = requests.select(*cols)
    if partitions:
        source = source.repartition(partitions, url_col)
    in_fields = {f.name: f for f in source.schema.fields}
    out_schema = T.StructType([in_fields[c] for c in keep] + [in_fields[url_col]] + RESPONSE_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                record = {c: row[c] for c in keep} | {url_col: row[url_col]}
                record |= fetch_once(row[url_col], transport, row, max_attempts, backoff, sleep)
                out.append(record)
                if stop_at_limit and record["status"] == RATE_LIMITED:
                    break
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])
            if stop_at_limit and out and out[-1]["status"] == RATE_LIMITED:
                return

    return source.mapInPandas(run, out_schema)


def next_link(body: str) -> str | None:
    """The ``next`` link of a JSON list page; null on the last page and in anything else."""
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return None
    return page.get("next") if isinstance(page, dict) else None


def fetch_linked_pages(
    starts: DataFrame,
    url_col: str,
    transport: Transport,
    keep: Sequence[str] = (),
    following: Callable[[str], str | None] = next_link,
    max_attempts: int = 3,
    backoff: Callable[[int], float] = linear_backoff,
    sleep: Callable[[float], None] = time.sleep,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch lists whose pages are known only by the link on the page before: one response row for
    every page of every list, with the ``keep`` columns of its first page.

    Each list is walked by one task, page after page, and each page is handed on as it comes, so
    a long list takes no more memory than a short one but for its visited addresses. A list ends
    where the link is missing, where a page fails (its row says why, and a later run may start
    from it) and where a link leads back to a visited page. ``following`` finds the link.
    """
    keep = list(keep)
    source = starts.repartition(partitions, url_col) if partitions else starts
    out_schema = T.StructType([source.schema[c] for c in [*keep, url_col]] + RESPONSE_FIELDS)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                url, visited = row[url_col], set()
                while url and url not in visited:
                    visited.add(url)
                    answer = fetch_once(url, transport, row, max_attempts, backoff, sleep)
                    yield pd.DataFrame([{c: row[c] for c in keep} | {url_col: url} | answer], columns=names)
                    url = following(answer["body"]) if answer["status"] == OK else None

    return source.mapInPandas(run, out_schema)


def split_failures(responses: DataFrame, empty_ok: Sequence[int] = ()) -> tuple[DataFrame, DataFrame]:
    """(responses to decode, dead letters). Statuses in ``empty_ok`` (such as a 404 that
    means "no rows") are neither decoded nor dead letters."""
    good = F.col("status") == OK
    quiet = F.col("status").isin(*empty_ok) if empty_ok else F.lit(False)
    return responses.filter(good), responses.filter(~F.coalesce(good | quiet, F.lit(False)))


def offset_pages(first_pages: DataFrame, url_col: str, count: F.Column, limit: int) -> DataFrame:
    """All page URLs of an offset-paged list, from its first page's item count.

    Page 1 states the total; the remaining pages are generated with ``sequence`` and can be
    fetched in parallel, instead of walking ``next`` links one request at a time.
    """
    offsets = F.sequence(F.lit(limit), F.greatest(count - 1, F.lit(limit)), F.lit(limit))
    pages = first_pages.select("*", F.explode(offsets).alias("_offset")).filter(F.col("_offset") < count)
    return pages.withColumn(
        url_col, F.regexp_replace(F.col(url_col), r"offset=[0-9]+", F.concat(F.lit("offset="), F.col("_offset").cast("string")))
    ).drop("_offset")


def numbered_pages(first_pages: DataFrame, url_col: str, last_page: F.Column) -> DataFrame:
    """Pages 2..n of a numbered list whose page 1 names its last page (``pagina=n``)."""
    pages = first_pages.select("*", F.explode(F.sequence(F.lit(2), F.greatest(last_page, F.lit(2)))).alias("_p"))
    pages = pages.filter(F.col("_p") <= last_page)
    return pages.withColumn(
        url_col, F.regexp_replace(F.col(url_col), r"pagina=[0-9]+", F.concat(F.lit("pagina="), F.col("_p").cast("string")))
    ).drop("_p")


def fetch_details(
    items: DataFrame, url_col: str, transport: Transport, schema: str, keep: Sequence[str] = (), **options
) -> tuple[DataFrame, DataFrame]:
    """Fetch the detail document of every listed item and decode it with ``schema``.

    Returns (decoded documents, dead letters); a failed fetch never stops the others, and
    a field missing from a document reads null. The responses are checkpointed, so each item
    is fetched once although both results read them.
    """
    responses = fetch_per_row(items, url_col, transport, keep=keep, **options).checkpoint()
    ok, dead = split_failures(responses)
    decoded = ok.select(*keep, url_col, "collected_at", F.from_json("body", schema).alias("doc")).select(
        *keep, url_col, "collected_at", "doc.*"
    )
    return decoded, dead
