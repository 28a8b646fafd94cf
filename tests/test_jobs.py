"""Jobs are idempotent: a second run over the same input changes no dataset."""
from lakemart.plans.jobs import read_dataset


def test_weather_job_restarted_after_a_stop_matches_a_clean_run(spark, data_dir, scratch_dir):
    from lakemart.operators.quality import conform
    from lakemart.plans.weather import job as weather_job
    from lakemart.plans.weather import mart as m
    from lakemart.session import Tables

    root = f"{data_dir}/sf0.001"
    clean = sorted(tuple(r) for r in weather_job.run(spark, root, f"{scratch_dir}/clean").collect())
    stopped = f"{scratch_dir}/stopped"
    raw = Tables(spark, root)
    # A run that stopped after its first load, then a full run over the same folder.
    weather_job.load_series(
        spark, conform(raw.weather_daily, m.OBSERVATION_SCHEMA), f"{stopped}/historical_weather_upsert",
        f"{stopped}/controle", "historical_weather",
    )
    resumed = sorted(tuple(r) for r in weather_job.run(spark, root, stopped).collect())
    assert resumed == clean
    a = read_dataset(spark, f"{scratch_dir}/clean", "historical_weather_upsert")
    b = read_dataset(spark, stopped, "historical_weather_upsert")
    assert same_multiset(a, b)


import importlib

import pytest

def same_multiset(a, b):
    """Equal as multisets, compared through per-row counts."""
    ca, cb = a.groupBy(*a.columns).count(), b.groupBy(*b.columns).count()
    return ca.subtract(cb).isEmpty() and cb.subtract(ca).isEmpty()


# Columns that depend on when a row was processed or on how a table is stored.
VOLATILE = {"data_processamento", "ano_mes", "mes_particao"}


@pytest.mark.parametrize("domain", ["legislature", "vehicles", "geography", "weather", "catalogue"])
def test_job_datasets_equal_their_queries(spark, data_dir, scratch_dir, domain):
    api = importlib.import_module(f"lakemart.plans.{domain}.api")
    job = importlib.import_module(f"lakemart.plans.{domain}.job")
    root = f"{data_dir}/sf0.001"
    report = {r.dataset: r.row_count for r in job.run(spark, root, scratch_dir).collect()}
    for name, count in report.items():
        written = read_dataset(spark, scratch_dir, name)
        params = {"mark": job.EVERY_VOTE} if name == "votes_incremental_load" else {}
        expected = getattr(api, name)(spark, root, **params)
        cols = [c for c in expected.columns if c not in VOLATILE]
        a, b = written.select(*cols), expected.select(*cols)
        assert count == b.count(), name
        assert same_multiset(a, b), name


def test_legislature_job_restarted_after_a_stop_matches_a_clean_run(spark, data_dir, scratch_dir):
    from lakemart.plans.legislature import job as legislature_job
    from lakemart.plans.legislature import loads
    from lakemart.session import Tables

    root = f"{data_dir}/sf0.001"
    clean_dir, stopped = f"{scratch_dir}/clean", f"{scratch_dir}/stopped"
    clean = sorted(tuple(r) for r in legislature_job.run(spark, root, clean_dir).collect())
    raw = Tables(spark, root)
    # A run that stopped after the deputy load and the first stream refresh.
    loads.load_deputies(spark, raw.deputies, f"{stopped}/deputies_incremental_load", f"{stopped}/controle")
    loads.refresh_cleaned_deputies(
        spark, f"{root}/deputies.parquet", f"{stopped}/cleaned_deputados", f"{stopped}/_streams/deputados"
    )
    resumed = sorted(tuple(r) for r in legislature_job.run(spark, root, stopped).collect())
    assert resumed == clean
    for name in ["cleaned_deputados", "dim_deputado", "fact_despesas", "cleaned_votacoes"]:
        cols = [c for c in read_dataset(spark, clean_dir, name).columns if c not in VOLATILE]
        assert same_multiset(
            read_dataset(spark, clean_dir, name).select(*cols), read_dataset(spark, stopped, name).select(*cols)
        ), name
