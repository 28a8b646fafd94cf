import pytest

from lakemart.plans.vehicles import model_years
from lakemart.sinks import control, tables

URL = "https://api.example.test"


class Answers:
    """Made-up answers: the status of each brand, all others with two model years."""

    def __init__(self, **statuses):
        self.statuses = statuses

    def __call__(self, url, attempt, row):
        status = self.statuses.get(f"b{row['id_marca']}", 200)
        return status, '[{"code": "2020-1", "name": "2020 Diesel"}, {"code": "2021-1", "name": "2021 Diesel"}]' if status == 200 else None


def load(spark, folder, n=3, **statuses):
    models = spark.createDataFrame([(b, 10 * b + m) for b in (1, 2, 3, 4) for m in (1, 2)] + [(None, 7), (1, 11)], "id_marca long, id_modelo long")
    waits = dict(sleep=lambda seconds: None)
    status = model_years.load_next_brands(spark, models, Answers(**statuses), folder, URL, n, **waits)
    state = control.read_state(spark, f"{folder}/controle", model_years.MODEL_YEARS)
    assert state["status"] == status
    return status, state["mark_id"]


def test_a_rate_limit_ends_a_run_and_other_failures_do_not(spark, scratch_dir):
    assert load(spark, scratch_dir, b2=429) == ("RATE_LIMIT", 1)
    asked = tables.read(spark, f"{scratch_dir}/respostas").collect()
    assert sorted((r.id_modelo, r.status, r.attempts) for r in asked) == [(11, 200, 1), (12, 200, 1), (21, 429, 3)]
    assert load(spark, scratch_dir, b2=500) == ("ERRO", 1)
    assert load(spark, scratch_dir) == ("SUCESSO", 3)
    assert load(spark, scratch_dir) == ("SUCESSO", 4)
    assert load(spark, scratch_dir) == ("SEM_DADOS", 4)
    runs = sorted(map(tuple, tables.read(spark, f"{scratch_dir}/rodadas").collect()))
    assert runs == [
        (1, 1, 3, "RATE_LIMIT", 1, 2),
        (2, 1, 3, "ERRO", 1, 4),
        (3, 1, 3, "SUCESSO", 3, 6),
        (4, 4, 4, "SUCESSO", 4, 8),
        (5, None, None, "SEM_DADOS", 4, 8),
    ]
    years = tables.read(spark, f"{scratch_dir}/anos")
    assert years.count() == years.select("id_modelo", "id_ano").distinct().count() == 16


def test_a_run_after_a_stop_starts_from_the_same_brands(spark, scratch_dir, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(model_years.control, "write_state", stop)
        with pytest.raises(RuntimeError):
            load(spark, scratch_dir)
    assert load(spark, scratch_dir) == ("SUCESSO", 3)
    assert tables.read(spark, f"{scratch_dir}/anos").count() == 12
    assert {(r.marca_inicio, r.marca_fim) for r in tables.read(spark, f"{scratch_dir}/rodadas").collect()} == {(1, 3)}
