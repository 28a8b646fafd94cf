import datetime as dt

from lakemart.operators.incremental import month_work_list, next_key_batch
from lakemart.plans.legislature.loads import load_deputies, load_votes
from lakemart.plans.legislature.mart import DEPUTY_SCHEMA, VOTE_SCHEMA
from lakemart.plans.vehicles.loads import run_brand_backfill
from lakemart.sinks import control, tables


def deputies(spark, ids):
    rows = [(i, f"u{i}", f"n{i}", "P", None, "SP", 57, "f", "e", dt.datetime(2024, 1, 1)) for i in ids]
    return spark.createDataFrame(rows, DEPUTY_SCHEMA)


def test_id_mark_keeps_larger_ids_and_advances(spark, scratch_dir):
    bronze, state = f"{scratch_dir}/b", f"{scratch_dir}/c"
    control.write_state(spark, state, "deputados", mark_id=99)
    loaded = load_deputies(spark, deputies(spark, [99, 300, 100]), bronze, state)
    assert sorted(r.id for r in loaded.collect()) == [100, 300]
    assert control.read_state(spark, state, "deputados")["mark_id"] == 300
    again = load_deputies(spark, deputies(spark, [99, 300, 100]), bronze, state)
    assert again.count() == 0 and tables.read(spark, bronze).count() == 2


def test_votes_time_mark_and_unparsable_times(spark, scratch_dir):
    def vote(i, ts):
        return (i, "2024-12-20", ts, "PLEN", "1", "u", "e", None, None, None, "p", "1", "x")

    votes = spark.createDataFrame(
        [vote("a", "2024-12-20T10:00"), vote("b", "2024-11-01T10:00:00"), vote("c", "20/12/2024 10:00"), vote("c", "20/12/2024 10:00")],
        VOTE_SCHEMA,
    )
    bronze, state = f"{scratch_dir}/b", f"{scratch_dir}/c"
    loaded = load_votes(spark, votes, bronze, state, dt.date(2024, 12, 31))
    assert sorted(r.id for r in loaded.collect()) == ["a", "c"]
    assert control.read_state(spark, state, "votacoes")["mark_time"] == dt.datetime(2024, 12, 20, 10)
    assert load_votes(spark, votes, bronze, state, dt.date(2024, 12, 31)).count() == 0


def test_month_work_list(spark):
    dep = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    rows = month_work_list(dep, "id", dt.date(2024, 12, 31), mark=dt.date(2024, 10, 15))
    assert rows.count() == 2 * 3
    assert month_work_list(dep, "id", dt.date(2024, 12, 31), mark=dt.date(2025, 2, 1)).count() == 0
    assert month_work_list(dep, "id", dt.date(2024, 12, 31)).count() == 2 * 4


def test_next_key_batch_resumes_by_status(spark):
    keys = spark.createDataFrame([(i,) for i in range(1, 13)], "k bigint")
    after_error = [r.k for r in next_key_batch(keys, "k", 6, control.FAILED, 5).collect()]
    after_success = [r.k for r in next_key_batch(keys, "k", 6, control.SUCCESS, 5).collect()]
    assert after_error == [6, 7, 8, 9, 10] and after_success == [7, 8, 9, 10, 11]


def test_brand_backfill_resumes_to_the_same_result(spark, scratch_dir):
    pairs = [(b, b * 100 + m) for b in (3, 4, 9, 15, 16, 40) for m in range(2)]
    prices = spark.createDataFrame(pairs, "id_marca bigint, id_modelo bigint")
    full = f"{scratch_dir}/full"
    assert run_brand_backfill(spark, prices, f"{full}/t", f"{full}/c", width=5) == control.DONE
    part = f"{scratch_dir}/part"
    assert run_brand_backfill(spark, prices, f"{part}/t", f"{part}/c", width=5, max_runs=1) == control.IN_PROGRESS
    assert run_brand_backfill(spark, prices, f"{part}/t", f"{part}/c", width=5) == control.DONE
    a = sorted(tuple(r) for r in tables.read(spark, f"{full}/t").select("id_marca", "id_modelo", "run").collect())
    b = sorted(tuple(r) for r in tables.read(spark, f"{part}/t").select("id_marca", "id_modelo", "run").collect())
    assert a == b and len(a) == len(pairs)
    assert {r[0]: r[2] for r in a} == {3: 1, 4: 1, 9: 2, 15: 3, 16: 3, 40: 8}


def test_party_load_keeps_status_json_and_new_ids_only(spark, scratch_dir):
    from lakemart.plans.legislature.loads import load_parties

    # Made-up parties for the test.
    rows = [(1, "AB", "Partido A", "u1", '{"situacao": "Ativo"}'), (2, "CD", "Partido C", "u2", None)]
    parties = spark.createDataFrame(rows, "id bigint, sigla string, nome string, uri string, status string")
    bronze, state = f"{scratch_dir}/b", f"{scratch_dir}/c"
    assert load_parties(spark, parties, bronze, state).count() == 2
    more = parties.unionByName(spark.createDataFrame([(3, "EF", "Partido E", "u3", "{}")], parties.schema))
    assert [r.id for r in load_parties(spark, more, bronze, state).collect()] == [3]
    assert control.read_state(spark, state, "partidos")["mark_id"] == 3
