"""Snapshot and geocoding loads give the same tables however they are divided into runs."""

import pytest
from lakemart.plans.jobs import read_dataset
from lakemart.plans.weather import api as weather
from lakemart.plans.weather.localities import load_localities
from lakemart.session import Tables


def rows_of(df, like=None):
    return sorted(map(str, df.select(*(like or df).columns).collect()))


def test_places_do_not_depend_on_the_order_of_answers(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    answers = Tables(spark, root).landed_responses.filter("endpoint = 'geocoding'")
    years = ["2024", "2023"]
    for year in years:
        load_localities(spark, answers.filter(f"year(collected_at) = {year}"), scratch_dir)
    assert rows_of(read_dataset(spark, scratch_dir, "cleaned_geocoding_localidades")) == rows_of(weather.cleaned_geocoding_localidades(spark, root))
    with pytest.raises(ValueError):
        load_localities(spark, answers.limit(0), scratch_dir)
