"""Job-level behaviour: schema errors, JSON records, estimates and plans."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cinesift.operators import schema
from cinesift.plans import catalog, genres, search, similar
from cinesift.sources import genre_store


def test_conform_rejects_bad_declarations(spark, sf001):
    fields = catalog.load_schema_fields(spark, sf001)
    films = catalog.load_films(spark, sf001)
    with pytest.raises(ValueError, match="unsupported type"):
        schema.schema_struct(fields, "films_bad_type")
    with pytest.raises(ValueError, match="lacks declared column"):
        schema.conform(films, schema.schema_struct(fields, "films_missing"))
    strict = schema.conform(films, schema.schema_struct(fields, "films_strict"))
    if films.where(F.col("title").isNull()).count():
        with pytest.raises(Exception, match="NULL in non-nullable field title"):
            strict.collect()


def test_conform_matches_by_name_and_ignores_type_case(spark, sf001):
    fields = catalog.load_schema_fields(spark, sf001)
    films = catalog.load_films(spark, sf001)
    upper = schema.conform(films, schema.schema_struct(fields, "films_upper"))
    declared = [r["field_name"] for r in fields.where("schema_name = 'films_upper'").orderBy("position").collect()]
    assert upper.columns == declared
    assert sorted(upper.collect()) == sorted(films.select(*declared).collect())


def test_json_records_parse_back_to_the_film(spark, sf001):
    films = {r["id"]: r for r in catalog.load_films(spark, sf001).collect()}
    records = catalog.films_as_json(spark, sf001).collect()
    assert len(records) == len(films)
    for rec in records:
        parsed = json.loads(rec["json"])
        film = films[rec["id"]]
        assert list(parsed) == list(film.asDict())
        for key, value in film.asDict().items():
            expected = value.isoformat() if hasattr(value, "isoformat") else value
            assert parsed[key] == expected


def test_distinct_label_estimate_within_five_percent(spark, sf01):
    estimate = genres.approx_distinct_genres(spark, sf01).first()["labels_estimate"]
    exact = genres.distinct_genres(spark, sf01).count()
    assert abs(estimate - exact) <= 0.05 * exact


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [similar.similar_films, search.example_search],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    text = _plan(job(spark, sf001))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "ExistingRDD[line_no"]:
        assert forbidden not in text


def test_genre_reads_prune_partitions(spark, sf001):
    films = catalog.load_films(spark, sf001)
    path = spark.conf.get("cinesift.output.dir") + "/prune-check"
    genres.split(films, path)
    films_schema = schema.schema_struct(catalog.load_schema_fields(spark, sf001), "films")
    df = genre_store.read_labels(spark, path, films_schema, ["Drama"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(genre" in text and "Drama" in text
    assert df.where(F.col("genre") != "Drama").count() == 0


def test_lookup_pushes_the_key_into_the_scan(spark, sf001):
    text = _plan(catalog.lookup(spark, sf001, 1))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)]" in text
