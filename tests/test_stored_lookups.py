"""Searches from stored layouts give the rows of a full scan and read few partitions."""

from __future__ import annotations

import re

import pytest

from cinesift.operators import facets, similarity
from cinesift.operators.facets import FacetQuery
from cinesift.plans import search
from cinesift.plans.catalog import load_films
from cinesift.plans.genres import split_by_genre
from cinesift.session import store
from cinesift.sources import facet_index

from .compare import assert_same_rows
from .fixtures import FILMS_SCHEMA, eight_films


def partition_filters(df) -> str:
    plan = df._jdf.queryExecution().toString()
    return " ".join(re.findall(r"PartitionFilters: \[[^\]]*\]", plan))


@pytest.fixture(scope="module")
def catalogue(spark, sf001):
    return store(load_films(spark, sf001))


@pytest.fixture(scope="module")
def index(catalogue, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "facets")
    facet_index.write_index(catalogue, path, buckets=5, films_per_block=100)
    return path


@pytest.mark.parametrize(
    "query",
    [
        search.EXAMPLE_SEARCH,
        FacetQuery(),
        FacetQuery(genres=["Drama", "Action", None]),
        FacetQuery(genres=["Drama"], countries=["", "Huelberland"], adult=False),
        FacetQuery(cast=["Nobody"], genres=["Drama"]),
        FacetQuery(directors=[], duration_min=0, release_year_max=2000),
    ],
)
def test_index_equals_full_scan(spark, catalogue, index, query):
    got = facet_index.search(spark, index, catalogue.schema, query)
    assert got.columns == catalogue.columns
    assert_same_rows(got.collect(), facets.filter_films(catalogue, query).collect(), str(query))


def test_index_reads_only_the_buckets_asked_for(spark, catalogue, index):
    got = facet_index.search(spark, index, catalogue.schema, FacetQuery(genres=["Drama"]))
    filters = partition_filters(got)
    assert "facet" in filters and "bucket" in filters
    values = spark.read.parquet(f"{index}/values").where(facet_index._asks("genres", ["Drama"]))
    assert values.select("facet", "bucket").distinct().count() == 1


def test_empty_and_odd_catalogues(spark, tmp_path):
    for name, films in {"few": eight_films(spark), "none": spark.createDataFrame([], FILMS_SCHEMA)}.items():
        facet_index.write_index(films, str(tmp_path / name))
        query = FacetQuery(genres=["Drama", "SciFi"])
        got = facet_index.search(spark, str(tmp_path / name), FILMS_SCHEMA, query)
        assert_same_rows(got.collect(), facets.filter_films(films, query).collect(), name)


@pytest.mark.parametrize("film_id, threshold", [(1, 50), (1, 0), (7, 20), (10**9, 0)])
def test_split_gives_the_same_similar_films(spark, sf001, catalogue, film_id, threshold):
    split = split_by_genre(spark, sf001)
    got = similarity.similar_in_split(catalogue, split, film_id, threshold)
    want = similarity.similar_to(catalogue, film_id, threshold)
    assert got.columns == want.columns
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    if film_id == 1:
        assert "genre" in partition_filters(got)
