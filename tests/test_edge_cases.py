"""Hand-worked edge cases of tokenising, parsing, filtering and scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinesift.functions import parsing, tokens
from cinesift.operators import facets, labels, quality, similarity
from cinesift.operators.facets import FacetQuery

from .fixtures import eight_films


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_similarity_to_film_0(spark):
    got = {r["id"]: r["similarity"] for r in similarity.similar_to(eight_films(spark), 0, 0).collect()}
    assert set(got) == {1, 2, 4, 5}  # film 3 would score 80 but shares no label
    assert got[1] == pytest.approx(100.0)
    assert got[2] == pytest.approx(50.0)
    assert got[4] == pytest.approx(10.0)
    assert got[5] == pytest.approx(5.0)


def test_threshold_is_inclusive_on_the_unrounded_score(spark):
    got = similarity.similar_to(eight_films(spark), 0, 50.0).collect()
    exact = {r["id"]: r["similarity"] for r in similarity.similar_to(eight_films(spark), 0, 0).collect()}
    assert [r["id"] for r in got] == [i for i, s in sorted(exact.items(), key=lambda kv: (-kv[1], kv[0])) if s >= 50.0]


def test_similarity_orders_by_score_then_id(spark):
    rows = similarity.similar_to(eight_films(spark), 0, 0).collect()
    keys = [(-r["similarity"], r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_untrimmed_labels_still_link_split_mode(spark):
    assert ids(similarity.similar_to(eight_films(spark), 5, 0)) == [0, 1, 2]


@pytest.mark.parametrize("target", [7, 99])
def test_unknown_or_genreless_target_gives_empty_full_schema(spark, target):
    df = similarity.similar_to(eight_films(spark), target, 0)
    assert df.count() == 0
    assert len(df.columns) == 11


def test_facets(spark):
    films = eight_films(spark)
    assert ids(facets.filter_films(films, FacetQuery(genres=["Action"]))) == [0, 1, 2]
    assert ids(facets.filter_films(films, FacetQuery(release_year_min=2010, release_year_max=2020))) == [0, 1, 2, 3, 6]
    assert ids(facets.filter_films(films, FacetQuery(duration_min=20, duration_max=110))) == [0, 2, 3, 6, 7]
    assert ids(facets.filter_films(films, FacetQuery(adult=False))) == [0, 1, 2, 3, 7]
    assert ids(facets.filter_films(films, FacetQuery(genres=[]))) == list(range(8))
    assert ids(facets.filter_films(films, FacetQuery(duration_min=111, duration_max=110))) == []


def test_zero_is_a_real_bound(spark):
    films = eight_films(spark)
    assert ids(facets.filter_films(films, FacetQuery(duration_max=0))) == []


def test_genre_counts_keep_repeats_and_collisions(spark):
    rows = {r["genre"]: r["row_count"] for r in labels.genre_counts(eight_films(spark)).collect()}
    assert rows == {"Action": 4, "Drama": 4, "Comedy": 1, "Sci-Fi": 1, "SciFi": 1}


def test_subset_counts_a_repeated_label_twice(spark):
    assert ids(labels.genre_subset(eight_films(spark), "Drama")) == [0, 1, 4, 4]


@pytest.mark.parametrize(
    "text, minutes",
    [("90 min", 90), ("2 Seasons", 2), ("1h 30m", 1), ("n/a", None), ("99999999999", None), ("", None), (None, None)],
)
def test_parse_duration(spark, text, minutes):
    row = spark.createDataFrame([(text,)], "d string").select(parsing.parse_duration(F.col("d")).alias("m")).first()
    assert row["m"] == minutes


@pytest.mark.parametrize(
    "text, flag",
    [("t", True), ("TRUE", True), ("yes", True), ("1", True), (" y ", True), ("f", False), ("False", False),
     ("no", False), ("0", False), ("maybe", None), ("2", None), ("N/A", None), ("", None), (None, None)],
)
def test_parse_flag(spark, text, flag):
    row = spark.createDataFrame([(text,)], "a string").select(parsing.parse_flag(F.col("a")).alias("f")).first()
    assert row["f"] == flag


@pytest.mark.parametrize(
    "text, year",
    [("2019", 2019), ("19", None), ("2019.0", None), ("2019-05-01", None), ("abc", None), (" 2001", None),
     ("1999 ", None), ("20O5", None), ("", None), ("2019\n", None)],
)
def test_parse_year(spark, text, year):
    row = spark.createDataFrame([(text,)], "y string").select(parsing.parse_year(F.col("y")).alias("d")).first()
    assert (row["d"].year if row["d"] else None) == year


@pytest.mark.parametrize(
    "label, slug",
    [("Sci-Fi & Fantasy", "SciFi_Fantasy"), ("GENRE=Drama", "Drama"), ("Kids' TV", "Kids_TV"),
     ("Comédie", "Comédie"), ("!!!", ""), ("Action ", "Action"), ("Romance　", "Romance"),
     ("genre=genre=X", "genreX"), ("007 Collection", "007_Collection")],
)
def test_slugify(spark, label, slug):
    row = spark.createDataFrame([(label,)], "g string").select(tokens.slugify(F.col("g")).alias("s")).first()
    assert row["s"] == slug


def test_three_tokenisers(spark):
    row = spark.createDataFrame([(" A ,B,",), ("",), (None,)], "g string").select(
        tokens.split_tokens(F.col("g")).alias("s"),
        tokens.filter_tokens(F.col("g")).alias("f"),
        tokens.score_tokens(F.col("g")).alias("c"),
    ).collect()
    assert (row[0]["s"], row[0]["f"], row[0]["c"]) == (["A", "B"], [" A ", "B", ""], ["", "A", "B"])
    assert (row[1]["s"], row[1]["f"], row[1]["c"]) == ([], [""], [""])
    assert (row[2]["s"], row[2]["f"], row[2]["c"]) == (None, None, None)


def test_checks_count_nulls_and_every_repeated_row(spark):
    table = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (None,)], "k int")
    assert quality.not_null(table, "k").first()["unexpected_count"] == 2
    assert quality.unique(table, "k").first()["unexpected_count"] == 3
    empty = table.where("false")
    assert quality.unique(empty, "k").first()["success"] is True
    assert quality.not_null(empty, "k").first()["success"] is True
