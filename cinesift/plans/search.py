"""Faceted search jobs over the catalogue.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The
single-search functions apply one predicate in one scan; the whole-log
functions answer every logged search in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import facets, text_search
from cinesift.plans.catalog import load_films
from cinesift.session import lasting_output_dir
from cinesift.sources import facet_index, versions


def filter_films(spark: SparkSession, data_dir: str, query: facets.FacetQuery) -> DataFrame:
    """Films meeting every facet of ``query``, with the ten films columns."""
    return facets.filter_films(load_films(spark, data_dir), query)


def matching_ids(spark: SparkSession, data_dir: str, query: facets.FacetQuery) -> DataFrame:
    """Ids of the films meeting every facet of ``query``."""
    return filter_films(spark, data_dir, query).select("id")


def facet_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per distinct token of each list facet."""
    return facets.facet_value_counts(load_films(spark, data_dir))


def films_by_directors(
    spark: SparkSession, data_dir: str, directors: tuple[str, ...] = ("Drilo Xanra", "Zoë Norithsa")
) -> DataFrame:
    """Ids of films directed by any of ``directors``."""
    return matching_ids(spark, data_dir, facets.FacetQuery(directors=directors))


def films_by_cast(
    spark: SparkSession, data_dir: str, cast: tuple[str, ...] = ("Marsa Xanber", "Ra Vomar")
) -> DataFrame:
    """Ids of films featuring any of ``cast``."""
    return matching_ids(spark, data_dir, facets.FacetQuery(cast=cast))


def films_by_countries(
    spark: SparkSession,
    data_dir: str,
    countries: tuple[str, ...] = ("Upper Saithra", "Huelberland"),
) -> DataFrame:
    """Ids of films from any of ``countries``."""
    return matching_ids(spark, data_dir, facets.FacetQuery(countries=countries))


def films_by_genre_labels(
    spark: SparkSession, data_dir: str, genres: tuple[str, ...] = ("Action", "SciFi")
) -> DataFrame:
    """Ids of films listing any of ``genres``, compared as the search compares them."""
    return matching_ids(spark, data_dir, facets.FacetQuery(genres=genres))


def films_not_adult(spark: SparkSession, data_dir: str, adult: bool = False) -> DataFrame:
    """Ids of films whose adult flag equals ``adult``."""
    return matching_ids(spark, data_dir, facets.FacetQuery(adult=adult))


def films_released_between(
    spark: SparkSession, data_dir: str, first: int = 2010, last: int = 2020
) -> DataFrame:
    """Ids of films released in the inclusive year range."""
    query = facets.FacetQuery(release_year_min=first, release_year_max=last)
    return matching_ids(spark, data_dir, query)


def films_lasting(
    spark: SparkSession, data_dir: str, shortest: int = 20, longest: int = 110
) -> DataFrame:
    """Ids of films whose duration in minutes lies in the inclusive range."""
    query = facets.FacetQuery(duration_min=shortest, duration_max=longest)
    return matching_ids(spark, data_dir, query)


EXAMPLE_SEARCH = facets.FacetQuery(
    genres=("Action", "SciFi"),
    countries=("Huelberland",),
    adult=False,
    release_year_min=1990,
    release_year_max=2020,
    duration_min=20,
    duration_max=110,
)


def example_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """A search setting seven of the nine facets at once."""
    return filter_films(spark, data_dir, EXAMPLE_SEARCH)


def search_facet_index(
    spark: SparkSession, data_dir: str, query: facets.FacetQuery = EXAMPLE_SEARCH
) -> DataFrame:
    """Index the catalogue by facet value and answer a search from the index."""
    films, table = load_films(spark, data_dir), lasting_output_dir(spark, "facet-index", data_dir)
    path = versions.replace(spark, table, lambda path: facet_index.write_index(films, path))
    return facet_index.search(spark, path, films.schema, query)


def search_film_texts(
    spark: SparkSession, data_dir: str, words: tuple[str, ...] = ("hidden", "kingdom", "letter")
) -> DataFrame:
    """Films with any of ``words`` in their title or description, the most relevant first."""
    return text_search.films_with_words(load_films(spark, data_dir), words)
