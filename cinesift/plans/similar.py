"""Similarity jobs over the catalogue.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The
single-target jobs broadcast one film and scan the catalogue once; the
whole-log and all-pairs jobs live in ``cinesift.plans.pairs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import facets, similarity
from cinesift.plans.catalog import load_films
from cinesift.plans.genres import split_by_genre

DEFAULT_THRESHOLD = 50.0


def similar_films(
    spark: SparkSession, data_dir: str, film_id: int = 1, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Films most like ``film_id``: shared label, score at least ``threshold``."""
    return similarity.similar_to(load_films(spark, data_dir), film_id, threshold)


def similar_films_from_split(
    spark: SparkSession, data_dir: str, film_id: int = 1, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The films most like ``film_id``, read from the genre split's partitions of its labels."""
    split = split_by_genre(spark, data_dir)
    return similarity.similar_in_split(load_films(spark, data_dir), split, film_id, threshold)


def similar_films_explained(
    spark: SparkSession, data_dir: str, film_id: int = 1, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The ranking of films like ``film_id`` with the points each field brought."""
    return similarity.explained(load_films(spark, data_dir), film_id, threshold)


def similarity_candidates(spark: SparkSession, data_dir: str, film_id: int = 1) -> DataFrame:
    """Films sharing at least one label with ``film_id``."""
    return similarity.candidates(load_films(spark, data_dir), film_id)


def similarity_components(spark: SparkSession, data_dir: str, film_id: int = 1) -> DataFrame:
    """The seven per-field terms between ``film_id`` and every other film."""
    return similarity.components(load_films(spark, data_dir), film_id)


def weighted_scores(spark: SparkSession, data_dir: str, film_id: int = 1) -> DataFrame:
    """The weighted score of every other film against ``film_id``."""
    return similarity.weighted_scores(load_films(spark, data_dir), film_id)


def similar_within_filter(
    spark: SparkSession,
    data_dir: str,
    film_id: int = 1,
    threshold: float = 30.0,
    query: facets.FacetQuery = facets.FacetQuery(
        adult=False, release_year_min=2000, release_year_max=2026
    ),
) -> DataFrame:
    """Films like ``film_id`` at ``threshold`` that also pass a facet filter."""
    ranked = similarity.similar_to(load_films(spark, data_dir), film_id, threshold)
    return ranked.where(facets.predicate(query)).select("id", "similarity")
