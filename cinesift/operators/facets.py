"""Faceted search predicates over the films table.

Nine optional facets combine with AND: four list facets (any-of within the
list, compared with the filter-mode tokens of the column, exactly and
case-sensitively), the adult flag, inclusive release-year bounds and
inclusive duration bounds.  An absent (None) or empty list and an absent
bound impose nothing; 0 is a real bound.  A NULL in a tested column fails
that facet.  Scalar facets compare bare columns with literals so Parquet
scans can push them down.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.tokens import filter_tokens

# The list facets of a search and the films column each one tests.
LIST_FACETS = {
    "directors": "director",
    "countries": "country",
    "genres": "genres",
    "cast": "cast",
}


@dataclass(frozen=True)
class FacetQuery:
    """One faceted search; every field is optional."""

    directors: Sequence[str] | None = None
    countries: Sequence[str] | None = None
    genres: Sequence[str] | None = None
    cast: Sequence[str] | None = None
    adult: bool | None = None
    release_year_min: int | None = None
    release_year_max: int | None = None
    duration_min: int | None = None
    duration_max: int | None = None

    def as_dict(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def any_of(column: str, values: Sequence[str]) -> Column:
    """True when some filter-mode token of ``column`` equals some value."""
    wanted = F.array(*[F.lit(v) for v in values]).cast("array<string>")
    return F.coalesce(F.arrays_overlap(filter_tokens(F.col(f"`{column}`")), wanted), F.lit(False))


def _year_start(year: int) -> Column:
    if 1 <= year <= 9999:
        return F.col("release_year") >= F.lit(datetime.date(year, 1, 1))
    return F.year("release_year") >= F.lit(year)


def _year_end(year: int) -> Column:
    if 1 <= year <= 9999:
        return F.col("release_year") <= F.lit(datetime.date(year, 12, 31))
    return F.year("release_year") <= F.lit(year)


def predicate(query: FacetQuery) -> Column:
    """The conjunction of the facets the query sets (TRUE when it sets none)."""
    parts: list[Column] = []
    for facet, column in LIST_FACETS.items():
        values = getattr(query, facet)
        if values:
            parts.append(any_of(column, list(values)))
    if query.adult is not None:
        parts.append(F.col("adult") == F.lit(bool(query.adult)))
    if query.release_year_min is not None:
        parts.append(_year_start(int(query.release_year_min)))
    if query.release_year_max is not None:
        parts.append(_year_end(int(query.release_year_max)))
    if query.duration_min is not None:
        parts.append(F.col("durationMins") >= F.lit(int(query.duration_min)))
    if query.duration_max is not None:
        parts.append(F.col("durationMins") <= F.lit(int(query.duration_max)))
    result = F.lit(True)
    for p in parts:
        result = result & p
    return result


def filter_films(films: DataFrame, query: FacetQuery) -> DataFrame:
    """Films meeting every facet the query sets; order is free."""
    return films.where(predicate(query))


def facet_entries(films: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``facet`` and ``value``: a row per film and distinct filter-mode token of each list facet.

    One pass over the films explodes all four facets at once.
    """
    empty = F.array().cast(_ENTRY_ARRAY)
    entries = [F.coalesce(_tagged_tokens(column), empty) for column in LIST_FACETS.values()]
    exploded = films.select(*keep, F.explode(F.flatten(F.array(*entries))).alias("e"))
    return exploded.select(*keep, "e.facet", "e.value")


def facet_value_counts(films: DataFrame) -> DataFrame:
    """Films per distinct filter-mode token of each list facet.

    Counting is a partial-then-final aggregation, so hot values do not gather in
    one task before the shuffle.
    """
    return facet_entries(films).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("films"))


_ENTRY_ARRAY = "array<struct<facet:string,value:string>>"


def _tagged_tokens(column: str) -> Column:
    """Distinct filter-mode tokens of ``column``, each tagged with the column name."""
    return F.transform(
        F.array_distinct(filter_tokens(F.col(f"`{column}`"))),
        lambda v: F.struct(F.lit(column).alias("facet"), v.alias("value")),
    )
