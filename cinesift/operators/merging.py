"""Merging the copies of a film into one complete record.

Films are copies when title, release year and the set of directors agree, whatever
the case and spacing of the text and the order of the names.  A film that lacks any
of the three has no copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.tokens import UNICODE_SPACE, strip_unicode

_KEY = ["title_key", "release_key", "director_key", "alone"]


def normalised(text: Column) -> Column:
    """Lower case, without outer white space and with single inner spaces."""
    return F.lower(F.regexp_replace(strip_unicode(text), rf"[{UNICODE_SPACE}]+", " "))


def _keyed(films: DataFrame) -> DataFrame:
    title = normalised(F.col("title"))
    names = F.filter(F.transform(F.split("director", ","), normalised), lambda name: name != "")
    keyed = films.withColumns(
        {
            "title_key": title,
            "release_key": F.col("release_year"),
            "director_key": F.array_sort(F.array_distinct(names)),
        }
    )
    complete = (F.col("title_key") != "") & F.col("release_key").isNotNull() & (F.size("director_key") > 0)
    return keyed.withColumn("alone", F.when(~F.coalesce(complete, F.lit(False)), F.col("id")))


def merge_copies(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged films with their number of ``copies``, and the redirects ``(id, kept_id)``.

    A merged film has the smallest id of its copies, and in each other column the
    value of the smallest id that has one.
    """
    keyed = _keyed(films)
    columns = [c for c in films.columns if c != "id"]

    def first_value(column: str) -> Column:
        there = F.when(F.col(f"`{column}`").isNotNull(), F.struct("id", F.col(f"`{column}`").alias("value")))
        return F.min(there)["value"].alias(column)

    merged = keyed.groupBy(*_KEY).agg(
        F.min("id").alias("kept_id"), *map(first_value, columns), F.count(F.lit(1)).alias("copies")
    )
    groups = merged.where("copies > 1").select("title_key", "release_key", "director_key", "kept_id")
    redirects = keyed.where("alone IS NULL").join(groups, _KEY[:3]).where("id != kept_id").select("id", "kept_id")
    return merged.select(F.col("kept_id").alias("id"), *columns, "copies"), redirects
