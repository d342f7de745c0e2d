"""Genre labels: explode, discover, slug, count, subset and resolve.

A film's ``genres`` column is a comma list.  Its *labels* are the
split-mode tokens (comma split, ASCII spaces trimmed, empties dropped),
compared exactly: ``drama`` and ``Drama`` differ, and so do ``Sci-Fi`` and
``SciFi`` even though both slug to ``SciFi``.  Labels whose slug is empty
(``!!!``) get no subset.  A label listed twice in one film counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.tokens import labels as film_labels
from cinesift.functions.tokens import slugify, split_tokens

LABEL = "genre"


def explode_genres(films: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per label occurrence: ``keep`` columns (default ``id``) and ``genre``."""
    cols = [F.col(f"`{c}`") for c in (["id"] if keep is None else keep)]
    return films.select(*cols, F.explode(split_tokens(F.col("genres"))).alias(LABEL))


def distinct_genres(films: DataFrame) -> DataFrame:
    """Distinct labels, case-sensitive, including those with an empty slug."""
    return explode_genres(films, keep=[]).distinct()


def genre_slugs(films: DataFrame) -> DataFrame:
    """Every distinct label with its slug (possibly empty)."""
    return distinct_genres(films).select(
        F.col(LABEL).alias("original"), slugify(F.col(LABEL)).alias("clean")
    )


def genre_dictionary(films: DataFrame) -> DataFrame:
    """Labels that get a subset: ``original`` and its non-empty slug ``clean``."""
    return genre_slugs(films).where(F.col("clean") != "")


def split_rows(films: DataFrame) -> DataFrame:
    """Films copied once per occurrence of each label with a non-empty slug.

    The slug test runs per token inside the explode, so no join with the
    dictionary is needed.
    """
    exploded = films.select("*", F.explode(split_tokens(F.col("genres"))).alias(LABEL))
    return exploded.where(slugify(F.col(LABEL)) != "")


def genre_counts(films: DataFrame) -> DataFrame:
    """Rows the split files under each label (occurrences, repeats included)."""
    return (
        split_rows(films.select("genres"))
        .groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def genre_pair_counts(films: DataFrame) -> DataFrame:
    """Films carrying both labels of each pair; ``genre_a`` is the smaller by code point.

    A film's pairs are unfolded one label at a time, so a film with very many
    labels needs no more memory than its label list.
    """
    one = films.select(film_labels(F.col("genres")).alias("labels")).select(
        "labels", F.explode("labels").alias("genre_a")
    )
    later = F.filter("labels", lambda label: label > F.col("genre_a"))
    pairs = one.select("genre_a", F.explode(later).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("films"))


def genre_subset(films: DataFrame, label: str) -> DataFrame:
    """The films rows of one label, one copy per occurrence, no helper columns."""
    exploded = films.select("*", F.explode(split_tokens(F.col("genres"))).alias(LABEL))
    return exploded.where(F.col(LABEL) == F.lit(label)).drop(LABEL)


def slug_collisions(dictionary: DataFrame) -> DataFrame:
    """Slugs shared by two or more labels, with the labels sorted by code point."""
    grouped = dictionary.groupBy("clean").agg(
        F.array_sort(F.collect_set("original")).alias("labels")
    )
    return grouped.select(
        "clean", "labels", F.array_size("labels").cast("int").alias("label_count")
    ).where(F.col("label_count") >= 2)


def resolve_labels(labels: DataFrame, dictionary: DataFrame, label_col: str = "label") -> DataFrame:
    """Each label with its slug when the dictionary holds it verbatim, else NULL."""
    d = dictionary.select(F.col("original").alias(label_col), "clean")
    return labels.join(d, label_col, "left")
