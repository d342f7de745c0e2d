"""Genre jobs: tokenise, discover, split, count and read subsets.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
that persist (the dictionary, the partitioned split) replace the table of an
earlier run and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import tokens
from cinesift.operators import labels
from cinesift.plans.catalog import load_films, load_schema_fields, table_path
from cinesift.operators.schema import schema_struct
from cinesift.session import lasting_output_dir
from cinesift.sources import genre_store, versions


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per label occurrence of each film: ``id``, ``genre``."""
    return labels.explode_genres(load_films(spark, data_dir))


def tokenize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split, filter and score tokenisations of each film's genres."""
    films = load_films(spark, data_dir)
    return films.select(
        "id",
        tokens.split_tokens(F.col("genres")).alias("split_tokens"),
        tokens.filter_tokens(F.col("genres")).alias("filter_tokens"),
        tokens.score_tokens(F.col("genres")).alias("score_tokens"),
    )


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels, case-sensitive."""
    return labels.distinct_genres(load_films(spark, data_dir))


def genre_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label with its slug, empty slugs included."""
    return labels.genre_slugs(load_films(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the split files under each label."""
    return labels.genre_counts(load_films(spark, data_dir))


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films carrying each pair of labels, to see which labels a split should salt."""
    return labels.genre_pair_counts(load_films(spark, data_dir))


def genre_subset(spark: SparkSession, data_dir: str, label: str = "Drama") -> DataFrame:
    """The films rows of one label, one per occurrence."""
    return labels.genre_subset(load_films(spark, data_dir), label)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugs shared by several labels."""
    return labels.slug_collisions(labels.genre_dictionary(load_films(spark, data_dir)))


def approx_distinct_genres(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct labels (relative error ``rsd``)."""
    exploded = labels.explode_genres(load_films(spark, data_dir), keep=[])
    return exploded.agg(F.approx_count_distinct("genre", rsd).cast("double").alias("labels_estimate"))


def approx_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label with a slug, as a double.

    The grouped count combines map-side, so its shuffle is one row per
    label per task whatever the table size; a sketch would save nothing
    and the exact count meets any error bound.
    """
    counts = labels.genre_counts(load_films(spark, data_dir))
    return counts.select("genre", F.col("row_count").cast("double").alias("count_estimate"))


def requested_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL genre values asked for in the search log."""
    requests = spark.read.parquet(table_path(data_dir, "search_requests"))
    exploded = requests.select(F.explode("genres").alias("label"))
    return exploded.where(F.col("label").isNotNull()).distinct()


def resolve_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label asked for in the search log with its slug, or NULL."""
    dictionary = labels.genre_dictionary(load_films(spark, data_dir))
    return labels.resolve_labels(requested_labels(spark, data_dir), dictionary)


# --- persisted layout ---------------------------------------------------------


@dataclass(frozen=True)
class GenreLayout:
    dictionary_path: str
    split_path: str


def discover(films: DataFrame, path: str) -> None:
    """Write the dictionary of labels with a non-empty slug to ``path``, a new folder."""
    genre_store.write_dictionary(labels.genre_dictionary(films), path)


def split(films: DataFrame, path: str) -> None:
    """Write the films partitioned by label to ``path``, a new folder (one write for all labels)."""
    genre_store.write_split(labels.split_rows(films), path)


def discover_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label dictionary and return it, read back, sorted by label."""
    films, table = load_films(spark, data_dir), lasting_output_dir(spark, "genre-dictionary", data_dir)
    path = versions.replace(spark, table, lambda path: discover(films, path))
    return genre_store.read_dictionary(spark, path).orderBy("original")


def _films_schema(spark: SparkSession, data_dir: str):
    return schema_struct(load_schema_fields(spark, data_dir), "films")


def split_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partitioned dataset and return it, read back."""
    films, table = load_films(spark, data_dir), lasting_output_dir(spark, "genre-split", data_dir)
    path = versions.replace(spark, table, lambda path: split(films, path))
    return genre_store.read_split(spark, path, _films_schema(spark, data_dir))


def _written_layout(spark: SparkSession, data_dir: str) -> GenreLayout:
    films = load_films(spark, data_dir)

    def write(path: str) -> None:
        discover(films, f"{path}/dictionary")
        split(films, f"{path}/split")

    path = versions.replace(spark, lasting_output_dir(spark, "genres", data_dir), write)
    return GenreLayout(dictionary_path=f"{path}/dictionary", split_path=f"{path}/split")


def read_genre_subsets(
    spark: SparkSession, layout: GenreLayout, films_schema, wanted: Sequence[str]
) -> DataFrame:
    """Rows of the stored subsets of ``wanted`` labels, copies kept, no genre column.

    Labels missing from the dictionary contribute nothing.  The dictionary
    lookup is a semi-join, and the label filter on the partition column
    prunes every other directory.
    """
    known = genre_store.read_dictionary(spark, layout.dictionary_path).where(
        F.col("original").isin(list(wanted))
    )
    rows = genre_store.read_labels(spark, layout.split_path, films_schema, wanted)
    # At most one dictionary row per wanted label, so the broadcast is bounded.
    rows = rows.join(F.broadcast(known.select(F.col("original").alias("genre"))), "genre", "left_semi")
    return rows.drop("genre")


def union_genre_subsets(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = ("Drama", "Comedy", "Nowhere")
) -> DataFrame:
    """All rows of the given labels' subsets, every copy kept."""
    layout = _written_layout(spark, data_dir)
    return read_genre_subsets(spark, layout, _films_schema(spark, data_dir), wanted)


def dedupe_by_id(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = ("Drama", "Comedy")
) -> DataFrame:
    """One row per film id from the concatenated subsets of ``wanted``."""
    return union_genre_subsets(spark, data_dir, wanted).dropDuplicates(["id"])


def films_by_genres(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = ("Action", "SciFi", "Sci-Fi", "Comédie", "Nowhere"),
) -> DataFrame:
    """Each film listed under any of ``wanted`` once, from the partitioned dataset."""
    return union_genre_subsets(spark, data_dir, wanted).dropDuplicates(["id"])
