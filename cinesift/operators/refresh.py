"""Applying a newer export to a films table, so that known films keep their ids.

``source_id``, the upstream key, identifies a film.  Rows without one can't be
matched and are set aside; of rows that share one, the last line counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.ids import ranked_ids
from cinesift.operators.ingest import typed_columns
from cinesift.sources.raw import RAW_COLUMNS


def identified(export: DataFrame) -> DataFrame:
    """``source_id``, ``line_no`` and the nine typed columns of every film that the export identifies."""
    last = export.where(F.col("source_id").isNotNull()).groupBy("source_id").agg(
        F.max(F.struct("line_no", *(F.col(f"`{c}`") for c in RAW_COLUMNS))).alias("row")
    )
    return last.select("source_id", "row.*").withColumn("id", F.lit(0)).select(
        "source_id", "line_no", *typed_columns()[1:]
    )


def numbered(known: DataFrame, export: DataFrame) -> DataFrame:
    """``known`` with the films that the export adds to it.

    ``known`` holds (id, source_id) of all films that ever had an id.  New films get the
    ids after the highest known one, by line.
    """
    last = known.agg(F.max("id")).first()[0]
    # Ids and line numbers alone tell which films are new and their order, so no texts are sent for it.
    lines = export.where(F.col("source_id").isNotNull()).select("source_id", "line_no")
    films = lines.unionByName(known, allowMissingColumns=True).groupBy("source_id")
    unknown = films.agg(F.max("line_no").alias("line_no"), F.max("id").alias("id")).where("id IS NULL").drop("id")
    given = ranked_ids(unknown, "line_no", "rank").select(
        (F.col("rank") + (0 if last is None else last + 1)).alias("id"), "source_id"
    )
    return known.unionByName(given)


def changes(ids: DataFrame, films: DataFrame, export: DataFrame) -> DataFrame:
    """Every film of the table or the export, with its ``change`` and newest values.

    ``films`` is the present table; ``ids`` holds (id, source_id) of all films of both
    (see ``numbered``).
    """
    newer = identified(export)
    columns = [c for c in newer.columns if c not in ("source_id", "line_no")]

    def side(name: str) -> Column:
        return F.struct(*(F.col(f"`{c}`") for c in columns)).alias(name)

    # With the ids that the table lacks, it names every film, so that one join finds all changes.
    absent = ids.exceptAll(films.select("id", "source_id"))
    every = films.select("id", "source_id", side("old")).unionByName(absent, allowMissingColumns=True)
    both = every.join(newer.select("source_id", side("new")), "source_id", "left")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("changed")
    )
    present = both.where(F.col("old").isNotNull() | F.col("new").isNotNull())
    values = present.select("id", "source_id", change.alias("change"), F.coalesce("new", "old").alias("film"))
    return values.select("id", "source_id", "change", "film.*")
