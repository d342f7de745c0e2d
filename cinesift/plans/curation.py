"""Jobs that keep a catalogue in order: refresh it, merge copies, link entities, test exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import drift, entities, merging, refresh
from cinesift.plans.catalog import load_films, write_films
from cinesift.plans.quality import save_report
from cinesift.session import lasting_output_dir
from cinesift.sources import versions

KNOWN = "id long, source_id long"


def refresh_films(spark: SparkSession, table: str, export: DataFrame, first: bool = False) -> DataFrame:
    """Apply an export to the films table at ``table`` and return what changed.

    With ``first`` the table begins anew.  A version holds the ``films``, the ``ids``
    of all films that it ever had, the changes and the rows without a key; it becomes
    current when all of them are written, so a rerun after a stop gives the same ids.
    """
    if first:
        known = spark.createDataFrame([], KNOWN)
        films = known.join(refresh.identified(export).limit(0), "source_id")
    else:
        before = versions.current(spark, table)
        known, films = spark.read.parquet(f"{before}/ids"), spark.read.parquet(f"{before}/films")

    def write(path: str) -> int:
        refresh.numbered(known, export).write.parquet(f"{path}/ids")
        refresh.changes(spark.read.parquet(f"{path}/ids"), films, export).write.parquet(f"{path}/changes")
        export.where(F.col("source_id").isNull()).write.parquet(f"{path}/quarantine")
        changed = spark.read.parquet(f"{path}/changes")
        return write_films(changed.where("change != 'removed'").drop("change"), f"{path}/films")

    return spark.read.parquet(f"{versions.replace(spark, table, write)}/changes")


def merge_duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue with copies merged, and the redirects from dropped ids; returns the films."""
    merged, redirects = merging.merge_copies(load_films(spark, data_dir))

    def write(path: str) -> None:
        merged.write.parquet(f"{path}/films")
        redirects.write.parquet(f"{path}/redirects")

    path = versions.replace(spark, lasting_output_dir(spark, "merged", data_dir), write)
    return spark.read.parquet(f"{path}/films")


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write films, people, countries, genres and the links between them; returns the links.

    A link to a film or entity that doesn't exist fails the job.
    """
    films = load_films(spark, data_dir)
    tables = {"person": "people", "country": "countries", "genre": "genres"}

    def write(path: str) -> None:
        films.drop(*entities.ROLES).write.parquet(f"{path}/films")
        places = entities.named_places(films)
        found = entities.numbered_entities(places)
        for kind, name in tables.items():
            found.where(F.col("kind") == kind).drop("kind").write.parquet(f"{path}/{name}")
        stored = _entities(spark, path, tables)
        places.join(stored, ["kind", "name"]).select(
            "id", "role", "kind", "entity_id", "name", "position"
        ).write.parquet(f"{path}/links")
        links = spark.read.parquet(f"{path}/links")
        lost = links.join(spark.read.parquet(f"{path}/films"), "id", "left_anti").select("id").unionByName(
            links.join(stored, ["kind", "entity_id"], "left_anti").select("id")
        )
        if lost.head(1) or links.count() != places.count():
            raise ValueError("links and entities of the catalogue don't fit together")

    path = versions.replace(spark, lasting_output_dir(spark, "normalized", data_dir), write)
    return spark.read.parquet(f"{path}/links")


def _entities(spark: SparkSession, path: str, tables: dict[str, str]) -> DataFrame:
    kinds = [spark.read.parquet(f"{path}/{name}").withColumn("kind", F.lit(kind)) for kind, name in tables.items()]
    return kinds[0].unionByName(kinds[1]).unionByName(kinds[2])


def export_drift(earlier: DataFrame, newer: DataFrame, table: str) -> DataFrame:
    """Test whether two exports' films differ in their mix of values; the report is kept at ``table``."""
    return save_report(drift.compare(earlier, newer), table)
