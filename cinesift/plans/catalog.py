"""Catalogue import jobs over a folder of Parquet tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
``film_rows.parquet`` (the raw export) and ``schema_fields.parquet`` (the
declared schemas), and returns a DataFrame.  ``load_films`` is the typed
catalogue that the search and similarity jobs start from; the jobs that
must persist their output write under the session's output root.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.parsing import parse_duration, parse_flag, parse_year
from cinesift.operators import ingest, schema
from cinesift.operators.ids import assign_dense_ids
from cinesift.session import lasting_output_dir
from cinesift.sources import raw as raw_source
from cinesift.sources import csv_records, tables, versions

FILMS_SCHEMA = "films"
_log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export: ``line_no`` and the nine catalogue columns as text."""
    return raw_source.read_film_rows(spark, table_path(data_dir, "film_rows"))


def load_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "schema_fields"))


def load_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed films table, computed from the raw export (not persisted)."""
    films_schema = schema.schema_struct(load_schema_fields(spark, data_dir), FILMS_SCHEMA)
    return ingest.import_films(load_raw(spark, data_dir), films_schema)


@dataclass(frozen=True)
class ImportResult:
    path: str
    rows: int


def write_films(films: DataFrame, path: str) -> int:
    """Write a films table to a new folder and return its number of rows, counted during the write."""
    observed = Observation("import_films")
    tables.write_parquet(films.observe(observed, F.count(F.lit(1)).alias("rows")), path)
    return int(observed.get["rows"])


def replace_films(films: DataFrame, table: str) -> ImportResult:
    """Make ``films`` the current version of the films table and report its number of rows."""
    spark = films.sparkSession
    path = versions.replace(spark, table, lambda path: write_films(films, path))
    result = ImportResult(path=path, rows=versions.row_count(spark, table))
    _log.info("imported %d films into %s", result.rows, table)
    return result


def run_import(spark: SparkSession, data_dir: str) -> ImportResult:
    """Import the export into its films table, replacing any earlier copy."""
    return replace_films(load_films(spark, data_dir), films_table(spark, data_dir))


def films_table(spark: SparkSession, data_dir: str) -> str:
    """Where the films table of an export lies; ``versions.current`` finds the current copy."""
    return lasting_output_dir(spark, "films", data_dir)


# --- queries -----------------------------------------------------------------


def read_film_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export by column name, every field as its exact text."""
    return load_raw(spark, data_dir)


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's line number with its dense zero-based id."""
    raw = load_raw(spark, data_dir).select("line_no")
    return assign_dense_ids(raw, "line_no").select("line_no", "id")


def durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw duration text with the minutes parsed from it."""
    raw = load_raw(spark, data_dir)
    return raw.select("line_no", "duration", parse_duration(F.col("duration")).alias("durationMins"))


def adult_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw adult-flag text with the boolean parsed from it."""
    raw = load_raw(spark, data_dir)
    return raw.select("line_no", "adult", parse_flag(F.col("adult")).alias("adult_flag"))


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw release-year text with the date parsed from it."""
    raw = load_raw(spark, data_dir)
    return raw.select(
        "line_no", "release_year", parse_year(F.col("release_year")).alias("release_date")
    )


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw content with its first line number and number of copies."""
    return ingest.repeated_content(load_raw(spark, data_dir), raw_source.RAW_COLUMNS)


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw year, flag and duration values that parsed to NULL."""
    return ingest.parse_failures(load_raw(spark, data_dir))


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the export as the films table and return the written table."""
    result = run_import(spark, data_dir)
    return spark.read.parquet(result.path)


def imported_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows the import wrote, counted in the written table."""
    result = run_import(spark, data_dir)
    return spark.read.parquet(result.path).agg(F.count(F.lit(1)).alias("rows"))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` films in id order."""
    return load_films(spark, data_dir).orderBy("id").limit(n)


def lookup(spark: SparkSession, data_dir: str, film_id: int = 1) -> DataFrame:
    """The film with the given id (no rows when there is none)."""
    return load_films(spark, data_dir).where(F.col("id") == F.lit(film_id).cast("long"))


def declared_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared field with its resolved type, nullability and validity."""
    return schema.declared_schema(load_schema_fields(spark, data_dir))


def conform_to(spark: SparkSession, data_dir: str, schema_name: str = "films_narrow") -> DataFrame:
    """The films table held to a declared schema, by column name."""
    declared = schema.schema_struct(load_schema_fields(spark, data_dir), schema_name)
    return schema.conform(load_films(spark, data_dir), declared)


def films_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film as one JSON record, as written to a folder of JSON files."""
    films = load_films(spark, data_dir).select(*ingest.FILMS_COLUMNS)
    table = lasting_output_dir(spark, "films-json", data_dir)
    path = versions.replace(spark, table, lambda path: tables.write_json_records(films, path))
    written = spark.read.text(path).withColumnRenamed("value", "json")
    return written.select(F.get_json_object("json", "$.id").cast("long").alias("id"), "json")


def import_csv(spark: SparkSession, csv_path: str, schema_fields: DataFrame) -> DataFrame:
    """Import a CSV export as the films table and return the written table.

    Records are numbered in file order.  Large files are read by many tasks, also
    where their fields hold line breaks.
    """
    films_schema = schema.schema_struct(schema_fields, FILMS_SCHEMA)
    raw = raw_source.select_raw(csv_records.read_csv(spark, csv_path, "line_no"))
    films = ingest.import_films(raw, films_schema)
    result = replace_films(films, lasting_output_dir(spark, "films-csv", csv_path))
    return spark.read.parquet(result.path)
