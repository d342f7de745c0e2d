"""Validation jobs and the end-to-end catalogue build.

Each function takes ``(spark, data_dir)``; ``data_dir`` also holds
``check_specs.parquet``, the check suites.  Reports are saved as JSON
records and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import profile, quality
from cinesift.plans import catalog, genres
from cinesift.session import lasting_output_dir
from cinesift.sources import tables, versions


def _checks(spark: SparkSession, data_dir: str, suite: str) -> list[quality.Check]:
    specs = spark.read.parquet(catalog.table_path(data_dir, "check_specs"))
    return quality.suite_checks(specs, suite)


def save_report(report: DataFrame, table: str) -> DataFrame:
    """Replace the report kept at ``table`` as JSON records and return it read back."""
    spark = report.sparkSession
    path = versions.replace(spark, table, lambda path: tables.write_json_records(report, path))
    return spark.read.schema(report.schema).json(path)


def validate(spark: SparkSession, table: DataFrame, data_dir: str, suite: str, name: str) -> DataFrame:
    report = quality.run_checks(table, _checks(spark, data_dir, suite))
    return save_report(report, lasting_output_dir(spark, name, data_dir))


def validate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films_suite checks on the imported catalogue."""
    films = catalog.load_films(spark, data_dir)
    return validate(spark, films, data_dir, "films_suite", "films-report")


def validate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title_suite checks on the imported catalogue."""
    films = catalog.load_films(spark, data_dir)
    return validate(spark, films, data_dir, "title_suite", "titles-report")


def validate_film_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw_suite checks on the raw export itself."""
    raw = spark.read.parquet(catalog.table_path(data_dir, "film_rows"))
    return validate(spark, raw, data_dir, "raw_suite", "raw-report")


def validate_genre_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films_suite checks on every label's subset of the split catalogue."""
    subsets = genres.split_by_genre(spark, data_dir)
    report = quality.run_checks(subsets, _checks(spark, data_dir, "films_suite"), by="genre")
    return save_report(report, lasting_output_dir(spark, "subsets-report", data_dir))


def profile_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, range and most frequent value of every catalogue column."""
    return profile.profile(catalog.load_films(spark, data_dir))


def source_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw export lacking an upstream key."""
    raw = spark.read.parquet(catalog.table_path(data_dir, "film_rows"))
    return quality.not_null(raw, "source_id")


def source_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw export whose upstream key repeats."""
    raw = spark.read.parquet(catalog.table_path(data_dir, "film_rows"))
    return quality.unique(raw, "source_id")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, discover, split and validate in one job; returns the report.

    Every stage recomputes from the previous stage's written output.  The four
    outputs are one version of the catalogue, which replaces the earlier one when all
    are complete: a failing stage fails the job and leaves the earlier catalogue.
    """

    def write(root: str) -> int:
        rows = catalog.write_films(catalog.load_films(spark, data_dir), f"{root}/films")
        films = spark.read.parquet(f"{root}/films")
        genres.discover(films, f"{root}/genres/dictionary")
        genres.split(films, f"{root}/genres/split")
        report = quality.run_checks(films, _checks(spark, data_dir, "films_suite"))
        tables.write_json_records(report, f"{root}/report")
        return rows

    root = versions.replace(spark, lasting_output_dir(spark, "catalog", data_dir), write)
    return spark.read.schema(quality.REPORT_SCHEMA).json(f"{root}/report")
