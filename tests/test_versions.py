"""Replacing written tables: one current copy, readable until its successor is complete."""

from __future__ import annotations

import pytest

from cinesift.plans import catalog, genres, quality
from cinesift.sources import versions


def test_the_last_complete_version_is_current(spark, tmp_path):
    table = str(tmp_path / "numbers")

    def write(n):
        return lambda path: spark.range(n).write.parquet(path) or n

    first = versions.replace(spark, table, write(3))
    held = spark.read.parquet(first)
    second = versions.replace(spark, table, write(5))
    assert versions.current(spark, table) == second and versions.row_count(spark, table) == 5

    def stopped(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped midway")

    with pytest.raises(RuntimeError, match="stopped midway"):
        versions.replace(spark, table, stopped)
    assert spark.read.parquet(versions.current(spark, table)).count() == 5
    assert held.count() == 3
    assert [r["path"] for r in versions.superseded(spark, table).collect()] == [first]


def test_a_rerun_replaces_the_films_table(spark, sf001):
    first, second = (catalog.run_import(spark, sf001) for _ in range(2))
    table = catalog.films_table(spark, sf001)
    assert first.path != second.path == versions.current(spark, table)
    assert second.rows == versions.row_count(spark, table) == spark.read.parquet(second.path).count() > 0


def test_a_stopped_build_leaves_the_earlier_catalogue(spark, sf001, monkeypatch):
    report = quality.build_catalog(spark, sf001).collect()
    table = quality.lasting_output_dir(spark, "catalog", sf001)
    before = versions.current(spark, table)

    def fail(*_):
        raise RuntimeError("no space left")

    monkeypatch.setattr(genres, "split", fail)
    with pytest.raises(RuntimeError, match="no space left"):
        quality.build_catalog(spark, sf001)
    monkeypatch.undo()
    assert versions.current(spark, table) == before
    assert quality.build_catalog(spark, sf001).collect() == report
    assert versions.current(spark, table) != before
