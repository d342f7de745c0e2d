"""Refreshing a films table and testing exports for drift; all films here are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinesift.operators import drift, merging, refresh
from cinesift.plans import curation
from cinesift.sources import versions
from cinesift.sources.raw import RAW_COLUMNS

from .fixtures import eight_films


def _export(spark, rows):
    """Rows of (line_no, source_id, title); the other columns are null."""
    table = spark.createDataFrame(rows, "line_no long, source_id long, title string")
    return table.select("line_no", "source_id", "title", *(F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS[1:]))


def test_known_films_keep_their_ids_over_several_exports(spark, tmp_path):
    table = str(tmp_path / "films")

    def apply(rows, **options):
        found = curation.refresh_films(spark, table, _export(spark, rows), **options).collect()
        return {r["source_id"]: (r["id"], r["change"], r["title"]) for r in found}

    first = [(0, 70, "a"), (1, None, "lost"), (3, 50, "old b"), (4, 50, "b"), (9, 60, None)]
    assert apply(first, first=True) == {70: (0, "added", "a"), 50: (1, "added", "b"), 60: (2, "added", None)}
    second = [(0, 80, "new"), (1, 50, "b"), (2, 70, "a!"), (3, 5, "newer")]
    assert apply(second) == {
        70: (0, "changed", "a!"), 50: (1, "unchanged", "b"), 60: (2, "removed", None),
        80: (3, "added", "new"), 5: (4, "added", "newer"),
    }
    # A film that returns has its old id, and the id of a removed film goes to no other.
    third = [(0, 60, "back"), (1, 90, "last"), (2, 50, "b")]
    found = apply(third)
    assert found[60] == (2, "added", "back") and found[90] == (5, "added", "last")
    current = versions.current(spark, table)
    assert {r["source_id"] for r in spark.read.parquet(f"{current}/films").collect()} == {60, 90, 50}
    assert spark.read.parquet(f"{current}/quarantine").count() == 0


def test_exports_that_name_no_film_and_rows_that_repeat(spark, tmp_path):
    table = str(tmp_path / "films")

    def apply(rows, **options):
        found = curation.refresh_films(spark, table, _export(spark, rows), **options).collect()
        return sorted((r["id"], r["source_id"], r["change"], r["title"]) for r in found)

    assert apply([(0, None, "lost"), (0, None, "lost")], first=True) == []
    assert apply([(0, 7, "a"), (0, 7, "a"), (1, 5, "b"), (2, None, None)]) == [(0, 7, "added", "a"), (1, 5, "added", "b")]
    assert apply([]) == [(0, 7, "removed", "a"), (1, 5, "removed", "b")]
    assert apply([]) == []
    assert apply([(4, 6, "c"), (5, 5, "b")]) == [(1, 5, "added", "b"), (2, 6, "added", "c")]
    ids = spark.read.parquet(f"{versions.current(spark, table)}/ids")
    assert sorted(tuple(r) for r in ids.select("id", "source_id").collect()) == [(0, 7), (1, 5), (2, 6)]


def test_one_join_finds_all_changes(spark):
    ids = spark.createDataFrame([(0, 7), (1, 5)], curation.KNOWN)
    newer = _export(spark, [(0, 7, "a!"), (1, 5, "b")])
    films = ids.join(refresh.identified(_export(spark, [(0, 7, "a")])), "source_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = refresh.changes(ids, films.localCheckpoint(), newer)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 1
    assert {(r["id"], r["change"]) for r in found.collect()} == {(0, "changed"), (1, "added")}


@pytest.mark.parametrize(
    ("statistic", "degrees", "probability"),
    [(10.828, 1, 0.001), (13.816, 2, 0.001), (16.266, 3, 0.001), (59.703, 30, 0.001), (3.841, 1, 0.05), (0.0, 4, 1.0)],
)
def test_chi_squared_probabilities_equal_printed_tables(statistic, degrees, probability):
    assert drift.chi_squared_above(statistic, degrees) == pytest.approx(probability, rel=2e-3)


def test_drift_is_found_in_the_column_that_changed(spark):
    films = eight_films(spark)
    many = films.join(spark.range(40).select(F.lit(1).alias("copy")))
    changed = many.drop("copy").withColumn("adult", F.lit(True))
    got = {r["column_name"]: (r["statistic"], r["degrees_of_freedom"], r["drifted"]) for r in drift.compare(many, changed).collect()}
    assert got["adult"][1:] == (2, True) and got["adult"][0] > 400
    assert all(got[c][0] == pytest.approx(0) and not got[c][2] for c in drift.COLUMNS if c != "adult")
    assert got["genres"][1] == 6
    assert all(not r["drifted"] for r in drift.compare(films.limit(0), films.limit(0)).collect())


def test_redirects_lead_from_dropped_films_to_kept_ones(spark):
    films = eight_films(spark)
    again = films.where("id = 0").withColumns({"id": F.lit(20).cast("long"), "title": F.lit(" RED river ")})
    merged, redirects = merging.merge_copies(films.unionByName(again))
    assert {tuple(r) for r in redirects.collect()} == {(1, 0), (3, 0), (20, 0)}
    assert merged.agg(F.sum("copies")).first()[0] == 9 and merged.count() == 6
