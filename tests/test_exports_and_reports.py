"""Plain CSV exports, saved dictionaries, and reports on small hand-made tables.

All names, titles and requests here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

import pytest

from cinesift.operators import labels, profile, quality, similarity
from cinesift.plans import catalog
from cinesift.plans import quality as quality_jobs
from cinesift.sources import genre_store, raw

from .fixtures import eight_films

HEADER = "title,director,cast,country,release_year,adult,duration,genres,description\n"


def test_csv_without_line_numbers_is_numbered_in_file_order(spark, sf001, tmp_path):
    # The second file is the larger one, so Spark reads it first.
    (tmp_path / "a.csv").write_text(HEADER + '"One, ""two""",,,,2001,t,90 min,Drama,"first\nsecond"\n')
    longer = "".join(f" Film {i} ,A\\B,,,x,no,,Action,{'word ' * 50}\n" for i in range(40))
    (tmp_path / "b.csv").write_text(HEADER + longer)
    films = catalog.import_csv(spark, str(tmp_path), catalog.load_schema_fields(spark, sf001))
    rows = films.orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(41))
    assert rows[0]["title"] == 'One, "two"' and rows[0]["description"] == "first\nsecond"
    assert rows[0]["release_year"] == datetime.date(2001, 1, 1) and rows[0]["durationMins"] == 90
    assert [r["title"] for r in rows[1:]] == [f" Film {i} " for i in range(40)]
    assert rows[1]["director"] == "A\\B" and rows[1]["cast"] is None and rows[1]["adult"] is False


def test_csv_numbering_of_a_file_read_in_several_blocks(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "".join(f"{i},,,,,,,,\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = raw.read_raw_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["line_no"]: r["title"] for r in rows} == {i: str(i) for i in range(5000)}


def test_csv_lacking_a_catalogue_column_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("title,director\nRed,Ann\n")
    with pytest.raises(ValueError, match="lacks column"):
        raw.read_raw_csv(spark, str(tmp_path))


@pytest.mark.parametrize("entries", [[], [("Comédie", "Comédie"), (" 007", "007"), ("a\nb", "a_b")]])
def test_dictionary_saved_as_an_indented_array(spark, tmp_path, entries):
    path = tmp_path / "genres.json"
    path.write_text(json.dumps([{"clean": c, "original": o} for o, c in entries], indent=4))
    rows = genre_store.read_dictionary_array(spark, str(path)).collect()
    assert [(r["original"], r["clean"]) for r in rows] == entries


def test_all_null_checks_of_a_suite_share_one_scan(spark, sf001):
    films = spark.read.parquet(catalog.table_path(sf001, "film_rows"))
    checks = [quality.Check(i, "not_null", c) for i, c in enumerate(["title", "cast", "country"])]
    report = quality.run_checks(films, checks)
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert [r["unexpected_count"] for r in report.orderBy("check_id").collect()] == [
        films.where(f"`{c.column_name}` IS NULL").count() for c in checks
    ]


def test_checks_within_groups(spark):
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 1), ("b", 2)]
    table = spark.createDataFrame(rows, "genre string, id long")
    checks = [quality.Check(1, "not_null", "id"), quality.Check(2, "unique", "id")]
    got = {(r["genre"], r["check_id"]): r for r in quality.run_checks(table, checks, by="genre").collect()}
    assert {k: (r["row_count"], r["unexpected_count"]) for k, r in got.items()} == {
        ("a", 1): (3, 1), ("a", 2): (3, 2), ("b", 1): (2, 0), ("b", 2): (2, 0),
    }


def test_subset_report_counts_every_label(spark, sf001):
    rows = quality_jobs.validate_genre_subsets(spark, sf001).where("check_name = 'not_null'").collect()
    counts = labels.genre_counts(catalog.load_films(spark, sf001)).collect()
    assert {r["genre"]: r["row_count"] for r in rows} == {r["genre"]: r["row_count"] for r in counts}


def test_profile(spark):
    rows = {r["column_name"]: tuple(r)[1:] for r in profile.profile(eight_films(spark)).collect()}
    assert rows["adult"] == (8, 2, 2, "false", "true", "false", 5)
    assert rows["release_year"] == (8, 1, 5, "1990-01-01", "2021-01-01", "2010-01-01", 3)
    assert rows["durationMins"] == (8, 1, 7, "20", "120", "20", 1)
    empty = profile.profile(eight_films(spark).limit(0)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None, None, 0)}


def test_genre_pairs(spark):
    rows = labels.genre_pair_counts(eight_films(spark)).collect()
    assert {tuple(r) for r in rows} == {("Action", "Drama", 2), ("Action", "Sci-Fi", 1)}


def test_points_add_up_to_the_similarity(spark):
    rows = sorted(similarity.explained(eight_films(spark), 0, 5).collect())
    assert [(r["rank"], r["id"]) for r in rows] == [(1, 1), (2, 2), (3, 4), (4, 5)]
    for r in rows:
        assert sum(tuple(r)[4:]) == pytest.approx(r["similarity"])
    assert rows[1]["title_points"] == pytest.approx(20 / 3)
    assert similarity.explained(eight_films(spark), 7).count() == 0


REQUEST = (
    "request_id long, directors array<string>, countries array<string>, genres array<string>,"
    "`cast` array<string>, adult boolean, release_year_min int, release_year_max int,"
    "duration_min int, duration_max int, requested_at timestamp_ntz, logged_at timestamp_ntz"
)


def _requests(spark):
    noon = datetime.datetime(2026, 3, 29, 12)
    hour = datetime.timedelta(hours=1)
    no, at = [None] * 5, (noon, noon + hour / 2)
    rows = [
        (1, None, None, None, None, *no, *at),
        (2, [], [], [], [], *no, *at),
        (3, None, None, ["Action", "Action", "Opera"], None, *no, *at),
        (4, None, None, ["Opera", "Action"], None, *no, noon - 12 * hour, noon),
        (4, None, None, ["Opera", "Action"], None, *no, noon - 12 * hour, noon),
        (5, None, None, None, None, False, 2010, None, None, 110, noon - hour, noon),
        (6, None, None, None, None, True, None, None, None, None, *at),
        (7, None, None, [None], None, *no, *at),
        (8, None, None, None, None, None, 2030, None, None, None, *at),
    ]
    return spark.createDataFrame(rows, REQUEST)
