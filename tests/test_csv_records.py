"""CSV exports with line breaks in fields, read in many stretches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinesift.sources import csv_records

#: Made-up field contents that need quoting, or look as if they did.
VALUES = ['plain', 'a, b', 'say ""hi""', 'two\nlines', '\n\n', '"",\n""', ' outer ', 'back\\slash', 'é\r\nü', '', 'x\n' * 300]


@pytest.mark.parametrize("stretch", [300, 5000, 10_000_000])
def test_same_records_as_a_single_task_reads(spark, tmp_path, stretch):
    chosen = random.Random(1)
    for name in ("a", "b"):
        lines = ["one,two,three"]
        lines += [",".join(f'"{chosen.choice(VALUES)}"' for _ in range(2)) + f",{name}{i}" for i in range(400)]
        (tmp_path / f"{name}.csv").write_bytes(("\n".join(lines) + "\n").encode())
    whole = spark.read.csv(str(tmp_path), header=True, multiLine=True, escape='"')
    want = {r["three"]: (r["one"] or None, r["two"] or None) for r in whole.collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(stretch))
    try:
        table = csv_records.read_csv(spark, str(tmp_path), "row")
        got = table.orderBy("row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["three"] for r in got] == [f"{name}{i}" for name in "ab" for i in range(400)]
    assert [r["row"] for r in got] == list(range(800))
    assert {r["three"]: (r["one"], r["two"]) for r in got} == want


def test_headers_in_any_order_blank_lines_and_windows_line_ends(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'one,two\r\n1,"x\r\ny"\r\n\r\n2,\r\n')
    (tmp_path / "b.csv").write_bytes(b"two,one\nz,3")
    got = csv_records.read_csv(spark, str(tmp_path), "row").select("row", "one", "two").orderBy("row").collect()
    assert [tuple(r) for r in got] == [(0, "1", "x\r\ny"), (1, "2", None), (2, "3", "z")]


def test_a_file_that_ends_within_a_field_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text('one\n"never closed\n')
    with pytest.raises(ValueError, match="ends within a quoted field"):
        csv_records.read_csv(spark, str(tmp_path), "row")


def test_large_files_are_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one\n" + '"a\nb"\n' * 20_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = csv_records._lines(spark, str(tmp_path))
        assert lines.select("part").distinct().count() >= 8
        assert csv_records.records(spark, str(tmp_path)).agg(F.max("record")).first()[0] == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_headers_are_read_once_and_may_lack_or_repeat_names(spark, tmp_path, monkeypatch):
    stored, store = [], csv_records.store
    monkeypatch.setattr(csv_records, "store", lambda df: stored.append(df.columns) or store(df))
    (tmp_path / "a.csv").write_text("one,two,one,,row\n1,2,3,4,5\n6\n,7\n1,2,3,4,5\n")
    (tmp_path / "b.csv").write_text("two\n8\n")
    (tmp_path / "c.csv").write_text("one,three\n")
    table = csv_records.read_csv(spark, str(tmp_path), "row")
    got = table.select("row", "one", "two", "three").orderBy("row").collect()
    assert [tuple(r) for r in got] == [
        (0, "1", "2", None), (1, "6", None, None), (2, None, "7", None), (3, "1", "2", None), (4, None, "8", None)
    ]
    assert len(table.columns) == 4
    assert ["file_no", "head", "record"] in stored
