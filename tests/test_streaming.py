"""Streams resume from saved progress without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinesift.operators import charts, schema
from cinesift.operators.ingest import import_films
from cinesift.plans.catalog import load_films, load_raw, load_schema_fields, table_path


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder`` (a landing zone)."""
    df.repartition(parts).write.mode("append").parquet(folder)


REQUESTS = "request_id bigint, film_id string, requested_at timestamp_ntz, logged_at timestamp_ntz"


def _requests(spark, rows):
    """Made-up requests of one day: (request_id, film_id)."""
    day = F.lit("2026-03-01 10:00:00").cast("timestamp_ntz")
    return spark.createDataFrame(rows, "request_id bigint, film_id string").withColumns(
        {"requested_at": day, "logged_at": day}
    )


def test_daily_counts_take_each_request_once_and_leave_out_odd_film_ids(spark):
    films = spark.createDataFrame([(3,), (4,)], "id bigint")
    odd = [(2, None), (5, "x3"), (6, " 3"), (7, "99"), (8, "3" * 19), (9, "")]
    found = charts.daily_counts(films, _requests(spark, [(1, "3"), (1, "3"), (10, "003"), (None, "4"), (None, "4"), *odd]))
    assert {(r["id"], r["requests"]) for r in found.collect()} == {(3, 2), (4, 1)}
    assert "SortAggregate" not in found._jdf.queryExecution().toString()
