"""Properties checked against brute force on small generated catalogues.

The generated catalogues use tiny vocabularies so that scores of 50 and
more, shared labels, repeated keys and NULLs are all common.  All names
are made up for the tests.
"""

from __future__ import annotations

import datetime
import random

import pytest
from cinesift.operators import ids
from cinesift.operators.facets import FacetQuery, filter_films

from .fixtures import FILMS_SCHEMA

WORDS = ["Red", "River", "Sky", "Returns", "II", ""]
PEOPLE = ["Ann Lee", " Ann Lee", "Di Wu", "Bo", "Cy", ""]
COUNTRIES = ["France", "Peru", " France", ""]
GENRES = ["Drama", "Action", "drama", "Sci-Fi", "SciFi", "!!!", " Drama ", ""]


def _list(rng, vocab, most=3):
    if rng.random() < 0.08:
        return None
    return ",".join(rng.choice(vocab) for _ in range(rng.randint(1, most)))


def random_films(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        title = None if rng.random() < 0.05 else " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 3)))
        year = None if rng.random() < 0.1 else datetime.date(rng.choice([2000, 2001, 2003, 2010]), 1, 1)
        adult = rng.choice([True, False, False, None])
        rows.append(
            (i * 3 + 1, title, _list(rng, PEOPLE, 2), _list(rng, PEOPLE), _list(rng, COUNTRIES, 2),
             year, adult, rng.choice([None, 0, 20, 90, 110, 200]), _list(rng, GENRES), "x")
        )
    return rows


def random_requests(seed: int, n: int):
    rng = random.Random(seed)

    def facet(vocab):
        roll = rng.random()
        if roll < 0.5:
            return None
        if roll < 0.6:
            return []
        return [rng.choice(vocab + ["DRAMA", "Nowhere"]) for _ in range(rng.randint(1, 2))]

    def bound(values):
        return None if rng.random() < 0.6 else rng.choice(values)

    ts = datetime.datetime(2026, 1, 1)
    return [
        (i, facet(PEOPLE), facet(COUNTRIES), facet(GENRES), facet(PEOPLE), rng.choice([None, True, False]),
         bound([1990, 2001, 2005]), bound([2000, 2003, 2020]), bound([0, 20, 100]), bound([0, 90, 150]), ts, ts)
        for i in range(n)
    ]


REQUEST_SCHEMA = (
    "request_id bigint, directors array<string>, countries array<string>, genres array<string>, "
    "cast array<string>, adult boolean, release_year_min int, release_year_max int, "
    "duration_min int, duration_max int, requested_at timestamp, logged_at timestamp"
)


def test_dense_ids_on_sparse_keys_rank_every_row(spark):
    keys = random.Random(8).sample(range(10**9), 500)
    df = spark.createDataFrame([(k,) for k in keys], "line_no bigint").repartition(7)
    got = {r["line_no"]: r["id"] for r in ids.assign_dense_ids(df, "line_no", num_ranges=5).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_dense_ids_on_dense_keys_keep_them(spark):
    df = spark.createDataFrame([(k,) for k in [3, 0, 2, 1]], "line_no bigint")
    assert {r["line_no"]: r["id"] for r in ids.assign_dense_ids(df, "line_no").collect()} == {0: 0, 1: 1, 2: 2, 3: 3}
