"""Suggested search values equal those found by comparing every value with every other."""

from __future__ import annotations

import random

import pytest

from cinesift.operators import suggestions

from .compare import assert_same_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_brute_force(searched, carried):
    for facet, value in searched:
        text = value.lower().strip()
        near = [
            (distance, -films, known, films)
            for own, known, films in carried
            if own == facet and known.strip()
            and 5 * (distance := edits(text, known.lower().strip())) < len(text)
        ]
        distance, _, known, films = min(near, default=(None,) * 4)
        yield facet, value, known, distance, films


def changed(value: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(5)):
        at = rng.randrange(len(value) + 1)
        value = value[:at] + rng.choice(["", "a", "ë", "n", "𝒳"]) + value[at + rng.randrange(2):]
    return value


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    # Made-up names, and the same names with a few characters changed.
    rng = random.Random(seed)
    parts = ["an", "na", "ro", "Zoë", "ri", " ", "x", "Lo", "𝒳y"]
    names = {"".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(150)} | {"", " ", "Action", "action"}
    carried = [(facet, name, rng.randrange(1, 4)) for name in sorted(names) for facet in ("cast", "genres")]
    asked = {("cast", changed(name, rng)) for name in names} | {("genres", " ACTION"), ("genres", "　"), ("country", "Peru")}
    got = suggestions.suggest(
        spark.createDataFrame(sorted(asked), "facet string, value string"),
        spark.createDataFrame(carried, "facet string, value string, films bigint"),
    )
    want = list(by_brute_force(asked, carried))
    assert sum(row[3] is not None and row[3] > 1 for row in want) > 5
    assert_same_rows(got.collect(), want, "suggestions")


def test_empty_tables(spark):
    searched = spark.createDataFrame([], "facet string, value string")
    carried = spark.createDataFrame([], "facet string, value string, films bigint")
    assert suggestions.suggest(searched, carried).collect() == []
    one = spark.createDataFrame([("cast", "Ann Lee")], searched.schema)
    assert [tuple(row) for row in suggestions.suggest(one, carried).collect()] == [("cast", "Ann Lee", None, None, None)]
