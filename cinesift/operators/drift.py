"""Whether two exports have the same mix of values, by chi-squared tests."""

from __future__ import annotations

from math import erfc, exp, lgamma, log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.tokens import split_tokens

COLUMNS = ("release_year", "adult", "durationMins", "country", "genres")
LISTS = ("country", "genres")
REPORT = "column_name string, statistic double, degrees_of_freedom bigint, drifted boolean"


def chi_squared_above(statistic: float, degrees: int) -> float:
    """The probability that a chi-squared variable exceeds ``statistic``, as a finite sum."""
    half = statistic / 2
    if half <= 0 or degrees <= 0:
        return 1.0
    odd = degrees % 2
    powers = [n + odd / 2 for n in range((degrees - odd) // 2)]
    rest = sum(exp(p * log(half) - half - lgamma(p + 1)) for p in powers)
    return min(1.0, rest + (erfc(sqrt(half)) if odd else 0.0))


def _values(column: str) -> Column:
    """A film's values in a column as text; none is one null."""
    own = F.col(f"`{column}`")
    values = F.array_distinct(split_tokens(own)) if column in LISTS else F.array(own.cast("string"))
    return F.when(F.size(values) > 0, values).otherwise(F.array(F.lit(None).cast("string")))


def compare(earlier: DataFrame, newer: DataFrame, least_probability: float = 0.001) -> DataFrame:
    """One row for each column: its statistic, and whether so large a difference is unlikely by chance.

    Films are counted by value before they are shuffled.  A film counts once for each
    distinct label of a list.
    """
    sides = [
        films.select(F.lit(side).alias("newer"), *COLUMNS) for side, films in enumerate((earlier, newer))
    ]
    entries = F.array(
        *(F.struct(F.lit(column).alias("column_name"), _values(column).alias("values")) for column in COLUMNS)
    )
    unfolded = sides[0].unionByName(sides[1]).select("newer", F.explode(entries).alias("e"))
    counts = (
        unfolded.select("newer", "e.column_name", F.explode("e.values").alias("value"))
        .groupBy("column_name", "value")
        .agg(F.count_if(F.col("newer") == 0).alias("n0"), F.count_if(F.col("newer") == 1).alias("n1"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))

    def term(n: str) -> Column:
        expected = (F.col("n0") + F.col("n1")) * F.col(f"all{n}") / (F.col("all0") + F.col("all1"))
        return F.when(expected > 0, (F.col(f"n{n}") - expected) ** 2 / expected).otherwise(0.0)

    tested = counts.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.sum(term("0") + term("1")).alias("statistic"), (F.count(F.lit(1)) - 1).alias("degrees")
    )
    rows = [
        (r["column_name"], r["statistic"], r["degrees"], chi_squared_above(r["statistic"], r["degrees"]) < least_probability)
        if r["degrees"] else (r["column_name"], 0.0, 0, False)
        for r in tested.collect()
    ]
    rows += [(column, 0.0, 0, False) for column in COLUMNS if column not in {row[0] for row in rows}]
    return earlier.sparkSession.createDataFrame(rows, REPORT)
