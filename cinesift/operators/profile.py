"""Value distributions of a table's columns, as a basis for new quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_column(table: DataFrame, column: str) -> DataFrame:
    """One row about ``column``; values are compared by type and shown as text.

    Rows are counted per value first, with map-side partial counts, so a value
    that fills a third of the table is no burden.  Ties for the most frequent
    value go to the smallest.  A column without values has 0 distinct values.
    """
    counts = table.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("minus_n"), value.alias("value"))))
    zero = F.lit(0).cast("long")
    return counts.agg(
        F.lit(column).alias("column_name"),
        F.coalesce(F.sum(n), zero).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), n)), zero).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        top["value"].cast("string").alias("top_value"),
        F.coalesce(-top["minus_n"], zero).alias("top_count"),
    )


def profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``; each reads its own column alone."""
    return reduce(DataFrame.unionByName, [profile_column(table, c) for c in table.columns])
