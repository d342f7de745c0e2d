"""Data-quality checks: not-null and uniqueness, run as suites.

A check row is ``(check_id, check_name, column_name, row_count,
unexpected_count, success)``.  ``not_null`` counts rows whose column is
NULL.  ``unique`` counts every row whose non-NULL value appears in two or
more rows (values 1, 2, 2, 2, NULL, NULL give 3); NULLs are ignored.  An
empty table passes.  A report informs and never gates: failed checks do
not fail the job.

All not-null checks of a suite share one aggregate pass; each uniqueness
check is one grouped aggregate with map-side partial counts, so a value
held by a third of the rows costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = [
    "check_id",
    "check_name",
    "column_name",
    "row_count",
    "unexpected_count",
    "success",
]
#: The types of a report's columns, for reading it back.
REPORT_SCHEMA = (
    "check_id bigint, check_name string, column_name string, "
    "row_count bigint, unexpected_count bigint, success boolean"
)


@dataclass(frozen=True)
class Check:
    check_id: int
    check_name: str
    column_name: str


def suite_checks(check_specs: DataFrame, suite_name: str) -> list[Check]:
    """The checks of one suite (a handful of definition rows), by check id."""
    rows = (
        check_specs.where(F.col("suite_name") == suite_name)
        .select("check_id", "check_name", "column_name")
        .orderBy("check_id")
        .collect()
    )
    return [Check(int(r["check_id"]), r["check_name"], r["column_name"]) for r in rows]


def _report(checks: list[Check], by: list[str], total: F.Column, bad: list[F.Column]) -> list[F.Column]:
    """Group columns, then one report row per check from a row of counts."""
    rows = [
        F.struct(
            F.lit(c.check_id).cast("long").alias("check_id"),
            F.lit(c.check_name).alias("check_name"),
            F.lit(c.column_name).alias("column_name"),
            total.cast("long").alias("row_count"),
            n.cast("long").alias("unexpected_count"),
            (n == 0).alias("success"),
        )
        for c, n in zip(checks, bad)
    ]
    return [*(F.col(b) for b in by), F.inline(F.array(*rows))]


def _not_null(table: DataFrame, checks: list[Check], by: list[str]) -> DataFrame:
    # The counts stay in one row until they are unfolded, so the table is read once.
    nulls = [
        F.count_if(F.col(f"`{c.column_name}`").isNull()).alias(f"__bad{i}")
        for i, c in enumerate(checks)
    ]
    counted = table.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), *nulls)
    bad = [F.col(f"__bad{i}") for i in range(len(checks))]
    return counted.select(*_report(checks, by, F.col("__n"), bad))


def _unique(table: DataFrame, check: Check, by: list[str]) -> DataFrame:
    value = F.col(f"`{check.column_name}`").alias("__value")
    per_value = table.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    repeated = F.when(F.col("__value").isNotNull() & (F.col("__n") >= 2), F.col("__n"))
    counted = per_value.groupBy(*by).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum(repeated), F.lit(0)).alias("__bad"),
    )
    return counted.select(*_report([check], by, F.col("__rows"), [F.col("__bad")]))


def not_null(table: DataFrame, column: str) -> DataFrame:
    """One row: rows in ``table`` and rows whose ``column`` is NULL."""
    return _not_null(table, [Check(0, "not_null", column)], []).drop("check_id", "check_name")


def unique(table: DataFrame, column: str) -> DataFrame:
    """One row: rows in ``table`` and rows whose non-NULL value repeats."""
    return _unique(table, Check(0, "unique", column), []).drop("check_id", "check_name")


def run_checks(table: DataFrame, checks: list[Check], by: str | None = None) -> DataFrame:
    """The report of ``checks`` on ``table``, one row per check.

    With ``by``, every value of that column is checked as a table of its own and
    leads its report rows.
    """
    groups = [by] if by else []
    nulls = [c for c in checks if c.check_name == "not_null"]
    parts = [_not_null(table, nulls, groups)] if nulls else []
    for c in checks:
        if c.check_name == "unique":
            parts.append(_unique(table, c, groups))
        elif c.check_name != "not_null":
            raise ValueError(f"unknown check {c.check_name!r} (check {c.check_id})")
    if not parts:
        raise ValueError("the suite has no checks")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(*groups, *REPORT_COLUMNS)
