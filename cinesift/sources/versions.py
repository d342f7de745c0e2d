"""Tables that are replaced as a whole and stay readable meanwhile.

A table is a folder with one subfolder for each version and a log that names the
current one.  A new version is written in full before the log names it, so readers
see the earlier copy until the new one is complete, and a run that stops midway
leaves no more than an unnamed folder.  A DataFrame read from an earlier version
stays valid, since replacing a table deletes nothing; ``superseded`` lists what may
be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "number long, version string, rows long"


def _log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_LOG).json(f"{table}/log")


def _note(spark: SparkSession, table: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").json(f"{table}/log")


def replace(spark: SparkSession, table: str, write: Callable[[str], int | None]) -> str:
    """Write a new version with ``write`` and make it the current one; returns its path.

    ``write`` gets the path of the new version, a folder that doesn't exist yet, and
    returns the number of rows it wrote, or None.  If it fails, the table stays as it
    was.  Of two replacements at once, one ends up as the current version.
    """
    table = table.rstrip("/")
    version = uuid.uuid4().hex
    rows = write(f"{table}/{version}")
    _note(spark, table, [])  # so that a new table has a log to read
    last = _log(spark, table).agg(F.max("number")).first()[0] or 0
    _note(spark, table, [(last + 1, version, rows)])
    return f"{table}/{version}"


def _newest(spark: SparkSession, table: str) -> tuple[str, int | None]:
    newest = _log(spark, table).agg(F.max(F.struct("number", "version", "rows")).alias("v")).first()["v"]
    if newest is None:
        raise ValueError(f"{table} has no complete version")
    return newest["version"], newest["rows"]


def current(spark: SparkSession, table: str) -> str:
    """The path of the current version."""
    table = table.rstrip("/")
    return f"{table}/{_newest(spark, table)[0]}"


def row_count(spark: SparkSession, table: str) -> int | None:
    """Rows of the current version as reported when it was written."""
    return _newest(spark, table.rstrip("/"))[1]


def superseded(spark: SparkSession, table: str) -> DataFrame:
    """``(path)`` of the earlier versions, which nothing needs once their readers are done."""
    table = table.rstrip("/")
    earlier = _log(spark, table).where(F.col("version") != _newest(spark, table)[0])
    return earlier.select(F.concat(F.lit(f"{table}/"), "version").alias("path"))
