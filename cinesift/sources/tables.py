"""Parquet and JSON sinks and scans for catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table to ``path``, a new folder."""
    df.write.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a whole Parquet folder, optionally with an explicit schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write JSON Lines to ``path``, a new folder; NULL fields are written as null."""
    df.write.option("ignoreNullFields", False).json(path)


def json_record(columns: list[str]) -> F.Column:
    """One JSON object per row over ``columns``, in that order.

    Dates render as ``yyyy-MM-dd``, NULLs as ``null`` and strings are
    escaped, which is what a service returning rows as records needs.
    """
    return F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in columns]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
