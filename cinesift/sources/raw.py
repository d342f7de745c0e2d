"""Readers for the raw catalogue export.

The export carries nine catalogue columns as text plus an ordering key
(``line_no``), which a plain CSV export may lack.  Columns are found by name in any order, every value stays
the exact raw text, and anything else in the export is dropped.  A missing
catalogue column is an error rather than a column of NULLs, because a
renamed upstream field would otherwise silently empty a whole attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.ids import ranked_ids

# The catalogue columns of a raw export, in the order the films table uses.
RAW_COLUMNS = [
    "title",
    "director",
    "cast",
    "country",
    "release_year",
    "adult",
    "duration",
    "genres",
    "description",
]


def select_raw(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Keep ``key`` and the nine catalogue columns, by name, all as text."""
    present = set(df.columns)
    missing = [c for c in [key, *RAW_COLUMNS] if c not in present]
    if missing:
        raise ValueError(f"raw export lacks column(s): {', '.join(missing)}")
    return df.select(
        F.col(key).cast("long").alias(key),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in RAW_COLUMNS],
    )


def read_film_rows(spark: SparkSession, path: str, key: str = "line_no") -> DataFrame:
    """Read a Parquet export of the catalogue."""
    return select_raw(spark.read.parquet(path), key)


def read_raw_csv(
    spark: SparkSession, path: str, key: str = "line_no", **options: object
) -> DataFrame:
    """Read a CSV export with a header, every field as text; empty fields are NULL.

    Type inference is off so values such as ``007`` or ``2019.0`` keep their
    text.  Where the export has no ``key`` column, records get their position in
    the whole export, files ordered by name.  ``options`` pass through to the CSV
    reader; use ``multiLine=True`` for files whose quoted fields hold newlines
    (``multiLine`` stops a file from being split, so it stays opt-in).
    """
    settings = {
        "header": True,
        "inferSchema": False,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **options,
    }
    table = spark.read.options(**settings).csv(path)
    if key not in table.columns:
        table = in_file_order(table, key)
    raw = select_raw(table, key)
    return raw.select(key, *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in RAW_COLUMNS])


def in_file_order(table: DataFrame, key: str) -> DataFrame:
    """Number the rows of a file scan from 0, by file name and place in the file."""
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        # Grows along each task's rows, and a block is read by one task.
        F.monotonically_increasing_id().alias("row"),
    )
    return ranked_ids(table.select("*", place.alias("__place")), "__place", key).drop("__place")
