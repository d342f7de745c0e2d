"""Turning raw export rows into the typed films table.

The films table has ten columns: a dense 64-bit ``id`` (rank of the export's
line number), the text columns unchanged, and three parsed columns:
``release_year`` (a date on 1 January), ``adult`` (boolean) and
``durationMins`` (int).  The declared ``films`` schema is applied by name
at the end, so a reordered or re-cased declaration gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinesift.functions.parsing import parse_duration, parse_flag, parse_year
from cinesift.operators.ids import assign_dense_ids
from cinesift.operators.schema import conform

# Columns of the films table, in table order.
FILMS_COLUMNS = [
    "id",
    "title",
    "director",
    "cast",
    "country",
    "release_year",
    "adult",
    "durationMins",
    "genres",
    "description",
]

# Raw fields that are parsed on import, with the typed column each becomes.
PARSED_FIELDS = {
    "release_year": ("release_year", parse_year),
    "adult": ("adult", parse_flag),
    "duration": ("durationMins", parse_duration),
}


def typed_columns(key: str = "line_no") -> list[F.Column]:
    """The ten films columns computed from a raw row that already has ``id``."""
    return [
        F.col("id"),
        F.col("title"),
        F.col("director"),
        F.col("`cast`"),
        F.col("country"),
        parse_year(F.col("release_year")).alias("release_year"),
        parse_flag(F.col("adult")).alias("adult"),
        parse_duration(F.col("duration")).alias("durationMins"),
        F.col("genres"),
        F.col("description"),
    ]


def import_films(raw: DataFrame, films_schema: StructType, key: str = "line_no") -> DataFrame:
    """Typed films table from raw rows: dense ids, parsed fields, declared schema."""
    with_ids = assign_dense_ids(raw, key)
    return conform(with_ids.select(*typed_columns(key)), films_schema)


def parse_failures(raw: DataFrame, key: str = "line_no") -> DataFrame:
    """Raw values the import could not parse: non-NULL text that became NULL."""
    entries = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("raw_value"),
            parser(F.col(field)).isNull().alias("failed"),
        )
        for field, (_, parser) in PARSED_FIELDS.items()
    ]
    exploded = raw.select(key, F.explode(F.array(*entries)).alias("e"))
    return exploded.where(F.col("e.raw_value").isNotNull() & F.col("e.failed")).select(
        F.col(key), F.col("e.field").alias("field"), F.col("e.raw_value").alias("raw_value")
    )


def repeated_content(raw: DataFrame, content: list[str], key: str = "line_no") -> DataFrame:
    """One row per distinct content: its first ``key`` and the number of copies.

    NULL equals NULL in the comparison.  Map-side partial aggregation keeps
    the shuffle to one row per distinct content per task.
    """
    return raw.groupBy(*[F.col(f"`{c}`") for c in content]).agg(
        F.min(key).alias(key), F.count(F.lit(1)).alias("copies")
    ).select(key, "copies")
