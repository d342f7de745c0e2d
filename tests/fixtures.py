"""Small hand-made catalogues for edge-case tests.

All names and titles here are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FILMS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("director", StringType()),
        StructField("cast", StringType()),
        StructField("country", StringType()),
        StructField("release_year", DateType()),
        StructField("adult", BooleanType()),
        StructField("durationMins", IntegerType()),
        StructField("genres", StringType()),
        StructField("description", StringType()),
    ]
)


def _y(year):
    return None if year is None else datetime.date(year, 1, 1)


EIGHT_FILMS = [
    (0, "Red River", "Ann Lee", "Bo, Cy", "France", _y(2010), False, 90, "Action, Drama", "a"),
    (1, "Red River", "Ann Lee", "Cy,Bo", "France", _y(2010), False, 120, "Drama,Action", "b"),
    (2, "Red Sky", "Ann Lee, Di Wu", "Bo, Ed", "France, Peru", _y(2015), False, 20, "Action", "c"),
    (3, "Red River", "Ann Lee", "Bo, Cy", "France", _y(2010), False, 110, "Comedy", "d"),
    (4, "red  river", None, None, None, None, None, None, "Drama, Drama", "e"),
    (5, "Blue", "Fay Ko", "Gus", "Peru", _y(1990), True, 111, " Action ,Sci-Fi,", "f"),
    (6, "Grey", "Fay Ko", "Gus", "Peru", _y(2020), None, 60, "SciFi, !!!", "g"),
    (7, "Void", "Hal Ng", "Ivy", "Chad", _y(2021), False, 75, None, "h"),
]


def eight_films(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EIGHT_FILMS, FILMS_SCHEMA)
