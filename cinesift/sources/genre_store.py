"""The genre-partitioned layout and the label dictionary on storage.

The split writes one dataset partitioned by the **original** label, so
labels whose slugs collide (``Sci-Fi`` and ``SciFi``) keep separate
directories and no rows are lost; Spark escapes path-unsafe characters in
partition values.  The dictionary of labels and slugs is written as JSON
records sorted by label.

Partition values are read back with an explicit string schema: partition
type inference would turn a label such as ``007`` into the integer 7.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LABEL = "genre"
DICTIONARY_SCHEMA = StructType(
    [StructField("original", StringType()), StructField("clean", StringType())]
)


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write the dictionary to ``path``, a new folder, as JSON records sorted by label."""
    dictionary.select("original", "clean").orderBy("original").write.json(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY_SCHEMA).json(path)


def read_dictionary_array(spark: SparkSession, path: str) -> DataFrame:
    """A dictionary saved as one JSON array, which may span many lines."""
    return spark.read.schema(DICTIONARY_SCHEMA).option("multiLine", True).json(path)


def write_split(rows: DataFrame, path: str) -> None:
    """Write ``rows`` (which carry ``genre``) as the partitioned dataset ``path``, a new folder.

    The rebalance hint lets adaptive execution split a popular label over
    several write tasks instead of funnelling it through one, while still
    grouping each label's rows into few files.
    """
    rows.hint("rebalance", LABEL).write.partitionBy(LABEL).parquet(path)


def split_schema(films_schema: StructType) -> StructType:
    return StructType([*films_schema.fields, StructField(LABEL, StringType())])


def read_split(spark: SparkSession, path: str, films_schema: StructType) -> DataFrame:
    """The whole partitioned dataset, ``genre`` kept as text."""
    return spark.read.schema(split_schema(films_schema)).parquet(path)


def read_labels(
    spark: SparkSession, path: str, films_schema: StructType, labels: Sequence[str]
) -> DataFrame:
    """Only the partitions of ``labels``; the filter prunes directories at planning."""
    return read_split(spark, path, films_schema).where(F.col(LABEL).isin(list(labels)))
