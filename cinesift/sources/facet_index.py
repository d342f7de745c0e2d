"""A stored index from facet values to films, so that a search reads few files.

The index has two parts.  ``values`` lists the films that carry each value of each list
facet, partitioned by facet and a bucket of the value; a search reads the buckets of the
values it asks for.  ``films`` holds the films themselves in blocks of ids; joining them
with the films found reads only blocks that hold any, where Spark can tell in time.
A search whose list facets are all absent reads ``films`` alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinesift.operators.facets import LIST_FACETS, FacetQuery, facet_entries, predicate

DEFAULT_BUCKETS = 64
DEFAULT_FILMS_PER_BLOCK = 1_000_000

_VALUES = "value string, id bigint, block bigint, buckets int, facet string, bucket int"


def _bucket(value: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(value), buckets.cast("long")).cast("int")


def write_index(
    films: DataFrame,
    path: str,
    buckets: int = DEFAULT_BUCKETS,
    films_per_block: int = DEFAULT_FILMS_PER_BLOCK,
) -> None:
    """Write the index of ``films`` to ``path``, a new folder.

    ``buckets`` is the number of partitions of each facet; it is stored with them, so readers
    need not know it.  Rebalancing splits a bucket with a very common value over several files.
    """
    block = F.floor(F.col("id") / films_per_block).cast("long").alias("block")
    count = F.lit(buckets)
    entries = facet_entries(films, "id").select("*", block, count.alias("buckets"))
    entries = entries.withColumn("bucket", _bucket(F.col("value"), count)).hint("rebalance", "facet", "bucket")
    # Sorted values let a reader skip most of a bucket's row groups.
    placed = entries.sortWithinPartitions("facet", "bucket", "value")
    placed.write.partitionBy("buckets", "facet", "bucket").parquet(f"{path}/values")
    films.select("*", block).hint("rebalance", "block").write.partitionBy("block").parquet(f"{path}/films")


def _asks(column: str, values: Sequence[str]) -> Column:
    """Index rows of ``values``; all but the last condition choose partitions."""
    buckets = reduce(or_, (F.col("bucket") == _bucket(F.lit(value), F.col("buckets")) for value in values))
    return (F.col("facet") == column) & buckets & F.col("value").isin(list(values))


def search(spark: SparkSession, path: str, films_schema: StructType, query: FacetQuery) -> DataFrame:
    """Films meeting every facet of ``query``, the same rows as a filter over all films."""
    films = spark.read.schema(StructType([*films_schema.fields]).add("block", "long")).parquet(f"{path}/films")
    lists = {facet: getattr(query, facet) for facet in LIST_FACETS if getattr(query, facet)}
    films = films.where(predicate(replace(query, **dict.fromkeys(lists))))
    if lists:
        asked = reduce(or_, (_asks(LIST_FACETS[facet], values) for facet, values in lists.items()))
        found = spark.read.schema(_VALUES).parquet(f"{path}/values").where(asked).groupBy("id", "block")
        met = found.agg(F.size(F.collect_set("facet")).alias("met")).where(F.col("met") == len(lists))
        films = films.join(met, ["id", "block"], "left_semi")
    return films.select(films_schema.names)
