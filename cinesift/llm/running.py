"""Running totals within groups of any size.

The rows are range-partitioned and sorted by group and order, so a large group
spreads over many tasks.  A *run* is what one partition holds of one group.  Sums
within a run need only that run; what stands before it comes from a table with
one row for each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.session import store

_PARTITION_BITS = 33  # monotonically_increasing_id holds the partition above them


def in_runs(rows: DataFrame, group: str, order: list[str], value: Column) -> tuple[DataFrame, DataFrame]:
    """The rows with ``run`` and ``upto``, and the runs with ``group``, ``before`` and ``total``.

    ``upto`` sums ``value`` over the run's rows up to and including the row's own,
    ``before`` over the group's earlier runs and ``total`` over the whole group.
    Null groups are one group.  Join both tables on ``run``.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    placed = store(
        rows.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("run_at", F.monotonically_increasing_id())
        .withColumn("run_part", F.shiftright("run_at", _PARTITION_BITS))
    )
    own = Window.partitionBy("run_part", group)
    rising = own.orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select(
        *rows.columns, F.min("run_at").over(own).alias("run"), F.sum(value).over(rising).alias("upto")
    )
    sizes = placed.groupBy(group, "run_part").agg(F.min("run_at").alias("run"), F.sum(value).alias("size"))
    earlier = Window.partitionBy(group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = sizes.select(
        group,
        "run",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy(group)).alias("total"),
    )
    return summed, runs
