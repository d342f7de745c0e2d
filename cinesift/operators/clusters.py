"""Connected components of an undirected graph given as an edge table.

The graph is rewired until every component is a star around its smallest id.
Each round has two steps.  The *large star* points all larger neighbours of a
node to the smallest id around it; the *small star* does the same for the node
and its smaller neighbours.  Neither step adds edges, and chains shrink by a
factor with every round instead of by one hop.

Each round is written as a table and read back: the plan and its size estimate
start afresh, and a lost executor repeats only the current round.  The loop ends
when a round leaves the edges as they were; only an edge count and a checksum
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import store


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b") -> DataFrame:
    """``(id, cluster_id)`` for every node on an edge; ``cluster_id`` is the smallest id.

    Edges from a node to itself and edges with a null end are ignored.
    """
    ends = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")
    )
    links = store(ends.where(F.col("u") > F.col("v")).distinct())
    before = None
    while (state := _state(links)) != before:
        before = state
        links = store(_small_star(_large_star(links)))
    roots = links.select(F.col("v").alias("id")).distinct().withColumn("cluster_id", F.col("id"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("cluster_id")).unionByName(roots)


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Edge count and an order-free checksum of the edges."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the smallest id among the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    larger = both.where(F.col("v") > F.col("u")).join(lowest, "u")
    return larger.select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours to the smallest of them; ``u`` exceeds ``v``."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(lowest, "u").where(F.col("v") > F.col("low"))
    return (
        moved.select(F.col("v").alias("u"), F.col("low").alias("v"))
        .unionByName(lowest.withColumnRenamed("low", "v"))
        .distinct()
    )
