"""Dense surrogate keys: the zero-based rank of a unique ordering column.

A window ``row_number()`` over the whole table would send every row through
one task.  Instead the rows are range-partitioned on the ordering key and
sorted within partitions, each row gets its position inside its partition,
and a tiny table of per-partition sizes (one row per partition) turns those
positions into global ranks.  The ranged rows are checkpointed first so the
count pass and the numbering pass see exactly the same partitions, even if
an executor is lost in between.

When the key is already dense from zero (checked with one min/max/count
aggregate, which reads a single column), the key itself is the rank and no
shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.session import materialize

_POS = "__pos"
_PART = "__part"
_OFFSET = "__offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in the low 33 bits


def is_dense(df: DataFrame, order_col: str) -> bool:
    """True when ``order_col`` holds exactly 0..n-1 (given that it is unique)."""
    row = df.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if row["n"] == 0:
        return True
    return row["lo"] == 0 and row["hi"] == row["n"] - 1


def assign_dense_ids(
    df: DataFrame, order_col: str, id_col: str = "id", num_ranges: int | None = None
) -> DataFrame:
    """Add ``id_col``: the zero-based rank of the unique ``order_col``.

    The result does not depend on how ``df`` is partitioned.
    """
    if is_dense(df, order_col):
        return df.withColumn(id_col, F.col(order_col).cast("long"))
    return ranked_ids(df, order_col, id_col, num_ranges)


def ranked_ids(
    df: DataFrame, order_col: str, id_col: str = "id", num_ranges: int | None = None
) -> DataFrame:
    """Rank by range partitioning and per-partition offsets (no single-task window)."""
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so a single-task window
    # and a broadcast are safe here.
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = ranged.join(F.broadcast(offsets), part == F.col(_PART))
    return numbered.withColumn(id_col, (F.col(_OFFSET) + local).cast("long")).drop(
        _POS, _PART, _OFFSET
    )
