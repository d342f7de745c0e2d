"""CSV files whose quoted fields hold line breaks, read by many tasks.

A line says nothing about whether it begins a record or goes on within a quoted
field; that depends on all quotes before it.  So every task counts the quotes of its
stretch of a file, a running sum over the stretches (one row each) tells how each of
them begins, and from there every line knows its record.  Only records of several
lines are put together in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.session import store

_CSV = {"quote": '"', "escape": '"'}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its place and whether its quotes are odd in number; stored, since splits may change."""
    value = F.col("value")
    quotes = F.char_length(value) - F.char_length(F.replace(value, F.lit('"'), F.lit("")))
    return store(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("place"),
            (quotes % 2).alias("odd"),
            value,
        )
    )


def _before(column: str, window: Window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def records(spark: SparkSession, path: str) -> DataFrame:
    """``(file_no, record, text)`` of every record, headers included.

    ``record`` counts all records from 0, files in the order of their names, and
    ``file_no`` the files from 1.  Blank lines between records are left out.  A file
    that ends within a quoted field is an error.
    """
    lines = _lines(spark, path)
    stretches = lines.groupBy("file", "part").agg(F.sum("odd").alias("odd"))
    of_file = Window.partitionBy("file").orderBy("part")
    opened = stretches.select("file", "part", "odd", _before("odd", of_file).alias("carried"))
    opened = store(opened)
    broken = opened.groupBy("file").agg((F.sum("odd") % 2).alias("open")).where("open = 1").first()
    if broken:
        raise ValueError(f"{broken['file']} ends within a quoted field")

    own = Window.partitionBy("file", "part").orderBy("place")
    inside = (F.col("carried") + _before("line_odd", own)) % 2 == 1
    placed = (
        lines.withColumnRenamed("odd", "line_odd")
        .join(opened.select("file", "part", "carried"), ["file", "part"])
        .withColumn("inside", inside)
        .where(F.col("inside") | ~F.col("value").isin("", "\r"))
        .withColumn("begins", (~F.col("inside")).cast("int"))
    )
    placed = placed.withColumn("begun", F.sum("begins").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    # One row for each stretch, so that a window over all of them is small.
    counts = placed.groupBy("file", "part").agg(F.sum("begins").alias("begins"))
    in_order = Window.orderBy("file", "part")
    starts = counts.select(
        "file", "part", _before("begins", in_order).alias("earlier"), F.dense_rank().over(Window.orderBy("file")).alias("file_no")
    )
    numbered = placed.join(starts, ["file", "part"]).withColumn("record", F.col("earlier") + F.col("begun") - 1)
    whole = ~F.col("inside") & (F.col("line_odd") == 0)
    single = numbered.where(whole).select("file_no", "record", F.col("value").alias("text"))
    parts = F.array_sort(F.collect_list(F.struct("part", "place", "value")))
    joined = numbered.where(~whole).groupBy("file_no", "record").agg(F.array_join(parts["value"], "\n").alias("text"))
    return single.unionByName(joined).withColumn("text", F.regexp_replace("text", r"\r\z", ""))


def read_csv(spark: SparkSession, path: str, number: str) -> DataFrame:
    """The rows of all files as text columns, with ``number``: a row's place in the whole export, from 0.

    Each file begins with a header, which may name the columns in an order of its own.
    Columns that a file lacks are null in its rows.  Empty fields are null.
    """
    found = store(records(spark, path))
    heads = store(found.groupBy("file_no").agg(F.min_by("text", "record").alias("head"), F.min("record").alias("record")))
    # Headers are lines of names: one for each file.
    widest = heads.agg(F.max(F.regexp_count("head", F.lit(","))).alias("n")).first()["n"]
    if widest is None:
        raise ValueError(f"{path} holds no header")
    places = [f"_{n}" for n in range(widest + 1)]
    kind = ", ".join(f"{place} string" for place in places)

    def fields(text: str) -> Column:
        row = F.from_csv(text, kind, _CSV)
        return F.array(*(row[place] for place in places))

    heads = store(heads.select("file_no", "record", fields("head").alias("names")))
    names = [r["name"] for r in heads.select(F.explode("names").alias("name")).distinct().collect() if r["name"]]
    names = [name for name in names if name != number]
    # Each name is looked up once for a file, not in every row; where the header lacks it, its place is null.
    at = [(F.nullif(F.array_position("names", F.lit(name)), F.lit(0)) - 1).cast("int").alias(f"at_{n}") for n, name in enumerate(names)]
    rows = found.join(heads.select("record"), "record", "left_anti").join(heads.select("file_no", *at), "file_no")
    split = rows.withColumns({number: F.col("record") - F.col("file_no"), "fields": fields("text")})
    return split.select(number, *(F.nullif(F.get("fields", F.col(f"at_{n}")), F.lit("")).alias(name) for n, name in enumerate(names)))
