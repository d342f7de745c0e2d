"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, and starts over when it is
through.  A document's virtual finish time is the number of words its source has
sent by then, divided by the source's target.  Taken in the order of these times,
all sources advance in proportion to their targets, so wherever the stream is cut
the mix is right.  It is cut at the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.running import in_runs
from cinesift.operators.ids import ranked_ids
from cinesift.session import store

#: Weights of the sources in their order, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a document may be taken.
MOST_COPIES = 3


def word_count(text: Column | str) -> Column:
    """Words of a whole text, between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most: int = MOST_COPIES
) -> DataFrame:
    """``target`` added to (source, total) rows, one for each source.

    The budget is ``share`` of all sizes.  It is divided by weight, in the order of
    the sources' names with null last; where a target exceeds ``most`` times its
    source, the excess goes to the others by weight until none exceeds.
    """
    named = sizes.withColumn("name_order", F.struct(F.col("source").isNull(), "source"))
    numbered = ranked_ids(named, "name_order", "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    queues = store(numbered.select("source", "total", weight.alias("weight"), (F.col("total") * most).alias("top")))
    rate = 0.0  # words for each unit of weight
    while True:
        full = F.col("top") <= F.lit(rate) * F.col("weight")
        left = queues.agg(
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
            F.sum(F.when(full, F.col("top"))).alias("given"),
            F.sum("total").alias("total"),
        ).first()
        if not left["weight"]:
            break
        before, rate = rate, (share * left["total"] - (left["given"] or 0)) / left["weight"]
        if rate <= before:
            break
    fair = F.least(F.col("top").cast("double"), F.lit(rate) * F.col("weight"))
    return queues.select("source", F.coalesce(fair, F.lit(0.0)).alias("target"))


def mix(
    docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source", seed: int = 7,
    weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most: int = MOST_COPIES,
) -> DataFrame:
    """``(key, size, source_size, target, copies, finish)`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document, ``finish`` when it does so
    first; later copies follow after each whole turn of the source.  Documents
    without words are never taken.  The result depends on the rows and the seed
    alone.  Rows that share a key are documents of their own.
    """
    queued = store(
        docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), size.alias("size"))
    ).withColumn("drawn", F.xxhash64("key", F.lit(seed)))
    placed, runs = in_runs(queued, "source", ["drawn", "key", "size"], F.col("size"))
    runs = store(runs)
    sizes = runs.where("before = 0").groupBy("source").agg(F.max("total").alias("total"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "name")
    runs = runs.join(targets, F.col("source").eqNullSafe(F.col("name"))).select("run", "before", "total", "target")
    sent = F.col("before") + F.col("upto")
    timed = store(
        placed.join(runs, "run").select("key", "size", "total", "target", sent.alias("sent"))
    )

    def finish(turn: Column) -> Column:
        return (F.col("sent") + turn * F.col("total")) / F.col("target")

    turns = F.least(F.floor(F.col("target") / F.col("total")), F.lit(most - 1))
    stream = timed.where("size > 0 AND target > 0").select(
        "size", F.lit(0).alias("all"), "sent", "total", "target", F.explode(F.sequence(F.lit(0), turns.cast("int"))).alias("turn")
    )
    stream = stream.select("all", "size", finish(F.col("turn")).alias("finish"))
    in_order, parts = in_runs(stream, "all", ["finish"], F.col("size"))
    budget = int(share * (timed.agg(F.sum("size").alias("words")).first()["words"] or 0))
    # The first document that the budget has no room for ends the mix.
    over = in_order.join(parts.select("run", "before"), "run").where(F.col("before") + F.col("upto") > budget)
    end = over.agg(F.min("finish").alias("end")).first()["end"]
    taken = F.lit(0)
    for turn in range(most):
        inside = finish(F.lit(turn)) < F.lit(float("inf") if end is None else end)
        taken = taken + F.when((F.lit(turn) <= turns) & inside, 1).otherwise(0)
    able = (F.col("size") > 0) & (F.col("target") > 0)
    return timed.select(
        F.col("key").alias(key),
        "size",
        F.col("total").alias("source_size"),
        "target",
        F.when(able, taken).otherwise(0).alias("copies"),
        F.when(able, finish(F.lit(0))).alias("finish"),
    )


def emit(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: every document of ``docs`` as often as it is taken, in the order of the mix."""
    turn = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    taken = mixed.where("copies > 0").select(
        key, "finish", (F.col("source_size") / F.col("target")).alias("round"), turn.alias("turn")
    )
    when = F.col("finish") + F.col("turn") * F.col("round")
    order = taken.select(key, when.alias("mix_time"))
    return docs.join(order, key).orderBy("mix_time", key)
