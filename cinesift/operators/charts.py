"""Daily charts of the most requested films, each with its rank of the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.operators.similarity_log import distinct_requests, well_formed
from cinesift.session import store

CHART_SIZE = 10


def daily_counts(films: DataFrame, requests: DataFrame) -> DataFrame:
    """``(day, id, requests)``: distinct requests for existing films by the day they were made."""
    # Dates and numbers, unlike texts, are told apart by hashing, without a sort.
    film = F.when(well_formed(F.col("film_id")), F.col("film_id").try_cast("long")).alias("id")
    named = distinct_requests(requests.select("request_id", F.to_date("requested_at").alias("day"), film))
    counts = named.where(F.col("id").isNotNull()).groupBy("day", "id").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(films.select("id"), "id", "left_semi").select("day", "id", "requests")


def _order() -> Column:
    """Sorts a day's films: the most requests first, then the smaller id."""
    return F.struct((-F.col("requests")).alias("fewer"), F.col("id").alias("id"))


def charts(counts: DataFrame, films: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """``(day, rank, id, title, requests, previous_rank)``: the ``size`` most requested films of each day.

    ``counts`` may hold several rows for a film and day, which add up.  Ranks of the day
    before are among all films requested then: for each of the few films charted, the films
    ahead of it are counted, so no task has to sort a whole day.
    """
    totals = store(counts.groupBy("day", "id").agg(F.sum("requests").alias("requests")))
    place = F.row_number().over(Window.partitionBy("day").orderBy(_order()))
    top = store(totals.withColumn("rank", place).where(F.col("rank") <= size))

    # At most ``size`` films for each day, in one row, whatever the number of requests.
    day_before = top.select(F.date_sub("day", 1).alias("day"), "id").join(totals, ["day", "id"])
    charted = day_before.groupBy("day").agg(F.array_sort(F.collect_list(_order())).alias("charted"))
    ahead = [F.count_if(_order() < F.get("charted", F.lit(i))).alias(f"n{i}") for i in range(size)]
    counted = totals.join(F.broadcast(charted), "day").groupBy("day", "charted").agg(*ahead)
    numbers = F.array(*[f"n{i}" for i in range(size)])
    ranks = F.transform("charted", lambda film, i: F.struct(film["id"].alias("id"), F.get(numbers, i).alias("n")))
    previous = counted.select(F.date_add("day", 1).alias("day"), F.explode(ranks).alias("r")).select(
        "day", "r.id", (F.col("r.n") + 1).cast("int").alias("previous_rank")
    )
    titled = films.select("id", "title").join(F.broadcast(top), "id")
    return titled.join(previous, ["day", "id"], "left").select(
        "day", "rank", "id", "title", "requests", "previous_rank"
    )
