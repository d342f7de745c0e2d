"""What a searched value that no film carries most likely meant.

Two values are compared in lower case and without outer whitespace, by the fewest
single characters to insert, delete or replace.  A searched value of n characters
may differ from a catalogue value in fewer than n / 5 of them.  Cut into one piece
more than the edits allowed, it therefore has a piece that no edit touches, which the
catalogue value holds too, moved by no more places than there are edits.  Only values
that share such a piece are joined and measured, so nothing is paired with everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.tokens import strip_unicode
from cinesift.operators.skew import salted_join
from cinesift.session import store

#: A value may have one edit for each so many characters, less than that in all.
CHARACTERS_PER_EDIT = 5
#: Pieces of values longer than CHARACTERS_PER_EDIT have one of these lengths.
PIECE_LENGTHS = (3, 4, 5)


def _piece(text: Column, start: Column, length: Column) -> Column:
    """``length`` characters of ``text`` from the zero-based ``start``, with their place."""
    return F.struct(F.substr(text, start + 1, length).alias("piece"), start.alias("place"))


def _searched_pieces(searched: DataFrame) -> DataFrame:
    """Each searched value's pieces, at every place where a value within its edits may hold them."""
    text, length, edits = F.col("text"), F.length("text"), F.col("edits")

    def cut(i: Column) -> Column:
        return F.floor(i * length / (edits + 1)).cast("int")

    pieces = F.transform(F.sequence(F.lit(0), edits), lambda i: _piece(text, cut(i), cut(i + 1) - cut(i)))
    places = F.explode(F.sequence(F.greatest(F.col("p.place") - edits, F.lit(0)), F.col("p.place") + edits))
    return (
        searched.withColumn("p", F.explode(pieces))
        .select("facet", "value", "text", "edits", F.col("p.piece").alias("piece"), places.alias("place"))
    )


def _carried_pieces(carried: DataFrame) -> DataFrame:
    """Every piece that a searched value could share with each catalogue value."""
    text, length = F.col("text"), F.length("text")

    def run(size: int) -> Column:
        starts = F.sequence(F.lit(0), length - size)
        return F.when(length >= size, F.transform(starts, lambda start: _piece(text, start, F.lit(size))))

    whole = F.when(length < min(PIECE_LENGTHS), F.array(_piece(text, F.lit(0), length)))
    pieces = F.flatten(F.array_compact(F.array(*map(run, PIECE_LENGTHS), whole)))
    return carried.withColumn("p", F.explode(pieces)).select(
        "facet", F.col("value").alias("suggestion"), F.col("text").alias("meant"), "films", "p.piece", "p.place"
    )


def suggest(searched: DataFrame, carried: DataFrame) -> DataFrame:
    """``(facet, value, suggestion, distance, films)``, one row per searched value.

    ``searched`` has distinct ``facet`` and ``value``; ``carried`` has the catalogue's
    values and the number of ``films`` with each.  The nearest value is suggested, of
    several the one on more films, then the smaller by code point.  Values that resemble
    nothing, and blank ones, get nulls.
    """
    text = strip_unicode(F.lower("value")).alias("text")
    edits = F.floor((F.length("text") - 1) / CHARACTERS_PER_EDIT).cast("int")
    asked = store(searched.select("facet", "value", text).withColumn("edits", edits))
    known = carried.select("facet", "value", "films", text).where(F.length("text") > 0)
    left = store(_carried_pieces(store(known)))
    right = store(_searched_pieces(asked.where(F.length("text") > 0)))
    near = salted_join(left, right, ["facet", "piece", "place"], "suggestion", "value")
    near = near.where(F.abs(F.length("meant") - F.length("text")) <= F.col("edits"))
    measured = near.withColumn("distance", F.levenshtein("meant", "text")).where("distance <= edits")
    order = F.struct("distance", (-F.col("films")).alias("fewer"), "suggestion", "films")
    best = measured.groupBy("facet", "value").agg(F.min(order).alias("best"))
    return asked.join(best, ["facet", "value"], "left").select(
        "facet", "value", "best.suggestion", "best.distance", "best.films"
    )
