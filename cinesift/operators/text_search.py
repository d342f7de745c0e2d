"""Finding films by words in their title or description, ranked by BM25."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{Nd}]+"
#: How fast repeated words stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _times(word: str) -> Column:
    return F.size(F.filter("words", lambda own: own == F.lit(word)))


def films_with_words(films: DataFrame, words: Sequence[str]) -> DataFrame:
    """``(id, title, relevance)`` of films holding any of ``words``, the most relevant first.

    Words are runs of letters and digits; whole words match, whatever their case.  The
    films are read twice: for the words' frequencies, one row in all, and for the scores.
    """
    wanted = sorted({word.lower() for word in words})
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    found = F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)
    counted = films.select("id", "title", found.alias("words")).select(
        "id", "title", F.size("words").alias("length"),
        *(_times(word).alias(f"n{i}") for i, word in enumerate(wanted)),
    )
    total = counted.agg(
        F.count(F.lit(1)).alias("films"), F.avg("length").alias("length"),
        *(F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in range(len(wanted))),
    ).first()
    if not wanted or not total["length"]:
        return counted.limit(0).select("id", "title", F.lit(0.0).alias("relevance"))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / total["length"])
    parts = []
    for i in range(len(wanted)):
        films_with = total[f"n{i}"]
        rarity = F.log(F.lit(1 + (total["films"] - films_with + 0.5) / (films_with + 0.5)))
        parts.append(rarity * (SATURATION + 1) * F.col(f"n{i}") / (F.col(f"n{i}") + held_back))
    any_word = reduce(add, (F.col(f"n{i}") for i in range(len(wanted)))) > 0
    scored = counted.where(any_word).select("id", "title", reduce(add, parts).alias("relevance"))
    return scored.orderBy(F.desc("relevance"), "id")
