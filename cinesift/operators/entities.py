"""People, countries and genres as numbered entities, linked to the films that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.tokens import strip_unicode
from cinesift.operators.ids import ranked_ids

#: The comma lists of a film and the kind of entity that each names.
ROLES = {"director": "person", "cast": "person", "country": "country", "genres": "genre"}


def named_places(films: DataFrame) -> DataFrame:
    """``(id, role, kind, name, position)`` for each distinct name of each list, from position 1."""
    lists = [
        F.struct(
            F.lit(role).alias("role"),
            F.lit(kind).alias("kind"),
            F.array_distinct(
                F.filter(F.transform(F.split(F.col(f"`{role}`"), ","), strip_unicode), lambda name: name != "")
            ).alias("names"),
        )
        for role, kind in ROLES.items()
    ]
    unfolded = films.select("id", F.explode(F.array(*lists)).alias("list"))
    return unfolded.select(
        "id", "list.role", "list.kind", F.posexplode("list.names").alias("at", "name")
    ).select("id", "role", "kind", "name", (F.col("at") + 1).alias("position"))


def numbered_entities(places: DataFrame) -> DataFrame:
    """``(kind, entity_id, name)``: names in code point order, counted from 0 within each kind."""
    distinct = places.select("kind", "name").distinct().withColumn("place", F.struct("kind", "name"))
    ranked = ranked_ids(distinct, "place", "rank")
    # One row for each kind.
    first = ranked.groupBy("kind").agg(F.min("rank").alias("first"))
    return ranked.join(F.broadcast(first), "kind").select(
        "kind", (F.col("rank") - F.col("first")).alias("entity_id"), "name"
    )
