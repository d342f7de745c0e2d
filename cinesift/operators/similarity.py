"""Ranking films by similarity to one target film.

The target is one row of the films table (ids are unique), so it is
broadcast and every other film is compared with it in a single map-only
pass: a broadcast nested-loop join against a one-row build side is a
filter with the target's features in scope, not a pair explosion.

Candidates are the films that share at least one *label* with the target:
a split-mode genre token whose slug is not empty.  Sharing a label is part
of the answer, not a shortcut: a film sharing none is never returned,
whatever its score.  An unknown target, or a target with NULL genres,
yields no rows but keeps the full result schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions import scoring
from cinesift.functions.tokens import labels
from cinesift.operators.ids import ranked_ids
from cinesift.operators.ingest import FILMS_COLUMNS

F_ = "f_"  # prefix of a compared film's features
T_ = "t_"  # prefix of the target's features


def features(films: DataFrame, prefix: str = F_, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) plus scoring features and labels."""
    base = [F.col(f"`{c}`") for c in (keep if keep is not None else films.columns)]
    return films.select(
        *base,
        *scoring.feature_columns(prefix),
        labels(F.col("genres")).alias(prefix + "labels"),
    )


def target_features(films: DataFrame, target_id: int) -> DataFrame:
    """The target's id, features and labels, prefixed ``t_``: at most one row."""
    one = films.where(F.col("id") == F.lit(target_id).cast("long"))
    return features(one, T_, keep=[]).withColumn(T_ + "id", F.lit(target_id).cast("long"))


def _with_target(films: DataFrame, target_id: int, condition: Column, keep: list[str]) -> DataFrame:
    target = target_features(films, target_id)
    feats = features(films, F_, keep=keep)
    return feats.join(F.broadcast(target), condition & (F.col("id") != F.col(T_ + "id")), "inner")


def shares_label() -> Column:
    """The candidate rule between a compared film and the target."""
    return F.arrays_overlap(F.col(F_ + "labels"), F.col(T_ + "labels"))


def similar_to(films: DataFrame, target_id: int, threshold: float = 50.0) -> DataFrame:
    """Films sharing a label with the target and scoring at least ``threshold``.

    Ten films columns plus ``similarity``, best first, ties by id.  The
    threshold is inclusive and applies to the unrounded score.
    """
    pairs = _with_target(films, target_id, shares_label(), FILMS_COLUMNS)
    scored = pairs.select(*FILMS_COLUMNS, scoring.similarity(F_, T_).alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(float(threshold))).orderBy(
        F.col("similarity").desc(), F.col("id")
    )


def similar_in_split(films: DataFrame, split: DataFrame, target_id: int, threshold: float = 50.0) -> DataFrame:
    """``similar_to`` from the stored genre split, reading the target's labels only.

    ``split`` holds the films once for each label occurrence, partitioned by ``genre``;
    ``films`` serves to look up the target.  A film that shares several labels with the
    target is scored in the partition of the smallest one.
    """
    target = films.where(F.col("id") == F.lit(target_id).cast("long")).select(labels(F.col("genres")))
    # One film's labels, the partitions to read.
    wanted = next((row[0] for row in target.collect()), None) or []
    own = F.array_intersect(labels(F.col("genres")), F.array(*map(F.lit, wanted)).cast("array<string>"))
    subset = split.where(F.col("genre").isin(wanted) & (F.col("genre") == F.array_min(own)))
    pairs = features(subset, F_, keep=FILMS_COLUMNS).join(
        F.broadcast(target_features(films, target_id)), F.col("id") != F.col(T_ + "id")
    )
    scored = pairs.select(*FILMS_COLUMNS, scoring.similarity(F_, T_).alias("similarity"))
    # A label that a film repeats has as many copies of it.
    matches = scored.where(F.col("similarity") >= F.lit(float(threshold))).dropDuplicates(["id"])
    return matches.orderBy(F.col("similarity").desc(), F.col("id"))


def candidates(films: DataFrame, target_id: int) -> DataFrame:
    """Ids of the films other than the target that share a label with it."""
    return _with_target(films, target_id, shares_label(), ["id"]).select("id")


def components(films: DataFrame, target_id: int) -> DataFrame:
    """The seven unweighted terms between the target and every other film."""
    pairs = _with_target(films, target_id, F.lit(True), ["id"])
    t = scoring.terms(F_, T_)
    return pairs.select(
        "id",
        *[t[field].alias(f"{field}_sim") for field, _ in scoring.WEIGHTS],
    )


def weighted_scores(films: DataFrame, target_id: int) -> DataFrame:
    """The weighted score of every other film, candidate or not, no threshold."""
    pairs = _with_target(films, target_id, F.lit(True), ["id"])
    return pairs.select("id", scoring.similarity(F_, T_).alias("similarity"))


def explained(films: DataFrame, target_id: int, threshold: float = 50.0) -> DataFrame:
    """The matches of ``similar_to`` with their rank and the points each field brought.

    Ranks come from range partitions, so no task holds all matches.
    """
    pairs = _with_target(films, target_id, shares_label(), ["id", "title"])
    terms = scoring.terms(F_, T_)
    points = [
        (F.lit(100.0 * weight) * terms[field]).alias(f"{field}_points")
        for field, weight in scoring.WEIGHTS
    ]
    scored = pairs.select("id", "title", scoring.similarity(F_, T_).alias("similarity"), *points)
    matches = scored.where(F.col("similarity") >= F.lit(float(threshold)))
    best_first = F.struct((-F.col("similarity")).alias("s"), F.col("id").alias("i"))
    ranked = ranked_ids(matches.withColumn("__order", best_first), "__order", "__at")
    return ranked.select(
        (F.col("__at") + 1).cast("int").alias("rank"),
        "id",
        "title",
        "similarity",
        *[
            f"{field}_points"
            for field in ("title", "director", "genres", "cast", "country", "year", "adult")
        ],
    )
