"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

The rows of a source are the leaves of its tree, in the order of their keys; three
neighbours make a node.  The sources' roots are in turn the leaves of one more tree.

*Builders* each take an aligned stretch of leaves, a whole subtree, and append its
nodes to a log in the order in which they are completed: postorder.  A node's place
in the log then follows from the sizes of the subtrees before it, so the siblings
that prove a leaf are read by position and no links are stored.  The builders'
roots are the leaves of the next pass, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinesift.llm.running import in_runs
from cinesift.operators.ids import ranked_ids
from cinesift.session import store

ARITY = 3
#: Levels of the subtree that one builder makes, of 729 leaves.
BUILDER_LEVELS = 6
#: Characters of a digest.
_HEX = 64


def encoded(value: Column | str) -> Column:
    """A value as its UTF-8 byte count, a colon and itself, or ``-`` for a null."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column | str) -> Column:
    """The digest of a row's values; no two rows of unlike values encode alike."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def append_nodes(leaves: list[str], tall: int) -> list[str]:
    """All nodes of a subtree of ``tall`` levels in the order of their completion."""
    log, open_runs = [], [[] for _ in range(tall + 1)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for level in range(tall):
            open_runs[level].append(node)
            if len(open_runs[level]) < ARITY and number < len(leaves):
                break
            node = digest("".join(open_runs[level]))
            open_runs[level] = []
            log.append(node)
    return log


def position(last: int, level: int) -> int:
    """Where the log holds the node of a level whose last leaf is ``last``."""
    place = level
    while last:
        place += last
        last //= ARITY
    return place


def siblings(at: int, leaves: int, tall: int) -> Iterator[tuple[int, list[int]]]:
    """Per level, a leaf's slot in its run of nodes and the log positions of the run's others."""
    span = 1
    for level in range(tall):
        own, count = at // span, -(-leaves // span)
        first = own - own % ARITY
        run = range(first, min(first + ARITY, count))
        yield own - first, [position(min((n + 1) * span, leaves) - 1, level) for n in run if n != own]
        span *= ARITY


def path(log: str, at: int, leaves: int, tall: int) -> tuple[str, str]:
    """A leaf's ``slots``, two digits a level (its slot, its siblings), and its siblings' digests."""
    slots, others = [], []
    for slot, places in siblings(at, leaves, tall):
        slots.append(f"{slot}{len(places)}")
        others += [log[_HEX * p : _HEX * (p + 1)] for p in places]
    return "".join(slots), "".join(others)


def fold(node: str, slots: str, others: str) -> str:
    """The root that a leaf and its siblings give."""
    at = 0
    for slot, count in zip(slots[::2], slots[1::2]):
        own, end = at + _HEX * int(slot), at + _HEX * int(count)
        node = digest(others[at:own] + node + others[own:end])
        at = end
    return node


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], size: int) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held)], names)


def _by_builder(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "index")


@dataclass(frozen=True)
class Builders:
    """Builds trees in passes, each builder making a subtree of ``tall`` levels.

    A tree's ``size`` is its number of leaves in a pass; it is complete in the pass
    in which one builder holds them all.
    """

    tall: int = BUILDER_LEVELS

    @property
    def leaves(self) -> int:
        return ARITY**self.tall

    def levels(self, size: int) -> int:
        """Levels that a builder adds to a tree: as many as it can, or up to the root."""
        return next((n for n in range(self.tall) if ARITY**n >= size), self.tall)

    def held(self, size: int, block: int) -> int:
        """Leaves of a tree that belong to one of its builders."""
        return min(self.leaves, size - block * self.leaves)

    def _logs(self, leaves: DataFrame) -> DataFrame:
        """``(tree, block, size, nodes)``: each builder's log, from (tree, index, size, digest) leaves."""

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            logs = (
                (tree, block, size, "".join(append_nodes([row[4] for row in own], self.levels(size))))
                for (tree, block, size), own in groupby(_rows(batches), key=lambda row: row[:3])
            )
            return _batches(logs, ["tree", "block", "size", "nodes"], 100)

        block = F.floor(F.col("index") / self.leaves).alias("block")
        return _by_builder(leaves.select("tree", block, "size", "index", "digest")).mapInArrow(
            build, "tree long, block long, size long, nodes string"
        )

    def grow(self, leaves: DataFrame) -> list[DataFrame]:
        """The logs of every pass, the lowest first."""
        passes = []
        while True:
            passes.append(store(self._logs(leaves)))
            higher = passes[-1].where(F.col("size") > self.leaves)
            if not higher.head(1):
                return passes
            leaves = higher.select(
                "tree",
                F.col("block").alias("index"),
                F.ceil(F.col("size") / self.leaves).alias("size"),
                F.right("nodes", F.lit(_HEX)).alias("digest"),
            )

    def roots(self, passes: list[DataFrame]) -> DataFrame:
        """``(tree, digest)`` of every tree."""
        tops = reduce(DataFrame.unionByName, (logs.where(F.col("size") <= self.leaves) for logs in passes))
        return tops.select("tree", F.right("nodes", F.lit(_HEX)).alias("digest"))

    def leaf_paths(self, logs: DataFrame) -> DataFrame:
        """``(tree, block, top, slots, others)`` of every leaf in logs; ``block`` is the leaf's index."""

        def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def found() -> Iterator[tuple]:
                for tree, block, size, nodes, top, slots, others in _rows(batches):
                    many, tall = self.held(size, block), self.levels(size)
                    for at in range(many):
                        own_slots, own = path(nodes, at, many, tall)
                        yield tree, block * self.leaves + at, top, own_slots + slots, own + others

            return _batches(found(), ["tree", "block", "top", "slots", "others"], 1000)

        return logs.select("tree", "block", "size", "nodes", "top", "slots", "others").mapInArrow(
            climb, "tree long, block long, top string, slots string, others string"
        )

    def descend(self, passes: list[DataFrame], above: DataFrame) -> DataFrame:
        """The lowest logs with the path from each builder's root to the end of ``above``.

        ``above`` holds (tree, top, slots, others), the path that goes on from each tree's root.
        """
        logs = None
        for own in reversed(passes):
            complete = own.where(F.col("size") <= self.leaves).join(above, "tree")
            if logs is not None:
                parts = own.where(F.col("size") > self.leaves)
                complete = complete.unionByName(parts.join(self.leaf_paths(logs), ["tree", "block"]))
            logs = complete
        return logs


def prove(
    rows: DataFrame, key: str, source: str, leaf: Column, shown: Column | None = None, builders: Builders = Builders()
) -> DataFrame:
    """Every row's ``leaf``, its source's ``subroot``, the ``root``, its proof and the root it folds to.

    The trees are built from ``leaf``.  ``shown`` is the digest of the row as it is
    found now, by default the same: ``folded_root`` comes from it and the row's
    siblings, and ``verified`` says whether that is the root.  ``proof_sha256`` is
    the digest of the siblings, from the lowest level up.

    A null source is a source of its own, and the first.  Rows that share a key are
    ordered by their digests.  No rows give an empty result.
    """
    leaves = store(
        rows.select(
            F.col(key).alias("key"),
            F.col(source).cast("string").alias("source"),
            leaf.alias("digest"),
            (leaf if shown is None else shown).alias("shown"),
        )
    )
    placed, runs = in_runs(leaves, "source", ["key", "digest", "shown"], F.lit(1))
    runs = store(runs)
    named = ranked_ids(runs.where("before = 0").select(F.col("source").alias("name")), "name", "tree")
    runs = runs.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "run", "before", "tree", F.col("total").alias("size")
    )
    numbered = store(
        placed.join(runs, "run").select(
            "tree", "size", (F.col("before") + F.col("upto") - 1).alias("index"), "key", "digest", "shown"
        )
    )
    passes = builders.grow(numbered)
    subroots = store(builders.roots(passes))
    sources = builders.grow(
        subroots.select(
            F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
            F.lit(subroots.count()).cast("long").alias("size"), "digest",
        )
    )
    top = builders.roots(sources).first()
    root = top["digest"] if top else ""
    start = sources[-1].select("tree").distinct().select(
        "tree", *(F.lit("").alias(name) for name in ("top", "slots", "others"))
    )
    upward = builders.leaf_paths(builders.descend(sources, start)).drop("tree", "top").withColumnRenamed("block", "tree")
    logs = builders.descend(passes, upward.join(subroots.withColumnRenamed("digest", "top"), "tree"))

    kind = rows.schema[key]
    asked = numbered.withColumn("block", F.floor(F.col("index") / builders.leaves))
    # A builder's log comes before its leaves.
    met = _by_builder(
        asked.unionByName(logs.withColumn("index", F.lit(-1).cast("long")), allowMissingColumns=True)
    ).select("tree", "block", "size", "index", "key", "digest", "shown", "nodes", "top", "slots", "others")
    result = StructType.fromDDL(
        "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
    result = StructType([kind, *result.fields])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for (_, block, size), own in groupby(_rows(batches), key=lambda row: row[:3]):
                *_, nodes, subroot, slots, others = next(own)
                many, tall = builders.held(size, block), builders.levels(size)
                for _, _, _, index, row_key, digest_, now, *_ in own:
                    own_slots, beside = path(nodes, index - block * builders.leaves, many, tall)
                    folded = fold(now, own_slots + slots, beside + others)
                    proof = digest(beside + others)
                    yield row_key, digest_, subroot, root, proof, folded, folded == root

        return _batches(found(), result.names, 5000)

    return met.mapInArrow(check, result)
