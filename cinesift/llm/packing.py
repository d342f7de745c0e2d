"""Best-fit packing of token pieces into fixed-size training sequences.

Pieces of one length are interchangeable, so the packing is decided on counts:
how many pieces there are of each length.  These are at most ``capacity``
numbers, however many documents there are.  The plan takes the longest length
left and looks for one, two or three lengths that fill the gap exactly; where
none do, the longest length that fits goes in and the smaller gap is tried
again.  Each such combination is used as often as the counts allow at once.

Spark then numbers the pieces within each length and looks every number up in
the plan, which stays small because each of its steps uses up a length.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinesift.llm.bpe import vocabulary
from cinesift.session import checkpoint_root

SEQUENCE_TOKENS = 1024
#: Id that ends each document's tokens.
END_ID = 2
#: Documents whose pieces a task holds before it passes them on.
HELD_DOCS = 1000
#: The compiled encoder fails on much longer runs of white space; texts with such a run take the other one.
LONGEST_SPACE = 10_000

_long_space = re.compile(rf"\s{{{LONGEST_SPACE}}}").search


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)] if n_tokens else []
    return [(at, first if at == 0 else capacity) for at in starts]


def packed_ids(text: str, rank_file: bytes) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit integers."""
    if len(text) >= LONGEST_SPACE and _long_space(text):
        return vocabulary(rank_file).encode(text)
    return np.array(array("I", vocabulary(rank_file).compiled.encode_ordinary(text)), "<u4").tobytes()


def pieces(
    docs: DataFrame,
    rank_file: bytes,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise (doc_id, text) and cut it into pieces of at most ``capacity`` tokens.

    A null text is empty, so its document is the end id alone.  ``ids`` holds a
    piece's tokens as packed little-endian unsigned 32-bit integers, or is null
    with ``keep_ids`` off; ``ids_crc32`` is their checksum.  ``block`` and
    ``place`` number the pieces of one length within a block of rows.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One block is one batch; its name only has to be unlike all others.
            block, seen = uuid.uuid4().hex, [0] * (capacity + 1)
            for at in range(0, len(batch), HELD_DOCS):
                held = batch.slice(at, HELD_DOCS)
                rows, numbers, starts, lengths, sums, parts, places = ([] for _ in range(7))
                for row, text in enumerate(held["text"].to_pylist()):
                    ids = packed_ids(text or "", rank_file) + end
                    for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(length)
                        sums.append(zlib.crc32(own))
                        parts.append(own if keep_ids else None)
                        places.append(seen[length])
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        held["doc_id"].take(pa.array(rows, pa.int64())),
                        pa.array(numbers, pa.int32()),
                        *(pa.array(column, pa.int64()) for column in (starts, lengths, sums)),
                        pa.array(parts, pa.binary()),
                        pa.array([block] * len(rows), pa.string()),
                        pa.array(places, pa.int64()),
                    ],
                    schema.names,
                )

    schema = StructType(
        [docs.schema["doc_id"]]
        + StructType.fromDDL(
            "piece int, start long, length long, ids_crc32 long, ids binary, block string, place long"
        ).fields
    )
    return docs.select("doc_id", "text").mapInArrow(cut_batches, schema)


class PackingPlan:
    """Which slot of which sequence the n-th piece of each length takes.

    Slots are runs of equal use: ``times`` sequences from ``sequence`` on hold a
    piece of ``length`` at ``offset``; the run's first piece has number ``first``.
    """

    def __init__(self, counts: dict[int, int], capacity: int = SEQUENCE_TOKENS):
        left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            left[length] = count
        used = np.zeros_like(left)
        self.sequences = 0
        slots: list[tuple[int, int, int, int]] = []
        for longest in range(capacity, 0, -1):
            while left[longest]:
                taken = _combination(left, longest, capacity)
                lengths, needed = np.unique(taken, return_counts=True)
                times = int((left[lengths] // needed).min())
                offset = 0
                for length in taken:
                    slots.append((length, int(used[length]), self.sequences, offset))
                    used[length] += times
                    offset += length
                left[lengths] -= needed * times
                self.sequences += times
        table = np.array(sorted(slots), np.int64).reshape(-1, 4)
        self.length, self.first, self.sequence, self.offset = table.T

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers within their lengths."""
        scale = int(max(number.max(initial=0), self.first.max(initial=0))) + 1
        keys = self.length * scale + self.first
        at = np.searchsorted(keys, length * scale + number, side="right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def _combination(left: np.ndarray, longest: int, capacity: int) -> list[int]:
    """The lengths of one sequence that begins with ``longest``, under the counts left."""
    taken, gap, free = [longest], capacity - longest, left.copy()
    free[longest] -= 1
    while gap:
        exact = _exact(free, gap)
        if exact:
            return taken + exact
        fitting = np.flatnonzero(free[1 : gap + 1])
        if not len(fitting):
            break
        best = int(fitting[-1]) + 1
        taken.append(best)
        free[best] -= 1
        gap -= best
    return taken


def _exact(free: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths with pieces left that add up to ``gap``, the largest first."""
    if free[gap]:
        return [gap]
    there = free[: gap + 1] > 0
    for third in [0, *np.flatnonzero(there)[::-1]]:
        rest = gap - int(third)
        if rest < 2:
            continue
        need = np.ones(rest + 1, np.int64)  # pieces of each length that a pair takes
        if third <= rest:
            need[third] += third > 0
        lower = np.arange(1, rest // 2 + 1)
        upper = rest - lower
        twice = (lower == upper).astype(np.int64)
        fits = (free[lower] >= need[lower] + twice) & (free[upper] >= need[upper] + twice)
        if fits.any():
            low = int(lower[fits.argmax()])
            return [n for n in (int(third), rest - low, low) if n]
    return []


def pack(cut_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; sequences have no gaps.

    The pieces are written to the shared checkpoint folder first: they are read
    twice, and a lost executor must not change their numbers.
    """
    spark = cut_pieces.sparkSession
    folder = f"{checkpoint_root(spark)}/pieces-{uuid.uuid4().hex}"
    cut_pieces.write.parquet(folder)
    stored = spark.read.parquet(folder)
    blocks = stored.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = blocks.select(
        "length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("from")
    )
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = PackingPlan(counts, capacity)

    kept = [f for f in stored.schema if f.name not in ("block", "place")]
    names = [f.name for f in kept]
    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            placed = plan.place(batch["length"].to_numpy(), number)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), *map(pa.array, placed)], [*names, "sequence_id", "offset"]
            )

    joined = stored.join(starts, ["length", "block"])
    return joined.select(*names, (F.col("from") + F.col("place")).alias("number")).mapInArrow(
        place, StructType(kept + added)
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its ``doc_ids`` and its ``ids``.

    Each group is one sequence, so it holds at most ``capacity`` tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        )
    )
