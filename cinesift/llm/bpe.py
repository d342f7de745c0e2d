"""Byte-level BPE on whole texts: encoding by tree reduction, decoding by concatenation.

A text is first split by the vocabulary's pattern; each match is encoded by
itself.  A match is encoded as a reduction over a binary tree: both halves are
encoded, then the two token lists are joined.  Joining re-encodes a window
around the seam and widens it until the tokens outside are proven stable.

The proof rests on one property of rank-ordered merging.  If no merge ever
crossed a position, both sides were merged as if alone; so a list of tokens is
the encoding of its bytes exactly when every two neighbours, encoded together,
stay those two tokens.  Inside each half and inside the window this already
holds, so only the two pairs at the window's edges have to be tested.

Token ids are kept as packed little-endian unsigned 32-bit integers in a
binary column: Spark can hash, measure and slice such a column natively, and
``numpy.frombuffer(value, "<u4")`` reads it.
"""

from __future__ import annotations

import base64
import ctypes
import gc
import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Entries a worker keeps of each memo before it starts afresh.
MEMO_ENTRIES = 800_000
#: Longest byte string and longest word that are worth remembering.
MEMO_BYTES, MEMO_CHARS = 8, 32
#: Ids decoded at a leaf of the concatenation tree.
LEAF_IDS = 4096


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's content, read once on the driver and sent to the tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


#: Finds a space that no other character than white space follows.
LOOSE_SPACE = re.compile(r" (?!\S)").search


class ByteBpe:
    """A vocabulary of byte strings with merge ranks; ranks are the token ids."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        memo_entries: int = MEMO_ENTRIES,
    ):
        self.ranks = ranks
        self.memo_entries = memo_entries
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.merged: dict[bytes, tuple[int, ...]] = {}
        self.seams: dict[tuple[int, int], tuple[int, ...]] = {}
        self.spaced: dict[str, bytes] = {}

    def remember(self, memo: dict, key: object, value: object) -> None:
        """Keep an entry, emptying a full memo first."""
        if len(memo) >= self.memo_entries:
            memo.clear()
        memo[key] = value

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode by merging the lowest-ranked, leftmost pair until none is left."""
        ranks, size = self.ranks, len(data)
        end = list(range(1, size + 1))  # end[s]: where the token starting at s ends
        start = list(range(-1, size))  # start[e]: where the token ending at e starts
        queue = [
            (rank, at, at + 1, at + 2)
            for at in range(size - 1)
            if (rank := ranks.get(data[at : at + 2])) is not None
        ]
        heapq.heapify(queue)
        while queue:
            _, left, middle, right = heapq.heappop(queue)
            if end[left] != middle or end[middle] != right:
                continue
            end[left], end[middle], start[right] = right, 0, left
            if left and (rank := ranks.get(data[start[left] : right])) is not None:
                heapq.heappush(queue, (rank, start[left], left, right))
            if right < size and (rank := ranks.get(data[left : end[right]])) is not None:
                heapq.heappush(queue, (rank, left, right, end[right]))
        out, at = [], 0
        while at < size:
            out.append(ranks[data[at : end[at]]])
            at = end[at]
        return tuple(out)

    def seam(self, left: int, right: int) -> tuple[int, ...]:
        """Two tokens encoded together."""
        found = self.seams.get((left, right))
        if found is None:
            found = self.merge(self.tokens[left] + self.tokens[right])
            self.remember(self.seams, (left, right), found)
        return found

    def window(self, tokens: tuple[int, ...]) -> tuple[int, ...]:
        """The bytes of some tokens encoded afresh."""
        data = b"".join(map(self.tokens.__getitem__, tokens))
        found = self.merged.get(data)
        if found is None:
            found = self.merge(data)
            if len(data) <= MEMO_BYTES:
                self.remember(self.merged, data, found)
        return found

    def stable(self, left: int, right: int) -> bool:
        return self.seam(left, right) == (left, right)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded strings' concatenation."""
        if not left or not right:
            return left or right
        ends = left[-1], right[0]
        window = self.seams.get(ends) or self.seam(*ends)
        if window == ends:
            return left + right
        before, after = len(left) - 1, 1  # the window is left[before:] + right[:after]
        step = 1
        while True:
            left_holds = before == 0 or self.stable(left[before - 1], window[0])
            right_holds = after == len(right) or self.stable(window[-1], right[after])
            if left_holds and right_holds:
                return left[:before] + window + right[after:]
            before = before if left_holds else max(0, before - step)
            after = after if right_holds else min(len(right), after + step)
            window = self.window(left[before:] + right[:after])
            step *= 2

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        """Encode one match: both halves, then their join.

        The left half's length is a power of two, so runs of one character
        split where their tokens end and join without re-encoding.
        """
        found = self.merged.get(data)
        if found is None:
            if len(data) <= 2:
                found = self.merge(data)
            else:
                half = 1 << ((len(data) - 1).bit_length() - 1)
                found = self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))
            if len(data) <= MEMO_BYTES:
                self.remember(self.merged, data, found)
        return found

    @cached_property
    def compiled(self) -> tiktoken.Encoding:
        """The same vocabulary in the tiktoken library's compiled encoder, freed together with this one."""
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def pack(self, text: str) -> bytes:
        """The packed ids of a text, match by match."""
        return self.pack_matches(self.split(text))

    def pack_matches(self, matches: list[str]) -> bytes:
        ids: list[int] = []
        for match in matches:
            data = match.encode()
            whole = self.ranks.get(data)
            ids += self.encode_bytes(data) if whole is None else (whole,)
        return struct.pack(f"<{len(ids)}I", *ids)

    def pack_spaced(self, word: str) -> bytes:
        """The packed ids of a space and the word after it."""
        spaced = " " + word
        packed = self.pack_matches([spaced]) if word.isalpha() else self.pack(spaced)
        if len(word) <= MEMO_CHARS:
            self.remember(self.spaced, word, packed)
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text.

        No match of the pattern runs across a space that a non-space follows,
        so the text can be cut there and repeated words looked up.  Texts with
        any other space are split by the pattern as a whole.
        """
        if LOOSE_SPACE(text):
            return self.pack(text)
        first, *words = text.split(" ")
        known, pack = self.spaced.get, self.pack_spaced
        return self.pack(first) + b"".join([known(word) or pack(word) for word in words])

    def decode(self, packed: bytes) -> bytes:
        """The bytes of packed ids, concatenated pairwise up a tree of leaves."""
        ids = np.frombuffer(packed, "<u4")
        parts = [
            b"".join(map(self.tokens.__getitem__, ids[at : at + LEAF_IDS].tolist()))
            for at in range(0, len(ids), LEAF_IDS)
        ]
        while len(parts) > 1:
            parts = [b"".join(parts[at : at + 2]) for at in range(0, len(parts), 2)]
        return parts[0] if parts else b""


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes, memo_entries: int = MEMO_ENTRIES) -> ByteBpe:
    """The vocabulary of a rank file; a worker parses it once and keeps its memos."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return ByteBpe(ranks, memo_entries=memo_entries)


def forget() -> None:
    """Free the vocabularies and memos that a reused worker still holds from earlier tasks."""
    if vocabulary.cache_info().currsize:
        vocabulary.cache_clear()
        gc.collect()
    return_memory()


def return_memory() -> None:
    """Give free memory back to the system where the C library can; a reused worker would keep it."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Packed token ids of each whole text, without special tokens.

    Null and empty texts give an empty value.
    """

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary(rank_file)
        for batch in batches:
            yield pa.array((bpe.encode(t.as_py() or "") for t in batch), pa.binary())

    return ids(text)


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that packed token ids stand for; null and empty ids give an empty value.

    An id outside the vocabulary fails the job.
    """

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary(rank_file)
        for batch in batches:
            yield pa.array((bpe.decode(p.as_py() or b"") for p in batch), pa.binary())

    return data(ids)


def round_trip(text: Column | str, rank_file: bytes) -> Column:
    """A struct of each whole text's packed ``ids`` and the bytes ``decoded`` from them.

    The same as ``encode`` followed by ``decode``, but one Python process does
    both, which halves the memory of a task.
    """
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary(rank_file)
        for batch in batches:
            ids = pa.array((bpe.encode(t.as_py() or "") for t in batch), pa.binary())
            decoded = pa.array((bpe.decode(p.as_py()) for p in ids), pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], fields=list(kind))

    return both(text)


def token_count(ids: Column | str) -> Column:
    """Number of tokens in a packed id column."""
    return (F.octet_length(ids) / 4).cast("long")
