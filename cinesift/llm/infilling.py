"""Fill-in-the-middle documents: a text cut in three, with its middle moved to the end.

A batch of texts is worked on as whole Arrow columns: the texts are split into lists
of lines, the lists flattened next to their rows' indices, each line numbered within
its text, and the lines of each part filtered out, regrouped into lists and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts worked on at a time, which bounds a task's memory.
HELD_TEXTS = 1000
_FIELDS = [
    ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
    ("middle_chars", pa.int64()), ("output", pa.string()),
]


@dataclass(frozen=True)
class Markers:
    """The texts that open each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def draws(key: Column | str, seed: int) -> Column:
    """Four unsigned 32-bit numbers that depend on the seed and a row's key alone."""
    name = F.coalesce(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), name), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)))


def rearrange(texts: pa.Array, drawn: np.ndarray, markers: Markers, percent: int, suffix_first: int) -> pa.StructArray:
    """The texts' line counts, forms, lengths of prefix and middle, and outputs."""
    texts = pc.fill_null(texts, "")
    split = pc.split_pattern(texts, "\n")
    row, lines, many = pc.list_parent_indices(split), split.flatten(), pc.list_value_length(split)
    starts = np.cumsum(many) - np.asarray(many)
    ordinal = pc.subtract(pa.array(np.arange(len(lines))), pc.take(pa.array(starts), row))
    # All but the last piece of a text ended with a line break; an empty last piece is no line.
    ended = pc.less(ordinal, pc.subtract(pc.take(many, row), 1))
    lines = pc.if_else(ended, pc.binary_join_element_wise(lines, "\n", ""), lines)
    open_end = pc.and_(pc.not_equal(texts, ""), pc.invert(pc.ends_with(texts, "\n")))
    n = np.asarray(many) - 1 + np.asarray(open_end.cast(pa.int64()))

    cuts = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1)
    low, high = (pc.take(pa.array(cut), row) for cut in cuts.T)
    before, after = pc.less(ordinal, low), pc.greater_equal(ordinal, high)

    def joined(chosen: pa.Array) -> pa.Array:
        counts = np.bincount(np.asarray(row.filter(chosen)), minlength=len(texts))
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, lines.filter(chosen)), "")

    prefix, suffix = joined(before), joined(after)
    middle = joined(pc.invert(pc.or_(before, after)))
    plain = pc.or_(pc.equal(texts, ""), pa.array(drawn[:, 2] % 100 >= percent))
    for marker in (markers.prefix, markers.suffix, markers.middle):
        plain = pc.or_(plain, pc.match_substring(texts, marker))
    swapped = pa.array(drawn[:, 3] % 100 < suffix_first)
    p, s, m = markers.prefix, markers.suffix, markers.middle
    output = pc.if_else(
        swapped,
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, ""),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, ""),
    )
    none = pa.scalar(None, pa.int64())
    columns = [
        pa.array(n),
        pc.if_else(plain, "plain", pc.if_else(swapped, "spm", "psm")),
        *(pc.if_else(plain, none, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)),
        pc.if_else(plain, texts, output),
    ]
    return pa.StructArray.from_arrays(columns, fields=[pa.field(*f) for f in _FIELDS])


def fill_in_middle(
    text: Column | str, key: Column | str, seed: int = 7,
    markers: Markers = Markers(), percent: int = 100, suffix_first: int = 50,
) -> Column:
    """A struct (n, form, prefix_chars, middle_chars, output) for each whole text.

    Two places between the ``n`` lines, drawn from the seed and ``key``, cut the text.
    ``output`` is prefix, suffix, middle (form ``psm``) or, for ``suffix_first`` per
    cent of the texts, suffix, prefix, middle (``spm``), each after its marker.  Empty
    and null texts, those that hold a marker, and all but ``percent`` per cent of the
    others stay as they are (``plain``), with null lengths.
    """

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def moved(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, drawn in batches:
            numbers = np.asarray(drawn.flatten()).reshape(-1, 4)
            parts = [
                rearrange(texts[at : at + HELD_TEXTS], numbers[at : at + HELD_TEXTS], markers, percent, suffix_first)
                for at in range(0, max(1, len(texts)), HELD_TEXTS)
            ]
            yield pa.concat_arrays(parts)

    return moved(text, draws(key, seed))


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an output of some form was made from.

    Each marker opens one part, so the parts are found by plain searches, which cost a
    small share of what a pattern over the whole text does.
    """
    p, s, m = markers.prefix, markers.suffix, markers.middle

    def before(part: Column, mark: str) -> Column:
        return F.substring_index(part, mark, 1)

    def after(part: Column, mark: str) -> Column:
        return F.substring_index(part, mark, -1)

    middle = after(output, m)
    return (
        F.when(form == "psm", F.concat(after(before(output, s), p), middle, before(after(output, s), m)))
        .when(form == "spm", F.concat(before(after(output, p), m), middle, after(before(output, p), s)))
        .otherwise(output)
    )
