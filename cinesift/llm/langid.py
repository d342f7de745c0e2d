"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A document's
own list is compared with each profile by the out-of-place distance: how far
each n-gram's rank is from its rank in the profile, or the profile's length if
it is missing there.  The language with the smallest distance wins.

N-grams are runs of one to three letters of the lower-cased text, where every
stretch of other characters counts as one space.  An n-gram is held as an
integer of 21 bits a character, so no two n-grams are confused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST_GRAM = 3
#: N-grams in a language's profile and, at most, in a document's list.
PROFILE_GRAMS = 400
#: The answer for texts without a letter.
UNDETERMINED = "und"
#: Distinct n-grams a training task gathers before it passes its counts on.
HELD_GRAMS = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text, ascending, and how often each occurs."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]])
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    grams, longer = [codes[codes != 32]], codes
    for size in range(2, LONGEST_GRAM + 1):
        longer = (longer[:-1] << 21) | codes[size - 1 :]
        grams.append(longer)
    return np.unique(np.concatenate(grams), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller n-gram."""
    return grams[np.lexsort((grams, -counts))[:PROFILE_GRAMS]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per language (ascending), its profile's n-grams in ascending order and their ranks."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """The language with the smallest distance, how clearly it wins, and whether it is known at all.

        The score is 0 if two languages tie, and nears 1 as the winner's distance
        becomes small beside the runner-up's.  Ties go to the first language in order.
        Texts of letters that no profile holds, as in an unknown script, tie too, and
        are marked as not known.  Texts without a letter are undetermined.
        """
        own = ranked(*gram_counts(text))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0, False
        places = np.arange(len(own))
        distances, known = [], False
        for grams, ranks in zip(self.grams, self.ranks):
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            known |= bool(((grams[at] == own) & (own != ord(" "))).any())
            away = np.where(grams[at] == own, np.abs(ranks[at] - places), PROFILE_GRAMS)
            distances.append(away.sum() / (PROFILE_GRAMS * len(own)))
        best = int(np.argmin(distances))
        others = min((d for i, d in enumerate(distances) if i != best), default=1.0)
        return self.languages[best], float(1 - distances[best] / others) if others else 0.0, known


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts per language of the rows of a task, added up before they are shuffled."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def flush() -> Iterator[pd.DataFrame]:
        for lang, parts in held.items():
            grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts = gram_counts(text)
            if len(counts[0]):
                held.setdefault(lang, []).append(counts)
                size += len(counts[0])
            if size >= HELD_GRAMS:
                yield from flush()
                size = 0
    yield from flush()


def train(docs: DataFrame) -> LanguageProfiles:
    """Profiles from the text and ``lang`` of all given documents.

    Rows with a null language or without a letter teach nothing.  Counts cover
    every row; only the profiles, a few hundred n-grams for each language, reach
    the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.select("lang", "text").mapInPandas(_counted, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= PROFILE_GRAMS
    )
    profiles = {
        lang: rows.sort_values("gram") for lang, rows in top.toPandas().groupby("lang", sort=True)
    }
    return LanguageProfiles(
        list(profiles),
        [rows["gram"].to_numpy() for rows in profiles.values()],
        [rows["rank"].to_numpy() - 1 for rows in profiles.values()],
    )


def identify(text: Column | str, profiles: LanguageProfiles) -> Column:
    """A struct (language, score, known) for each whole text; see ``LanguageProfiles.nearest``."""
    names = ["language", "score", "known"]
    kind = pa.struct(zip(names, [pa.string(), pa.float64(), pa.bool_()]))

    @F.arrow_udf("language string, score double, known boolean")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (profiles.nearest(t.as_py()) for t in batch)
            yield pa.array((dict(zip(names, answer)) for answer in found), kind)

    return nearest(text)
