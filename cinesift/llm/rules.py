"""Quality rules: a learned decision list over text statistics.

Sequential covering learns one rule after another.  A rule is a conjunction of
threshold tests; it is grown test by test on part of the labelled rows, pruned
on the rest, and kept if it is precise there.  The rows it covers are set aside
before the next rule is learnt.  The list becomes one Spark conditional
expression, so what a rule does can be read, logged and edited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.samples import labelled_sample

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_distinct_words",
)
#: Quantities the learned tests compare, each a count and what it is divided by.
RATIOS = {
    "words": ("n_words", None),
    "chars per word": ("word_chars", "n_words"),
    "symbols per word": ("n_symbols", "n_words"),
    "repeated lines per line": ("n_dup_lines", "n_lines"),
    "repeated words per word": ("n_repeat_words", "n_words"),
    "capitals per char": ("n_upper", "word_chars"),
    "distinct words per word": ("n_distinct_words", "n_words"),
}
#: Most labelled rows that a fit gathers (in expectation).
FIT_ROWS = 40_000
#: Share of rejected rows that a rule must reach among those it covers in the pruning rows.
MIN_PRECISION = 0.95
#: Tests in one rule at most: the limit that keeps rules readable.
MAX_TESTS = 4

_SPACES, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window which occurs at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(word, len(number)) for word in words])
    _, pairs = np.unique(codes[:-1] * len(number) + codes[1:], return_inverse=True)
    windows = pairs[:-1] * len(number) + codes[2:]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def count(text: str | None) -> dict[str, int]:
    """The counts of one whole text; all are 0 for a null.

    Words are runs of characters other than ASCII white space.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    spaces = len(data) - len(data.translate(None, _SPACES))
    return {
        "n_words": len(words),
        "word_chars": len(text) - spaces,
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_lines": len(lines),
        "n_upper": len(data) - len(data.translate(None, _CAPITALS)),
        "n_distinct_words": len(set(words)),
    }


def text_counts(text: Column | str) -> Column:
    """A struct of the counts of each whole text."""
    kind = pa.struct([(name, pa.int64()) for name in COUNTS])

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((count(t.as_py()) for t in batch), kind)

    return counted(text)


@dataclass(frozen=True)
class Test:
    """``ratio`` is above, or else at most, ``threshold``."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, ratios: dict[str, np.ndarray]) -> np.ndarray:
        return (ratios[self.ratio] > self.threshold) == self.above

    def condition(self, counts: Column) -> Column:
        part, whole = RATIOS[self.ratio]
        value = counts[part].cast("double")
        if whole:
            value = value / F.greatest(counts[whole], F.lit(1))
        return value > self.threshold if self.above else value <= self.threshold


def _ratios(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {
        name: counts[part] / (np.maximum(counts[whole], 1) if whole else 1.0)
        for name, (part, whole) in RATIOS.items()
    }


def _best_test(ratios: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Test | None]:
    """The test with the highest information gain over the rows given."""
    best: tuple[float, Test | None] = (0.0, None)
    base = np.log2(bad.mean())
    for name, values in ratios.items():
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
        for above in (True, False):
            inside = hits[-1] - hits[cuts] if above else hits[cuts]
            rows = len(values) - cuts - 1 if above else cuts + 1
            gain = inside * (np.log2(np.maximum(inside, 1e-9) / rows) - base)
            if len(gain) and gain.max() > best[0]:
                at = cuts[gain.argmax()]
                best = gain.max(), Test(name, above, float((ordered[at] + ordered[at + 1]) / 2))
    return best


def _covered(tests: tuple[Test, ...], ratios: dict[str, np.ndarray], rows: int) -> np.ndarray:
    return reduce(np.logical_and, (t.holds(ratios) for t in tests), np.ones(rows, bool))


def learn(counts: dict[str, np.ndarray], bad: np.ndarray) -> list[tuple[Test, ...]]:
    """Rules that reject, in order; none if no precise rule is found."""
    ratios, rules = _ratios(counts), []
    grow = np.arange(len(bad)) % 3 != 0
    while bad[grow].any() and bad[~grow].any():
        tests: tuple[Test, ...] = ()
        inside = grow.copy()
        while len(tests) < MAX_TESTS and not bad[inside].all():
            _, test = _best_test({k: v[inside] for k, v in ratios.items()}, bad[inside])
            if test is None:
                break
            tests, inside = (*tests, test), inside & test.holds(ratios)

        def worth(size: int) -> tuple[float, int]:
            held = bad[~grow & _covered(tests[:size], ratios, len(bad))]
            return (2 * held.sum() - len(held)) / max(1, len(held)), int(held.sum())

        if not tests:
            break
        rule = tests[: max(range(1, len(tests) + 1), key=worth)]
        covered = _covered(rule, ratios, len(bad))
        held = bad[~grow & covered]
        if not len(held) or held.mean() < MIN_PRECISION:
            break
        rules.append(rule)
        ratios = {k: v[~covered] for k, v in ratios.items()}
        bad, grow = bad[~covered], grow[~covered]
    return rules


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = FIT_ROWS
) -> list[tuple[Test, ...]]:
    """Learn to reject what ``labels`` marks 0, from about ``max_rows`` labelled rows at most."""
    sample = labelled_sample(docs, labels, label, max_rows)
    counted = sample.select("doc_id", text_counts("text").alias("c"), label)
    rows = counted.select("doc_id", "c.*", label).toPandas().sort_values("doc_id")
    return learn({name: rows[name].to_numpy() for name in COUNTS}, rows[label].to_numpy() == 0)


def verdict(counts: Column, rules: list[tuple[Test, ...]]) -> Column:
    """True unless a rule rejects: one conditional expression with a branch for each rule."""
    if not rules:
        return F.lit(True)
    branches = F
    for rule in rules:
        holds = reduce(Column.__and__, (test.condition(counts) for test in rule))
        branches = branches.when(holds, F.lit(False))
    return branches.otherwise(F.lit(True))
