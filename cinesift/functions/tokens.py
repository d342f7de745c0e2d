"""Tokenisers for the comma-list and title columns, and the genre slug.

A catalogue row stores its multi-valued attributes (director, cast, country,
genres) as comma-separated text.  Three consumers split that text three
different ways, and they only agree on tidy input, so each rule is kept as
its own Column function:

* ``split_tokens`` (genre split and candidate labels): split at each comma,
  trim ASCII spaces, drop empty tokens, keep order and repeats.
* ``filter_tokens`` (faceted search): split at each comma together with the
  whitespace right after it; nothing else is trimmed and empty tokens stay.
* ``score_tokens`` (similarity): split at a delimiter, strip Unicode
  whitespace from both ends of each token, keep empty tokens, and treat the
  result as a set.

Everything here is a native Spark expression (``split``, ``transform``,
``regexp_replace``), so it runs inside whole-stage code generation or the
JVM's higher-order function evaluator, never in Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's ``str.isspace`` defines it, written as the
# body of a Java regex character class: tab, LF, VT, FF, CR, the information
# separators U+001C..U+001F, space, NEL, no-break space, ogham space mark,
# U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space.
UNICODE_SPACE = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_STRIP_PATTERN = rf"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$"

# Slug rules: an optional leading "genre=" prefix in any case, and the
# characters a slug keeps (Unicode letters and digits, underscore, whitespace).
_GENRE_PREFIX = r"^(?i)genre="
_NOT_SLUG_CHAR = rf"[^\p{{L}}\p{{N}}_{UNICODE_SPACE}]"
_SPACE_RUN = rf"[{UNICODE_SPACE}]+"

# The faceted search splits at a comma and any ASCII whitespace after it.
FILTER_DELIMITER = r",\s*"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode whitespace from both ends of a string."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def split_tokens(c: Column) -> Column:
    """Genre-split tokens: comma split, ASCII-space trim, empties dropped.

    NULL text gives NULL; empty text gives an empty array.
    """
    trimmed = F.transform(F.split(c, ","), lambda t: F.trim(t))
    return F.filter(trimmed, lambda t: t != "")


def filter_tokens(c: Column) -> Column:
    """Faceted-search tokens: split at ``,\\s*``, no other trimming."""
    return F.split(c, FILTER_DELIMITER)


def score_tokens(c: Column, delimiter: str = ",") -> Column:
    """Similarity tokens: split at ``delimiter``, strip, distinct, sorted.

    Sorting by code point makes the set canonical, so equal sets compare
    equal and can serve as join keys.
    """
    stripped = F.transform(F.split(c, _regex_literal(delimiter)), strip_unicode)
    return F.array_sort(F.array_distinct(stripped))


def title_words(c: Column) -> Column:
    """Title words for similarity: split at each single space."""
    return score_tokens(c, " ")


def slugify(c: Column) -> Column:
    """Path-safe slug of a genre label; keeps case, may come out empty.

    Strip whitespace, drop one leading ``genre=`` in any case, delete every
    character that is not a letter, digit, underscore or whitespace, strip
    again and join the remaining words with ``_``.
    """
    s = strip_unicode(c)
    s = F.regexp_replace(s, _GENRE_PREFIX, "")
    s = F.regexp_replace(s, _NOT_SLUG_CHAR, "")
    s = strip_unicode(s)
    return F.regexp_replace(s, _SPACE_RUN, "_")


def labels(c: Column) -> Column:
    """Distinct split-mode tokens whose slug is not empty, sorted.

    These are the genre labels that get a subset in the split layout, and
    the labels two films must share to be similarity candidates.
    """
    keep = F.filter(split_tokens(c), lambda t: slugify(t) != "")
    return F.array_sort(F.array_distinct(keep))


def _regex_literal(delimiter: str) -> str:
    specials = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in delimiter)
