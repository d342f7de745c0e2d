"""Parsers that turn the raw text of a catalogue export into typed values.

Each parser is a pure Column expression that yields NULL for text it cannot
read.  None of them depends on ANSI mode or the session time zone, so the
same export parses the same way on any cluster configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a true or a false adult flag, compared after lower-casing
# and trimming spaces.
TRUE_FLAGS = ["t", "true", "y", "yes", "1"]
FALSE_FLAGS = ["f", "false", "n", "no", "0"]


def parse_duration(c: Column) -> Column:
    """Whole minutes from duration text: its first run of ASCII digits.

    Units are ignored, so ``97 min`` is 97, ``3 Seasons`` is 3 and ``1h 35m``
    is 1.  NULL when there is no digit or the number does not fit an int.
    """
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    return digits.try_cast("int")


def parse_flag(c: Column) -> Column:
    """Boolean from flag text; NULL for anything that is not a known flag."""
    norm = F.lower(F.trim(c))
    return (
        F.when(norm.isin(TRUE_FLAGS), F.lit(True))
        .when(norm.isin(FALSE_FLAGS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_year(c: Column) -> Column:
    """1 January of the year when the text is exactly four ASCII digits."""
    four_digits = (F.length(c) == 4) & c.rlike(r"^[0-9]{4}")
    return F.when(four_digits, F.make_date(c.cast("int"), F.lit(1), F.lit(1)))
