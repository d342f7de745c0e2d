"""Labelled documents for fitting models: all, or a bounded sample for those fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def labelled_ids(labels: DataFrame, label: str, max_rows: int | None) -> DataFrame:
    """``(doc_id, label)`` of the rows with a 0 or 1 label: all, or about ``max_rows`` chosen by a hash of ``doc_id``.

    Ids that are null or carry no such label are left out.  The choice depends
    on the ids alone, so it does not change with partitioning or on a retry.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.select("doc_id", label)
    if max_rows is None:
        return marked
    share = min(1.0, max_rows / max(1, marked.count()))
    return marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < int(share * _STEPS))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts with a 0 or 1 label, about ``max_rows`` at most."""
    return docs.select("doc_id", "text").join(labelled_ids(labels, label, max_rows), "doc_id")
