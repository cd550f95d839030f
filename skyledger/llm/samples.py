"""Labelled samples that models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def may_learn_from(doc_id: Column) -> Column:
    """False for the quarter of documents held out to measure accuracy."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) != 2


def label_sample(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null value of ``label``, or all if it has fewer.

    The choice depends on ``doc_id`` alone, so reruns agree. The labels
    themselves are few: they are counted and held by the driver.
    """
    counts = docs.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return docs.limit(0)
    share = F.create_map(*(F.lit(x) for row in counts for x in (row[0], min(1.0, per_label / row[1]))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return docs.filter(drawn < F.element_at(share, F.col(label)))
