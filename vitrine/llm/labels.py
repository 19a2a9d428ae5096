"""Labelled documents for fitting classifiers, and how their scores are reported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc: Column) -> Column:
    """Whether a document is kept for measuring, never for fitting: one in five."""
    return F.coalesce(F.crc32(doc.cast("string").cast("binary")) % 5 == 0, F.lit(False))
