"""Quintile bins and RFM segment names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def quintile_bin(position: Column, n: Column) -> Column:
    """Quintile 1-5 of a 1-based rank ``position`` among ``n`` items.

    This is the bin of linearly interpolated quantile cut points with
    right-closed bins, max(1, ceil(5 * (r - 1) / (n - 1))), in integers:
    (5 * (r - 1) + n - 2) div (n - 1). It is 1 when n is 1. It is not an
    equal-count split: ntile(5) differs whenever n mod 5 is 2, 3 or 4.
    """
    r = position.cast("long")
    total = n.cast("long")
    ceil_bin = F.call_function(
        "div", F.lit(5) * (r - 1) + total - 2, F.greatest(total - 1, F.lit(1)))
    return F.when(total <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), ceil_bin)).cast("int")


def _nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


# RFM segments: (lowest total score, name), best first. Names are NFC text.
SEGMENTS = [
    (13, _nfc("Champion")),
    (10, _nfc("Fidèle")),
    (7, _nfc("Potentiel")),
    (5, _nfc("À risque")),
    (None, _nfc("Inactif")),
]


def segment_name(score_rfm: Column) -> Column:
    """Segment of a total RFM score 3-15 by the threshold ladder."""
    expr = None
    for floor, name in SEGMENTS:
        if floor is None:
            return expr.otherwise(F.lit(name))
        cond = score_rfm >= floor
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
