"""Column expressions shared by the operators: exact rounding, quintile bins,
segment names and month labels. All are built-in Spark SQL expressions."""

from vitrine.functions.numeric import (
    decimal_from_units,
    half_even_quotient,
    half_up_quotient,
    round_ratio_half_up,
)
from vitrine.functions.scoring import quintile_bin, segment_name, SEGMENTS
from vitrine.functions.dates import month_label

__all__ = [
    "decimal_from_units", "half_even_quotient", "half_up_quotient",
    "round_ratio_half_up", "quintile_bin", "segment_name", "SEGMENTS",
    "month_label",
]
