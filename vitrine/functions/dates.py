"""Date labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(date_col, "yyyy-MM")
