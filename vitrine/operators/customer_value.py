"""Forecast of what each buyer will spend in the coming year.

The forecast lies between a buyer's last twelve months and the yearly average since the
first purchase. Where between them is chosen by forecasting the last known year in the
same way. The last twelve months always weigh most, since buyers who leave or return stay
on their new level.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_SHARES = (0.7, 0.8, 0.9, 1.0)


def habits(sales: DataFrame, day: Column) -> DataFrame:
    """Per buyer with a sale before ``day``: spend of the ``last_year`` and of an average
    year (``yearly``) before it, and of the year from it on (``next``)."""
    def spent(start: Column | None, end: Column) -> Column:
        within = F.col("date_achat") < end
        if start is not None:
            within = within & (F.col("date_achat") >= start)
        return F.coalesce(F.sum(F.when(within, F.col("prix_total"))), F.lit(0)).cast("double")

    years = F.greatest(F.months_between(day, F.min("date_achat")) / 12, F.lit(1.0))
    return sales.groupBy("id_client").agg(
        spent(F.add_months(day, -12), day).alias("last_year"), (spent(None, day) / years).alias("yearly"),
        spent(day, F.add_months(day, 12)).alias("next"),
        F.min("date_achat").alias("first")).where(F.col("first") < day).drop("first")


def forecast_spend(sales: DataFrame, cutoff: date) -> DataFrame:
    """``id_client`` and ``depense_prevue`` of every buyer with a sale before ``cutoff``.

    Sales from the cutoff on aren't read. If no sale is over a year older than it, there
    is nothing to choose by, and each buyer's last twelve months are repeated.
    """
    day = F.lit(cutoff)
    known = sales.where(F.col("date_achat") < day).select("id_client", "date_achat", "prix_total")

    def forecast(recent: float) -> Column:
        return F.col("last_year") * recent + F.col("yearly") * (1 - recent)

    errors = habits(known, F.add_months(day, -12)).agg(
        *[F.sum(F.abs(forecast(share) - F.col("next"))) for share in RECENT_SHARES]).first()
    best = min(zip(errors, RECENT_SHARES, strict=True))[1] if errors[0] is not None else 1.0
    return habits(known, day).select(
        "id_client", F.greatest(forecast(best), F.lit(0.0)).alias("depense_prevue"))
