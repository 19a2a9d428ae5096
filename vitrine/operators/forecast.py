"""Forecasting monthly units: a yearly level spread over the months by the season.

The forecast for a series is its level times each month's share of a year. Two
choices shape it: how far the level follows the last year rather than the mean of all
years, and how many units the common season of all series weighs against a series'
own. They are made by a backtest: every choice forecasts the last known year from the
years before it, and the one with the smallest total error is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import saved

LAST_YEAR_WEIGHTS = (0.0, 0.5, 1.0)
COMMON_UNITS = (1.0, 1e3, 1e9)
DEFAULT = (1.0, 1e3)  # where there is only one year to learn from


def category_months(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Units sold per category (``id_group``) and ``mois`` (its first day); a sale counts
    once for each category of its article."""
    by_article = sales.groupBy("id_article", F.trunc("date_achat", "month").alias("mois")).agg(
        F.sum("quantite").alias("units"))
    return (by_article.join(categories.select("id_article", "id_group"), "id_article")
            .groupBy("id_group", "mois").agg(F.sum("units").alias("units")))


def _forecasts(history: DataFrame, key: str) -> DataFrame:
    """The next year's months of every series under every choice.

    ``history`` has ``key``, ``ago`` (1 for the last year), ``month`` and ``units``.
    """
    years = history.agg(F.max("ago")).first()[0] or 1
    totals = history.groupBy(key).agg(
        F.sum("units").alias("total"), F.sum(F.when(F.col("ago") == 1, F.col("units")).otherwise(0)).alias("last"))
    # Each year weighs the same in the common season, whatever it sold.
    of_year = F.col("units") / F.sum("units").over(Window.partitionBy("ago"))
    common = (history.groupBy("ago", "month").agg(F.sum("units").alias("units"))
              .withColumn("share", of_year).groupBy("month")
              .agg((F.sum("share") / F.lit(history.select("ago").distinct().count() or 1)).alias("common")))
    choices = F.inline(F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(c).alias("pooled"))
                                 for w in LAST_YEAR_WEIGHTS for c in COMMON_UNITS]))
    own = history.groupBy(key, "month").agg(F.sum("units").alias("own"))
    level = F.col("weight") * F.col("last") + (1 - F.col("weight")) * F.col("total") / years
    share = ((F.coalesce("own", F.lit(0)) + F.col("pooled") * F.coalesce("common", F.lit(0.0)))
             / (F.col("total") + F.col("pooled")))
    return (totals.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .join(own, [key, "month"], "left").join(F.broadcast(common), "month", "left")  # twelve rows
            .select("*", choices).select(key, "month", "weight", "pooled", (level * share).alias("forecast")))


def forecast_year(months: DataFrame, cutoff: date, key: str = "id_group") -> DataFrame:
    """Forecast units of the twelve months from ``cutoff`` (a first of a month) on.

    ``months`` has ``key``, ``mois`` (a date in the month) and ``units``; rows from the
    cutoff on are not used. Returns ``key``, ``mois`` ('yyyy-MM') and ``quantite_prevue``
    for each series with units before it.
    """
    before = F.months_between(F.lit(cutoff), F.trunc("mois", "month")).cast("int")
    history = saved(months.where(F.col("mois") < F.lit(cutoff)).select(
        key, (F.floor((before - 1) / 12) + 1).cast("int").alias("ago"),
        (12 - (before - 1) % 12).alias("month"), "units"))
    known = history.where("ago = 1").groupBy(key, "month").agg(F.sum("units").alias("units"))
    past = history.where("ago > 1").withColumn("ago", F.col("ago") - 1)
    errors = (_forecasts(past, key).join(known, [key, "month"], "left").groupBy("weight", "pooled")
              .agg(F.sum(F.abs(F.coalesce("units", F.lit(0)) - F.col("forecast"))).alias("error"))
              .orderBy("error", "weight", "pooled").first())
    weight, pooled = errors[:2] if errors else DEFAULT
    return _forecasts(history, key).where((F.col("weight") == weight) & (F.col("pooled") == pooled)).select(
        key, F.date_format(F.add_months(F.lit(cutoff), F.col("month") - 1), "yyyy-MM").alias("mois"),
        F.greatest("forecast", F.lit(0.0)).alias("quantite_prevue"))
