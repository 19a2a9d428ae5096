"""Weather enrichment: saved daily-weather responses to monthly temperatures.

A response holds two parallel arrays, ISO dates and daily mean temperatures.
Responses are checked for shape faults, flattened to one temperature per day
(a re-fetched or overlapping day takes the newest non-NULL value), averaged
per month to one decimal half to even, and attached to sales by month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import decimal_from_units, half_even_quotient

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Monthly mean temperatures (°C), January to December, used when no saved
# response can be read.
FALLBACK_MONTHLY_TEMPERATURES = [3, 4, 8, 12, 17, 21, 23, 22, 18, 13, 7, 4]


def _dates(times: str = "daily.time"):
    """Each time element parsed as a strict ISO date, NULL when invalid."""
    return F.transform(F.col(times), lambda t: F.when(
        t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")))


def validate_weather_responses(responses: DataFrame) -> DataFrame:
    """Shape of each response: array lengths, NULL temperatures, date range
    and whether it is usable (equal lengths, valid ISO dates, no repeats)."""
    times = F.col("daily.time")
    temps = F.col("daily.temperature_2m_mean")
    dates = _dates()
    valid_dates = F.filter(dates, lambda d: d.isNotNull())
    n_days = F.coalesce(F.size(times), F.lit(0))
    n_temps = F.coalesce(F.size(temps), F.lit(0))
    all_valid = F.size(valid_dates) == F.size(times)
    distinct = F.size(F.array_distinct(valid_dates)) == F.size(valid_dates)
    valid = (times.isNotNull() & temps.isNotNull() & (F.size(times) == F.size(temps))
             & all_valid & distinct)
    return responses.select(
        "response_id",
        F.when(times.isNull(), 0).otherwise(n_days).cast("int").alias("n_days"),
        F.when(temps.isNull(), 0).otherwise(n_temps).cast("int").alias("n_temps"),
        F.coalesce(F.size(F.filter(temps, lambda x: x.isNull())), F.lit(0))
        .cast("int").alias("n_null_temps"),
        F.array_min(valid_dates).alias("first_day"),
        F.array_max(valid_dates).alias("last_day"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def flatten_weather(responses: DataFrame) -> DataFrame:
    """One temperature per calendar day from the valid responses.

    A day present in several responses takes a non-NULL value from the one
    requested last (then the greatest response_id); NULL when every copy is.
    """
    checked = validate_weather_responses(responses).filter("valid").select("response_id")
    days = (responses.join(checked, "response_id", "left_semi")
            .select("response_id", "requested_at",
                    F.inline(F.arrays_zip(_dates().alias("jour"),
                                          F.col("daily.temperature_2m_mean").alias("temp")))))
    best = F.max(F.struct(F.col("temp").isNotNull().alias("_has"), "requested_at",
                          "response_id", "temp")).alias("_b")
    return days.groupBy("jour").agg(best).select("jour", F.col("_b.temp").alias("temp"))


def monthly_temperature(days: DataFrame) -> DataFrame:
    """Mean of each month's non-NULL daily temperatures, one decimal half to
    even, computed exactly in tenths of a degree; NULL when all are NULL."""
    tenths = F.round(F.col("temp") * 10).cast("long")
    agg = days.groupBy(F.year("jour").alias("annee"), F.month("jour").alias("mois")).agg(
        F.sum(tenths).alias("_sum"), F.count(tenths).alias("_n"))
    return agg.select("annee", "mois",
                      decimal_from_units(half_even_quotient(F.col("_sum"), F.col("_n")), 1, 4)
                      .alias("temp_mois"))


def fallback_temperature(spark: SparkSession, years: Iterable[int] = range(2020, 2024)) -> DataFrame:
    """The fixed monthly temperatures for every month of ``years``."""
    values = F.array(*[F.lit(v) for v in FALLBACK_MONTHLY_TEMPERATURES])
    year_rows = spark.createDataFrame([(int(y),) for y in years], "annee int")
    months = year_rows.select("annee", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mois"))
    return months.select(
        "annee", "mois", F.element_at(values, F.col("mois")).cast("decimal(4,1)").alias("temp_mois"))


def enrich_with_temperature(sales_df: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every sale with the year, month and mean temperature of its month.

    The monthly table has at most twelve rows per year of weather, so it is
    broadcast and the sales are never shuffled for this join.
    """
    keyed = sales_df.select("id_transaction", "id_client", "date_achat", "prix_total",
                            F.year("date_achat").alias("annee"),
                            F.month("date_achat").alias("mois"))
    return keyed.join(F.broadcast(monthly.select("annee", "mois", "temp_mois")),
                      ["annee", "mois"], "left").select(
        "id_transaction", "id_client", "date_achat", "prix_total", "annee", "mois", "temp_mois")


def revenue_by_temperature(enriched: DataFrame) -> DataFrame:
    """Per month with sales: its temperature, sales and exact revenue."""
    return enriched.groupBy("annee", "mois").agg(
        F.max("temp_mois").alias("temp_mois"),
        F.count(F.lit(1)).alias("nb_ventes"),
        F.sum("prix_total").cast("decimal(20,2)").alias("ca_total"))


def temperature_sales_regression(sales_df: DataFrame, catalogue: DataFrame,
                                 monthly: DataFrame, min_months: int = 3) -> DataFrame:
    """Per season, the least-squares line of monthly revenue on temperature.

    Points are (temp_mois, exact revenue of the season's sales that month)
    for months with a known temperature, so this equals enriching every sale
    and joining its article. Sales are first summed per (season, month), a
    table of seasons x months, before the broadcast lookup of temperatures.
    Seasons with fewer than ``min_months`` points are left out. slope and
    intercept are NULL when x is constant; r2 = 1 - RSS / TSS is NULL when y
    is constant or no line exists.
    """
    per_month = (sales_df.join(catalogue.select("id_article", "saison"), "id_article")
                 .filter(F.col("saison").isNotNull())
                 .groupBy("saison", F.year("date_achat").alias("annee"),
                          F.month("date_achat").alias("mois"))
                 .agg(F.sum("prix_total").alias("_y")))
    points = (per_month.join(F.broadcast(monthly.select("annee", "mois", "temp_mois")),
                             ["annee", "mois"])
              .filter(F.col("temp_mois").isNotNull())
              .select("saison", F.col("temp_mois").cast("double").alias("x"),
                      F.col("_y").cast("double").alias("y")))
    fit = points.groupBy("saison").agg(
        F.count(F.lit(1)).alias("n_mois"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.regr_r2("y", "x").alias("_r2"))
    line = F.col("_vx") > 0
    return (fit.filter(F.col("n_mois") >= min_months)
            .select("saison", "n_mois",
                    F.when(line, F.col("_slope")).alias("slope"),
                    F.when(line, F.col("_intercept")).alias("intercept"),
                    F.when(line & (F.col("_vy") > 0), F.col("_r2")).alias("r2")))
