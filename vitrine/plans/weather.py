"""Weather jobs: response checks, daily and monthly temperatures, and sales
next to the temperature of their month."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import weather as W
from vitrine.plans.inputs import SALES_CTES, RetailInputs
from vitrine.sources.tables import read_table

log = logging.getLogger(__name__)


def responses_of(inp: RetailInputs) -> DataFrame:
    return inp.table("weather_responses")


def monthly_of(inp: RetailInputs) -> DataFrame:
    return W.monthly_temperature(W.flatten_weather(responses_of(inp)))


def monthly_with_fallback(spark: SparkSession, responses: DataFrame, years=range(2020, 2024)) -> DataFrame:
    """Monthly temperatures, or the fixed fallback table when the saved
    responses are missing, unreadable or give no month.

    The monthly table is small (twelve rows per year), so it is computed
    eagerly here: a lazy plan would only fail later, inside the enrichment.
    The fallback replaces the whole table; it never fills single gaps.
    """
    try:
        monthly = W.monthly_temperature(W.flatten_weather(responses)).cache()
        if not monthly.isEmpty():
            return monthly
        log.warning("no usable weather response: using the fallback temperatures")
    except AnalysisException as exc:  # a missing or unreadable source
        log.warning("weather responses unreadable (%s): using the fallback temperatures", exc)
    return W.fallback_temperature(spark, years)


def read_responses(spark: SparkSession, folder: str) -> DataFrame | None:
    """The folder's saved weather responses, or None when it has none: a
    missing source is not an error, the fallback table takes over."""
    try:
        return read_table(spark, folder, "weather_responses")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            log.warning("no saved weather responses in %s", folder)
            return None
        raise


def validate_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Shape checks of every saved weather response."""
    return W.validate_weather_responses(responses_of(RetailInputs(spark, folder)))


def flatten_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One temperature per calendar day."""
    return W.flatten_weather(responses_of(RetailInputs(spark, folder)))


def monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per calendar month, to one decimal."""
    return monthly_of(RetailInputs(spark, folder))


def enrich_with_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its month's mean temperature."""
    inp = RetailInputs(spark, folder)
    return W.enrich_with_temperature(inp.sales, monthly_of(inp))


def revenue_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and revenue next to the month's temperature."""
    inp = RetailInputs(spark, folder)
    return W.revenue_by_temperature(W.enrich_with_temperature(inp.sales, monthly_of(inp)))


def temperature_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the line of monthly revenue on monthly temperature."""
    inp = RetailInputs(spark, folder)
    return W.temperature_sales_regression(inp.sales, inp.catalogue, monthly_of(inp))


WEATHER_CTES = SALES_CTES + """,
w AS (SELECT * FROM weather_responses),
checks AS (
  SELECT response_id,
    CAST(coalesce(len(daily.time), 0) AS INTEGER) AS n_days,
    CAST(coalesce(len(daily.temperature_2m_mean), 0) AS INTEGER) AS n_temps,
    CAST(coalesce(len(list_filter(daily.temperature_2m_mean, lambda x: x IS NULL)), 0) AS INTEGER) AS n_null_temps,
    list_min(list_filter(list_transform(daily.time, lambda t: CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END), lambda d: d IS NOT NULL)) AS first_day,
    list_max(list_filter(list_transform(daily.time, lambda t: CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END), lambda d: d IS NOT NULL)) AS last_day,
    coalesce(daily.time IS NOT NULL AND daily.temperature_2m_mean IS NOT NULL
      AND len(daily.time) = len(daily.temperature_2m_mean)
      AND len(list_filter(list_transform(daily.time, lambda t: CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END), lambda d: d IS NOT NULL)) = len(daily.time)
      AND len(list_distinct(daily.time)) = len(daily.time), false) AS valid
  FROM w
),
pts AS (
  SELECT w.response_id, w.requested_at, CAST(u.t AS DATE) AS jour, u.v AS temp
  FROM w JOIN checks c ON w.response_id = c.response_id AND c.valid,
  LATERAL (SELECT unnest(w.daily.time) AS t, unnest(w.daily.temperature_2m_mean) AS v) u
),
days AS (
  SELECT jour, temp FROM pts
  QUALIFY row_number() OVER (PARTITION BY jour ORDER BY (temp IS NOT NULL) DESC, requested_at DESC, response_id DESC) = 1
),
monthly AS (
  SELECT CAST(year(jour) AS INTEGER) AS annee, CAST(month(jour) AS INTEGER) AS mois,
    CASE WHEN count(temp) = 0 THEN NULL ELSE CAST(CAST(
      (CAST(sum(round(temp * 10)) AS HUGEINT) - (CAST(sum(round(temp * 10)) AS HUGEINT) % count(temp) + count(temp)) % count(temp)) // count(temp)
      + CASE WHEN 2 * ((CAST(sum(round(temp * 10)) AS HUGEINT) % count(temp) + count(temp)) % count(temp)) > count(temp) THEN 1
             WHEN 2 * ((CAST(sum(round(temp * 10)) AS HUGEINT) % count(temp) + count(temp)) % count(temp)) = count(temp)
               AND (((CAST(sum(round(temp * 10)) AS HUGEINT) - (CAST(sum(round(temp * 10)) AS HUGEINT) % count(temp) + count(temp)) % count(temp)) // count(temp)) % 2 + 2) % 2 = 1 THEN 1
             ELSE 0 END AS DOUBLE) / 10 AS DECIMAL(4,1)) END AS temp_mois
  FROM days GROUP BY 1, 2
),
enriched AS (
  SELECT s.id_transaction, s.id_client, s.date_achat, s.prix_total,
         CAST(year(s.date_achat) AS INTEGER) AS annee, CAST(month(s.date_achat) AS INTEGER) AS mois,
         m.temp_mois, s.id_article
  FROM sales s LEFT JOIN monthly m ON m.annee = year(s.date_achat) AND m.mois = month(s.date_achat)
)
"""

VALIDATE_WEATHER_RESPONSES_SQL = WEATHER_CTES + "SELECT * FROM checks"
FLATTEN_WEATHER_SQL = WEATHER_CTES + "SELECT jour, temp FROM days"
MONTHLY_TEMPERATURE_SQL = WEATHER_CTES + "SELECT * FROM monthly"
ENRICH_WITH_TEMPERATURE_SQL = WEATHER_CTES + """
SELECT id_transaction, id_client, date_achat, prix_total, annee, mois, temp_mois FROM enriched
"""
REVENUE_BY_TEMPERATURE_SQL = WEATHER_CTES + """
SELECT annee, mois, max(temp_mois) AS temp_mois, count(*) AS nb_ventes,
       CAST(sum(prix_total) AS DECIMAL(20,2)) AS ca_total
FROM enriched GROUP BY annee, mois
"""
TEMPERATURE_SALES_REGRESSION_SQL = WEATHER_CTES + """,
pts2 AS (
  SELECT a.saison, e.annee, e.mois, CAST(max(e.temp_mois) AS DOUBLE) AS x, CAST(sum(e.prix_total) AS DOUBLE) AS y
  FROM enriched e JOIN art a ON e.id_article = a.id_article
  WHERE a.saison IS NOT NULL AND e.temp_mois IS NOT NULL
  GROUP BY a.saison, e.annee, e.mois
)
SELECT saison, count(*) AS n_mois,
  CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM pts2 GROUP BY saison HAVING count(*) >= 3
"""
