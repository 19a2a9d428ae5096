"""Jobs that look ahead: demand, churn, next purchases and the tastes behind them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import churn_history, forecast
from vitrine.operators import tastes as T
from vitrine.operators.customer_value import forecast_spend
from vitrine.plans.inputs import RetailInputs
from vitrine.session import scratch_dir, stored
from vitrine.sources.store import TableStore


def demand_forecast(spark: SparkSession, folder: str, cutoff: date = date(2023, 1, 1)) -> DataFrame:
    """Units that each category will sell in each month of the year from ``cutoff`` on."""
    inp = RetailInputs(spark, folder)
    sales = inp.sales.where(F.col("date_achat") < F.lit(cutoff))
    return forecast.forecast_year(forecast.category_months(sales, inp.categories), cutoff)


def churn_scores_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's churn probability at every quarter start from April 2020 to January 2024."""
    inp = RetailInputs(spark, folder)
    return churn_history.churn_scores_history(inp.purchases, inp.customers_raw, inp.table("status_changes"))


def taste_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers grouped by the categories they buy; sizes and mean tastes of the groups are
    written to a fresh store."""
    inp = RetailInputs(spark, folder)
    buyers, groups = T.taste_groups(T.tastes(inp.sales, inp.categories))
    TableStore(spark, scratch_dir(spark, "tastes")).write("taste_groups", groups)
    return buyers


def article_recommendations(spark: SparkSession, folder: str, cutoff: date = date(2023, 10, 1)) -> DataFrame:
    """Twelve articles for each buyer, from sales before ``cutoff`` only."""
    inp = RetailInputs(spark, folder)
    # Several steps read the sales, which cost more to derive than to keep.
    sales = stored(inp.sales.where(F.col("date_achat") < F.lit(cutoff)).select("id_client", "id_article"))
    buyers, _ = T.taste_groups(T.tastes(sales, inp.categories))
    return T.recommend_articles(sales, inp.catalogue, buyers)


def customer_value_forecast(spark: SparkSession, folder: str, cutoff: date = date(2023, 1, 1)) -> DataFrame:
    """What each buyer will spend in the year from ``cutoff``, from the sales before it."""
    return forecast_spend(RetailInputs(spark, folder).sales, cutoff)
