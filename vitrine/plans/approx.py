"""Approximate jobs: sketch-based counts, quintiles and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import approx as X
from vitrine.plans.inputs import RetailInputs
from vitrine.plans.rfm import metrics_of


def approx_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per country, estimated."""
    inp = RetailInputs(spark, folder)
    return X.approx_buyers_by_country(inp.sales, inp.customers)


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores from approximate cut points."""
    return X.approx_rfm_scores(metrics_of(RetailInputs(spark, folder)))


def approx_spend_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of spend per buyer, estimated."""
    return X.approx_spend_percentiles(metrics_of(RetailInputs(spark, folder)))


def approx_top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles making up at least one percent of sales."""
    return X.frequent_articles(RetailInputs(spark, folder).sales, 0.01)
