"""Churn job: train on the customers of a data folder and score them all."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import churn as C
from vitrine.plans.inputs import RetailInputs
from vitrine.plans.rfm import scores_of

log = logging.getLogger(__name__)


def scored_customers(inp: RetailInputs) -> DataFrame:
    """Train on the folder's labeled customers and score every current
    customer. The features are persisted so the seeded split stays the same
    for training, measuring and scoring."""
    features = (C.customer_features(inp.sales, inp.customers)
                .withColumn("split", C.split_column())
                .persist(StorageLevel.MEMORY_AND_DISK))
    model = C.train_churn_model(features)
    log.info("churn model: held-out AUC %.3f, accuracy %.3f (majority class %.3f)",
             model.test_auc, model.test_accuracy, model.baseline_accuracy)
    return C.score_customers(model, features)


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every current customer scored by a model trained on 80% of the
    labeled customers and measured on the other 20%."""
    return scored_customers(RetailInputs(spark, folder))


def churn_risk_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Churn risk of current members per RFM segment and country."""
    inp = RetailInputs(spark, folder)
    return C.churn_risk_by_segment(scored_customers(inp), scores_of(inp), inp.customers)
