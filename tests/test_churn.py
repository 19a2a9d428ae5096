"""Churn model: every customer is scored and held-out rows are ranked
better than chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vitrine.operators import churn as C
from vitrine.operators.sales import current_customers
from vitrine.plans.inputs import RetailInputs


def test_model_beats_chance_on_held_out_customers(spark):
    inp = RetailInputs(spark, sf_dir("sf0.01"))
    features = C.customer_features(inp.sales, inp.customers).withColumn(
        "split", C.split_column()).cache()
    model = C.train_churn_model(features)
    assert model.test_auc > 0.6
    scored = C.score_customers(model, features)
    assert scored.count() == current_customers(inp.customers_raw).count()
    bounds = scored.agg(F.min("proba_depart"), F.max("proba_depart")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_churn_risk_covers_current_member_buyers(spark):
    from vitrine.plans import churn, rfm
    folder = sf_dir("sf0.001")
    risk = churn.churn_risk_by_segment(spark, folder)
    inp = RetailInputs(spark, folder)
    scored = churn.scored_customers(inp)
    members = scored.filter(F.col("label").isNull() | (F.col("label") == 0))
    buyers = members.join(rfm.scores_of(inp).select("id_client"), "id_client").count()
    assert risk.agg(F.sum("nb_clients")).collect()[0][0] == buyers
    assert risk.filter((F.col("proba_moyenne") < 0) | (F.col("proba_moyenne") > 1)).count() == 0
