"""Churn model: predict from purchase behaviour which customers have left the
club, and score every customer.

Features are per-customer aggregates of Sales (one shuffle on id_client),
joined to the current customer rows; the model is Spark ML's logistic
regression, trained and applied in parallel over the customer rows. A
customer's label is its status normalised for case and spaces: 'left club'
is 1, any other status 0, no status unlabeled (scored, not trained on).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANNELS = ["online", "magasin", "application"]
FEATURES = ["has_sales", "recence", "frequence", "montant", "panier_moyen", "nb_articles",
            "quantite_totale", "anciennete", "actif_jours", *[f"part_{c}" for c in CHANNELS]]


def customer_features(sales_df: DataFrame, customers: DataFrame,
                      date_ref: date = date(2024, 1, 1)) -> DataFrame:
    """One row per current customer with purchase-behaviour features and its
    label. Customers without sales get zero activity and ``has_sales`` 0."""
    channel = F.lower(F.trim(F.col("canal")))
    per_buyer = sales_df.groupBy("id_client").agg(
        F.max("date_achat").alias("_last"), F.min("date_achat").alias("_first"),
        F.count(F.lit(1)).alias("frequence"),
        F.sum("prix_total").cast("double").alias("montant"),
        F.count_distinct("id_article").alias("nb_articles"),
        F.sum("quantite").cast("double").alias("quantite_totale"),
        *[F.count_if(channel == c).alias(f"_n_{c}") for c in CHANNELS])
    status = F.lower(F.trim(F.col("statut_membre")))
    joined = customers.join(per_buyer, "id_client", "left")
    has = F.col("frequence").isNotNull()
    ref = F.lit(date_ref)
    return joined.select(
        "id_client", "statut_membre",
        F.when(status.isNull(), None).when(status == "left club", 1.0).otherwise(0.0)
        .alias("label"),
        has.cast("double").alias("has_sales"),
        F.coalesce(F.datediff(ref, "_last"), F.lit(3650)).cast("double").alias("recence"),
        F.coalesce("frequence", F.lit(0)).cast("double").alias("frequence"),
        F.coalesce("montant", F.lit(0.0)).alias("montant"),
        F.coalesce(F.col("montant") / F.col("frequence"), F.lit(0.0)).alias("panier_moyen"),
        F.coalesce("nb_articles", F.lit(0)).cast("double").alias("nb_articles"),
        F.coalesce("quantite_totale", F.lit(0.0)).alias("quantite_totale"),
        F.coalesce(F.datediff(ref, "date_inscription"), F.lit(0)).cast("double")
        .alias("anciennete"),
        F.coalesce(F.datediff("_last", "_first"), F.lit(0)).cast("double").alias("actif_jours"),
        *[F.coalesce(F.col(f"_n_{c}") / F.col("frequence"), F.lit(0.0)).alias(f"part_{c}")
          for c in CHANNELS])


@dataclass
class ChurnModel:
    model: PipelineModel
    test_auc: float
    test_accuracy: float
    baseline_accuracy: float


def split_column(seed: int = 42, test_share: float = 0.2):
    return F.when(F.rand(seed) < test_share, F.lit("test")).otherwise(F.lit("train"))


def train_churn_model(features: DataFrame, seed: int = 42, test_share: float = 0.2) -> ChurnModel:
    """Fit the pipeline on the labeled training rows and measure it on the
    held-out rows. ``features`` should be persisted: the split is drawn once
    per row from a seeded generator."""
    labeled = features.filter(F.col("label").isNotNull())
    train = labeled.filter(F.col("split") == "train")
    test = labeled.filter(F.col("split") == "test")
    # Balance the classes: each class weighs half of the training set.
    share = train.agg(F.avg("label").alias("p")).collect()[0]["p"] or 0.5
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", weightCol="weight", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(weighted)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    stats = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                       F.avg("label").alias("p")).collect()[0]
    p = stats["p"] or 0.0
    return ChurnModel(model, float(auc), float(stats["acc"] or 0.0), float(max(p, 1 - p)))


def score_customers(model: ChurnModel, features: DataFrame) -> DataFrame:
    """Every customer with its probability of having left and the predicted
    class."""
    scored = model.model.transform(features)
    return scored.select(
        "id_client", "statut_membre", F.col("label").cast("int").alias("label"),
        F.when(F.col("label").isNull(), F.lit("unlabeled")).otherwise(F.col("split"))
        .alias("split"),
        vector_to_array("probability")[1].alias("proba_depart"),
        F.col("prediction").cast("int").alias("prediction"))


def churn_risk_by_segment(scored: DataFrame, rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean churn probability and expected departures per (RFM segment,
    customer country), over scored buyers that are still members (not
    labeled as gone), for targeting retention."""
    active = scored.filter(F.col("label").isNull() | (F.col("label") == 0))
    return (active.join(rfm.select("id_client", "segment"), "id_client")
            .join(customers.select("id_client", "pays"), "id_client")
            .groupBy("segment", "pays")
            .agg(F.count(F.lit(1)).alias("nb_clients"),
                 F.avg("proba_depart").alias("proba_moyenne"),
                 F.sum("proba_depart").alias("departs_attendus")))
