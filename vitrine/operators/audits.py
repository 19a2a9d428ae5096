"""Audit and drill-down reports over Sales, customers and the catalogue.

As in the main reports, sales are aggregated on the finest key a report
needs before joining customer or article attributes, so joins carry one row
per (buyer, key) instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import month_label


def price_lines(sales_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each sale priced from the catalogue (prix * quantite, exact) next to
    the amount recorded."""
    return (sales_df.join(catalogue.select("id_article", "prix"), "id_article")
            .select("id_transaction", "id_article", "quantite", "prix",
                    (F.col("prix") * F.col("quantite")).alias("prix_catalogue"),
                    "prix_total"))


def price_mismatch_audit(lines: DataFrame) -> DataFrame:
    """Priced lines whose recorded amount differs from the catalogue amount,
    with the exact gap (negative for a discount)."""
    return (lines.filter(F.col("prix_total") != F.col("prix_catalogue"))
            .withColumn("ecart", (F.col("prix_total") - F.col("prix_catalogue"))
                        .cast("decimal(20,2)")))


def purchases_before_signup(sales_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales dated strictly before the buyer's sign-up date."""
    return (sales_df.select("id_transaction", "id_client", "date_achat")
            .join(customers.select("id_client", "date_inscription"), "id_client")
            .filter(F.col("date_achat") < F.col("date_inscription"))
            .select("id_transaction", "id_client", "date_achat", "date_inscription",
                    F.datediff("date_inscription", "date_achat").cast("int").alias("jours_avant")))


def customer_purchase_summary(sales_df: DataFrame) -> DataFrame:
    """Per buyer: first and last purchase, sales, distinct articles, units,
    exact spend and favourite channel (most sales, ties by smaller name)."""
    totals = sales_df.groupBy("id_client").agg(
        F.min("date_achat").alias("premier_achat"), F.max("date_achat").alias("dernier_achat"),
        F.count(F.lit(1)).alias("nb_achats"),
        F.count_distinct("id_article").alias("nb_articles"),
        F.sum("quantite").cast("long").alias("quantite_totale"),
        F.sum("prix_total").cast("decimal(20,2)").alias("depense_totale"))
    per_channel = sales_df.groupBy("id_client", "canal").agg(F.count(F.lit(1)).alias("_n"))
    favourite = per_channel.groupBy("id_client").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), "canal")).alias("_f")).select(
        "id_client", F.col("_f.canal").alias("canal_prefere"))
    return totals.join(favourite, "id_client")


def top_articles_per_country(sales_df: DataFrame, customers: DataFrame,
                             catalogue: DataFrame, k: int = 3) -> DataFrame:
    """Per buyer country (NULL its own group), the ``k`` articles with most
    revenue, ties by smaller id; ``rang`` 1..k."""
    per_buyer = sales_df.groupBy("id_client", "id_article").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("prix_total").alias("_t"))
    per_country = (per_buyer.join(customers.select("id_client", "pays"), "id_client")
                   .groupBy("pays", "id_article")
                   .agg(F.sum("_t").cast("decimal(20,2)").alias("ca_total"),
                        F.sum("_n").alias("nb_ventes")))
    rank = Window.partitionBy("pays").orderBy(F.col("ca_total").desc(), F.col("id_article"))
    top = (per_country.withColumn("rang", F.row_number().over(rank).cast("int"))
           .filter(F.col("rang") <= k))
    return (top.join(catalogue.select("id_article", "nom"), "id_article")
            .select("pays", "rang", "id_article", "nom", "ca_total", "nb_ventes"))


def monthly_revenue_by_country_channel(sales_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales and exact revenue per (month, buyer country, channel)."""
    per_buyer = sales_df.groupBy("id_client", month_label(F.col("date_achat")).alias("mois"),
                                 "canal").agg(F.count(F.lit(1)).alias("_n"),
                                              F.sum("prix_total").alias("_t"))
    return (per_buyer.join(customers.select("id_client", "pays"), "id_client")
            .groupBy("mois", "pays", "canal")
            .agg(F.sum("_n").alias("nb_ventes"),
                 F.sum("_t").cast("decimal(20,2)").alias("ca_total")))


def unsold_articles(catalogue: DataFrame, sales_df: DataFrame, cats: DataFrame) -> DataFrame:
    """Catalogue articles without any sale, with their number of categories."""
    unsold = catalogue.join(sales_df.select("id_article"), "id_article", "left_anti")
    counts = cats.groupBy("id_article").agg(F.count(F.lit(1)).alias("nb_categories"))
    return (unsold.join(counts, "id_article", "left")
            .select("id_article", "nom", "saison", "prix",
                    F.coalesce(F.col("nb_categories"), F.lit(0)).cast("long")
                    .alias("nb_categories")))


CUSTOMER_ATTRIBUTES = ["age", "statut_membre", "pays", "date_inscription"]


def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids with at least two distinct rows, and the columns whose
    values differ (NULL counts as a value; strings compare byte-wise)."""
    distinct_rows = customers.groupBy("id_client", *CUSTOMER_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("nb_lignes"), F.count(F.lit(1)).alias("nb_distinctes")]
    for c in CUSTOMER_ATTRIBUTES:
        aggs += [F.min(F.struct(c)).alias(f"_lo_{c}"), F.max(F.struct(c)).alias(f"_hi_{c}")]
    per_id = distinct_rows.groupBy("id_client").agg(*aggs)
    differing = [F.when(~F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")), F.lit(c))
                 for c in CUSTOMER_ATTRIBUTES]
    return (per_id.filter(F.col("nb_distinctes") >= 2)
            .select("id_client", "nb_lignes", "nb_distinctes",
                    F.concat_ws(",", *differing).alias("colonnes")))


def segment_revenue_by_channel(sales_df: DataFrame, rfm: DataFrame) -> DataFrame:
    """Sales and exact revenue per (RFM segment, channel)."""
    per_buyer = sales_df.groupBy("id_client", "canal").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("prix_total").alias("_t"))
    return (per_buyer.join(rfm.select("id_client", "segment"), "id_client")
            .groupBy("segment", "canal")
            .agg(F.sum("_n").alias("nb_ventes"),
                 F.sum("_t").cast("decimal(20,2)").alias("ca_total")))


def late_arrivals_report(purchases: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per month of purchase: rows, rows arriving more than
    ``late_after_days`` days after the purchase date, and the worst delay.
    Every feed row counts, resends and corrections included."""
    delay = F.datediff(F.to_date("recu_le"), F.col("date_achat"))
    return (purchases.filter(F.col("date_achat").isNotNull())
            .groupBy(month_label(F.col("date_achat")).alias("mois"))
            .agg(F.count(F.lit(1)).alias("nb_lignes"),
                 F.count_if(delay > late_after_days).alias("nb_tardives"),
                 F.max(delay).cast("int").alias("retard_max_jours")))
