"""The sales reports.

Inputs are the clean tables of :mod:`vitrine.operators.sales`: ``sales_df``
(Sales), ``customers`` (current customers), ``catalogue`` (one row per
article) and ``cats`` (categories). Sales are aggregated to one row per
article or per buyer before they meet dimension tables, so joins move
dimension-sized data instead of one row per sale, and a best-selling article
or a heavy buyer is pre-aggregated inside each map task.
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import round_ratio_half_up
from vitrine.operators.sales import article_totals, buyer_totals


def _nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


def priciest_articles(catalogue: DataFrame, saison: str = "Été", n: int = 10) -> DataFrame:
    """The ``n`` most expensive articles of one season, ties by smaller id.

    The season matches byte-wise (NFC); a NULL season never matches.
    """
    return (catalogue.filter(F.col("saison") == F.lit(_nfc(saison)))
            .orderBy(F.col("prix").desc(), F.col("id_article"))
            .limit(n)
            .select("id_article", "nom", "couleur", "prix"))


def big_spenders(sales_df: DataFrame, threshold: Decimal = Decimal("500.00")) -> DataFrame:
    """Buyers whose exact total spend is strictly above ``threshold``."""
    return (buyer_totals(sales_df)
            .filter(F.col("total") > F.lit(Decimal(threshold)))
            .select("id_client", F.col("nb").alias("nb_achats"),
                    F.col("total").alias("depense_totale")))


def latest_sales(sales_df: DataFrame, customers: DataFrame, catalogue: DataFrame,
                 cats: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest joined rows of sale x customer x article x category.

    A sale without category gives no row, one with two gives two. Order:
    date_achat desc, then id_transaction, then id_group. Each categorised sale
    yields at least one row, so the top ``n`` rows come from the top ``n``
    categorised sales: those are picked first with a map-side top-k, and only
    they are joined.
    """
    order = [F.col("date_achat").desc(), F.col("id_transaction")]
    categorised = cats.select("id_article").distinct()
    newest = (sales_df.join(categorised, "id_article", "left_semi")
              .orderBy(*order).limit(n))
    rows = (newest
            .join(customers.select("id_client", "pays"), "id_client")
            .join(catalogue.select("id_article", F.col("nom").alias("article"), "saison"),
                  "id_article")
            .join(cats, "id_article"))
    return (rows.orderBy(*order, F.col("id_group")).limit(n)
            .select("id_transaction", "id_client", "pays", "article", "saison",
                    F.col("nom_group").alias("categorie"), "date_achat",
                    "prix_total", "canal"))


def revenue_by_country(sales_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer country (as stored, NULL its own group): sales, exact revenue,
    distinct buyers and revenue per buyer rounded half away from zero."""
    per_buyer = buyer_totals(sales_df).join(customers.select("id_client", "pays"), "id_client")
    out = per_buyer.groupBy("pays").agg(
        F.sum("nb").alias("nb_transactions"),
        F.sum("total").cast("decimal(20,2)").alias("ca_total"),
        F.count(F.lit(1)).alias("nb_clients"))
    return out.select("pays", "nb_transactions", "ca_total", "nb_clients",
                      round_ratio_half_up(F.col("ca_total"), F.col("nb_clients"))
                      .alias("ca_par_client"))


def articles_above_season_avg(catalogue: DataFrame) -> DataFrame:
    """Articles priced strictly above their season's exact mean price.

    The comparison ``prix * count > total`` is exact; the mean is shown
    rounded to cents. A NULL season never qualifies.
    """
    per_season = (catalogue.filter(F.col("saison").isNotNull())
                  .groupBy("saison")
                  .agg(F.sum("prix").alias("_total"), F.count(F.lit(1)).alias("_n")))
    return (catalogue.join(per_season, "saison")
            .filter(F.col("prix") * F.col("_n") > F.col("_total"))
            .select("id_article", "nom", "saison", "prix",
                    round_ratio_half_up(F.col("_total"), F.col("_n"), precision=12)
                    .alias("prix_moyen_saison")))


def revenue_by_channel(sales_df: DataFrame) -> DataFrame:
    """Per channel as stored: sales, exact revenue and average basket."""
    out = sales_df.groupBy("canal").agg(
        F.count(F.lit(1)).alias("nb_commandes"),
        F.sum("prix_total").alias("ca_total"))
    return out.select("canal", "nb_commandes", "ca_total",
                      round_ratio_half_up(F.col("ca_total"), F.col("nb_commandes"))
                      .alias("panier_moyen"))


def season_category_totals(sales_df: DataFrame, catalogue: DataFrame,
                           cats: DataFrame) -> DataFrame:
    """Per (article season, category): ``ca_total`` and ``nb_ventes``.

    A sale counts once for each category of its article, and not at all
    without one.
    """
    per_article = article_totals(sales_df)
    return (per_article
            .join(catalogue.select("id_article", "saison"), "id_article")
            .join(cats, "id_article")
            .groupBy("saison", "id_group", "nom_group")
            .agg(F.sum("total").cast("decimal(20,2)").alias("ca_total"),
                 F.sum("nb").alias("nb_ventes")))


def top_group_per_season(sales_df: DataFrame, catalogue: DataFrame,
                         cats: DataFrame) -> DataFrame:
    """The best-selling category of each season (NULL its own season).

    Ranked on exact revenue, ties by smaller nom_group byte-wise.
    """
    totals = season_category_totals(sales_df, catalogue, cats)
    best = Window.partitionBy("saison").orderBy(F.col("ca_total").desc(), F.col("nom_group"))
    return (totals.withColumn("_rank", F.row_number().over(best))
            .filter(F.col("_rank") == 1)
            .select("saison", "nom_group", "ca_total", "nb_ventes"))


def sales_by_season(sales_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per article season (NULL its own group): sales, exact revenue and
    average basket. Each sale counts once whatever its categories."""
    out = (article_totals(sales_df)
           .join(catalogue.select("id_article", "saison"), "id_article")
           .groupBy("saison")
           .agg(F.sum("nb").alias("nb_ventes"),
                F.sum("total").cast("decimal(20,2)").alias("chiffre_affaires")))
    return out.select("saison", "nb_ventes", "chiffre_affaires",
                      round_ratio_half_up(F.col("chiffre_affaires"), F.col("nb_ventes"))
                      .alias("panier_moyen"))


def top_articles(sales_df: DataFrame, catalogue: DataFrame, cats: DataFrame) -> DataFrame:
    """Per sold article and category: the article's sales and revenue.

    An uncategorised article gives one row with a NULL nom_group.
    """
    per_article = article_totals(sales_df)
    return (per_article
            .join(catalogue.select("id_article", "nom", "saison"), "id_article")
            .join(cats.select("id_article", "nom_group"), "id_article", "left")
            .select("id_article", "nom", "saison", "nom_group",
                    F.col("nb").alias("nb_ventes"),
                    F.col("total").cast("decimal(20,2)").alias("ca_total")))


def top_customers_by_country(sales_df: DataFrame, customers: DataFrame,
                             pays: str = "France", limit: int = 10) -> DataFrame:
    """Top spenders among buyers of one country (exact bytes).

    Ties by smaller id_client; a negative ``limit`` means no limit.
    """
    local = customers.filter(F.col("pays") == F.lit(pays)).select(
        "id_client", "pays", "statut_membre")
    ranked = (buyer_totals(sales_df).join(local, "id_client")
              .select("id_client", "pays", "statut_membre",
                      F.col("total").alias("depense_totale"),
                      F.col("nb").alias("nb_achats"))
              .orderBy(F.col("depense_totale").desc(), F.col("id_client")))
    return ranked.limit(limit) if limit >= 0 else ranked
