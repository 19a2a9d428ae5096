"""Audit and drill-down jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import audits as A
from vitrine.plans.inputs import SALES_CTES, RetailInputs
from vitrine.plans.rfm import RFM_CTES, scores_of


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale priced from the catalogue next to its recorded amount."""
    inp = RetailInputs(spark, folder)
    return A.price_lines(inp.sales, inp.catalogue)


def price_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose amount differs from catalogue price times quantity."""
    inp = RetailInputs(spark, folder)
    return A.price_mismatch_audit(A.price_lines(inp.sales, inp.catalogue))


def purchases_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dated before the buyer signed up."""
    inp = RetailInputs(spark, folder)
    return A.purchases_before_signup(inp.sales, inp.customers)


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: dates, counts, spend and favourite channel."""
    return A.customer_purchase_summary(RetailInputs(spark, folder).sales)


def top_articles_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling articles of each country."""
    inp = RetailInputs(spark, folder)
    return A.top_articles_per_country(inp.sales, inp.customers, inp.catalogue, 3)


def monthly_revenue_by_country_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per month, country and channel."""
    inp = RetailInputs(spark, folder)
    return A.monthly_revenue_by_country_channel(inp.sales, inp.customers)


def unsold_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue articles never sold."""
    inp = RetailInputs(spark, folder)
    return A.unsold_articles(inp.catalogue, inp.sales, inp.categories)


def customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids registered twice with different values."""
    return A.customer_conflicts(RetailInputs(spark, folder).customers_raw)


def segment_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per RFM segment and channel."""
    inp = RetailInputs(spark, folder)
    return A.segment_revenue_by_channel(inp.sales, scores_of(inp))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late feed rows arrive, per month of purchase."""
    return A.late_arrivals_report(RetailInputs(spark, folder).purchases)


PRICE_LINES_SQL = SALES_CTES + """
SELECT s.id_transaction, s.id_article, s.quantite, a.prix,
       CAST(a.prix * s.quantite AS DECIMAL(19,2)) AS prix_catalogue, s.prix_total
FROM sales s JOIN art a ON s.id_article = a.id_article
"""

PRICE_MISMATCH_AUDIT_SQL = SALES_CTES + """
SELECT s.id_transaction, s.id_article, s.quantite, a.prix,
       CAST(a.prix * s.quantite AS DECIMAL(19,2)) AS prix_catalogue, s.prix_total,
       CAST(s.prix_total - a.prix * s.quantite AS DECIMAL(20,2)) AS ecart
FROM sales s JOIN art a ON s.id_article = a.id_article
WHERE s.prix_total <> a.prix * s.quantite
"""

PURCHASES_BEFORE_SIGNUP_SQL = SALES_CTES + """
SELECT s.id_transaction, s.id_client, s.date_achat, c.date_inscription,
       CAST(datediff('day', s.date_achat, c.date_inscription) AS INTEGER) AS jours_avant
FROM sales s JOIN cust c ON s.id_client = c.id_client
WHERE s.date_achat < c.date_inscription
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = SALES_CTES + """,
fav AS (
  SELECT id_client, canal FROM (SELECT id_client, canal, count(*) AS n FROM sales GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY n DESC, canal) = 1
)
SELECT s.id_client, min(date_achat) AS premier_achat, max(date_achat) AS dernier_achat,
       count(*) AS nb_achats, count(DISTINCT id_article) AS nb_articles,
       CAST(sum(quantite) AS BIGINT) AS quantite_totale,
       CAST(sum(prix_total) AS DECIMAL(20,2)) AS depense_totale, f.canal AS canal_prefere
FROM sales s JOIN fav f ON s.id_client = f.id_client
GROUP BY s.id_client, f.canal
"""

TOP_ARTICLES_PER_COUNTRY_SQL = SALES_CTES + """
SELECT pays, CAST(rang AS INTEGER) AS rang, t.id_article, a.nom, ca_total, nb_ventes FROM (
  SELECT c.pays, s.id_article, CAST(sum(s.prix_total) AS DECIMAL(20,2)) AS ca_total, count(*) AS nb_ventes,
         row_number() OVER (PARTITION BY c.pays ORDER BY sum(s.prix_total) DESC, s.id_article) AS rang
  FROM sales s JOIN cust c ON s.id_client = c.id_client GROUP BY c.pays, s.id_article
) t JOIN art a ON t.id_article = a.id_article WHERE rang <= 3
"""

MONTHLY_REVENUE_BY_COUNTRY_CHANNEL_SQL = SALES_CTES + """
SELECT strftime(s.date_achat, '%Y-%m') AS mois, c.pays, s.canal, count(*) AS nb_ventes,
       CAST(sum(s.prix_total) AS DECIMAL(20,2)) AS ca_total
FROM sales s JOIN cust c ON s.id_client = c.id_client GROUP BY 1, 2, 3
"""

UNSOLD_ARTICLES_SQL = SALES_CTES + """
SELECT a.id_article, a.nom, a.saison, a.prix,
       (SELECT count(*) FROM cat k WHERE k.id_article = a.id_article) AS nb_categories
FROM art a WHERE a.id_article NOT IN (SELECT id_article FROM sales)
"""

CUSTOMER_CONFLICTS_SQL = """
SELECT id_client, count(*) AS nb_lignes,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM customers c2 WHERE c2.id_client = c.id_client)) AS nb_distinctes,
  concat_ws(',',
    CASE WHEN count(DISTINCT coalesce(CAST(age AS VARCHAR), '<null>')) > 1 THEN 'age' END,
    CASE WHEN count(DISTINCT coalesce('=' || statut_membre, '<null>')) > 1 THEN 'statut_membre' END,
    CASE WHEN count(DISTINCT coalesce('=' || pays, '<null>')) > 1 THEN 'pays' END,
    CASE WHEN count(DISTINCT coalesce(CAST(date_inscription AS VARCHAR), '<null>')) > 1 THEN 'date_inscription' END
  ) AS colonnes
FROM customers c GROUP BY id_client
HAVING (SELECT count(*) FROM (SELECT DISTINCT * FROM customers c2 WHERE c2.id_client = c.id_client)) >= 2
"""

SEGMENT_REVENUE_BY_CHANNEL_SQL = RFM_CTES + """
SELECT r.segment, s.canal, count(*) AS nb_ventes, CAST(sum(s.prix_total) AS DECIMAL(20,2)) AS ca_total
FROM sales s JOIN rfm r ON s.id_client = r.id_client GROUP BY 1, 2
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT strftime(date_achat, '%Y-%m') AS mois, count(*) AS nb_lignes,
       count(*) FILTER (WHERE datediff('day', date_achat, CAST(recu_le AS DATE)) > 3) AS nb_tardives,
       CAST(max(datediff('day', date_achat, CAST(recu_le AS DATE))) AS INTEGER) AS retard_max_jours
FROM purchases WHERE date_achat IS NOT NULL GROUP BY 1
"""
