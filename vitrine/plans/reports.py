"""Sales report jobs, with the reference SQL each is checked against."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import reports as R
from vitrine.plans.inputs import SALES_CTES, RetailInputs, half_up_sql

SEASON_VIEW = "vue_ventes_par_saison"
TOP_ARTICLES_VIEW = "vue_top_articles"


def priciest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most expensive summer articles."""
    return R.priciest_articles(RetailInputs(spark, folder).catalogue, "Été", 10)


PRICIEST_ARTICLES_SQL = SALES_CTES + """
SELECT id_article, nom, couleur, prix FROM art WHERE saison = 'Été'
ORDER BY prix DESC, id_article LIMIT 10
"""


def big_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers who spent strictly more than 500.00."""
    return R.big_spenders(RetailInputs(spark, folder).sales, Decimal("500.00"))


BIG_SPENDERS_SQL = SALES_CTES + """
SELECT id_client, count(*) AS nb_achats, CAST(sum(prix_total) AS DECIMAL(20,2)) AS depense_totale
FROM sales GROUP BY id_client HAVING sum(prix_total) > 500
"""


def latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest sale x category rows with customer and article."""
    inp = RetailInputs(spark, folder)
    return R.latest_sales(inp.sales, inp.customers, inp.catalogue, inp.categories, 50)


LATEST_SALES_SQL = SALES_CTES + """
SELECT s.id_transaction, s.id_client, c.pays, a.nom AS article, a.saison,
       k.nom_group AS categorie, s.date_achat, s.prix_total, s.canal
FROM sales s JOIN cust c ON s.id_client = c.id_client
JOIN art a ON s.id_article = a.id_article
JOIN cat k ON s.id_article = k.id_article
ORDER BY s.date_achat DESC, s.id_transaction, k.id_group LIMIT 50
"""


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, sales, buyers and revenue per buyer for each country."""
    inp = RetailInputs(spark, folder)
    return R.revenue_by_country(inp.sales, inp.customers)


REVENUE_BY_COUNTRY_SQL = SALES_CTES + f"""
SELECT pays, nb_transactions, ca_total, nb_clients,
       {half_up_sql('ca_total', 'nb_clients')} AS ca_par_client
FROM (
  SELECT c.pays, count(*) AS nb_transactions, CAST(sum(s.prix_total) AS DECIMAL(20,2)) AS ca_total,
         count(DISTINCT s.id_client) AS nb_clients
  FROM sales s JOIN cust c ON s.id_client = c.id_client GROUP BY c.pays
)
"""


def articles_above_season_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Articles priced above their season's mean price."""
    return R.articles_above_season_avg(RetailInputs(spark, folder).catalogue)


ARTICLES_ABOVE_SEASON_AVG_SQL = SALES_CTES + f"""
SELECT a.id_article, a.nom, a.saison, a.prix,
       {half_up_sql('m.total', 'm.n', precision=12)} AS prix_moyen_saison
FROM art a JOIN (SELECT saison, sum(prix) AS total, count(*) AS n FROM art
                 WHERE saison IS NOT NULL GROUP BY saison) m ON a.saison = m.saison
WHERE a.prix * m.n > m.total
"""


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and average basket per channel."""
    return R.revenue_by_channel(RetailInputs(spark, folder).sales)


REVENUE_BY_CHANNEL_SQL = SALES_CTES + f"""
SELECT canal, nb_commandes, ca_total, {half_up_sql('ca_total', 'nb_commandes')} AS panier_moyen
FROM (SELECT canal, count(*) AS nb_commandes, CAST(sum(prix_total) AS DECIMAL(20,2)) AS ca_total
      FROM sales GROUP BY canal)
"""


def top_group_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling category of each article season."""
    inp = RetailInputs(spark, folder)
    return R.top_group_per_season(inp.sales, inp.catalogue, inp.categories)


TOP_GROUP_PER_SEASON_SQL = SALES_CTES + """
SELECT saison, nom_group, ca_total, nb_ventes FROM (
  SELECT a.saison, k.nom_group, CAST(sum(s.prix_total) AS DECIMAL(20,2)) AS ca_total,
         count(*) AS nb_ventes
  FROM sales s JOIN art a ON s.id_article = a.id_article JOIN cat k ON s.id_article = k.id_article
  GROUP BY a.saison, k.id_group, k.nom_group
)
QUALIFY row_number() OVER (PARTITION BY saison ORDER BY ca_total DESC, nom_group) = 1
"""


def sales_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and average basket per article season; also registered
    as the view ``vue_ventes_par_saison``."""
    inp = RetailInputs(spark, folder)
    out = R.sales_by_season(inp.sales, inp.catalogue)
    out.createOrReplaceTempView(SEASON_VIEW)
    return out


SALES_BY_SEASON_SQL = SALES_CTES + f"""
SELECT saison, nb_ventes, chiffre_affaires,
       {half_up_sql('chiffre_affaires', 'nb_ventes')} AS panier_moyen
FROM (SELECT a.saison, count(*) AS nb_ventes,
             CAST(sum(s.prix_total) AS DECIMAL(20,2)) AS chiffre_affaires
      FROM sales s JOIN art a ON s.id_article = a.id_article GROUP BY a.saison)
"""


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue of every sold article, once per category; also
    registered as the view ``vue_top_articles``."""
    inp = RetailInputs(spark, folder)
    out = R.top_articles(inp.sales, inp.catalogue, inp.categories)
    out.createOrReplaceTempView(TOP_ARTICLES_VIEW)
    return out


TOP_ARTICLES_SQL = SALES_CTES + """
SELECT t.id_article, a.nom, a.saison, k.nom_group, t.nb_ventes, t.ca_total
FROM (SELECT id_article, count(*) AS nb_ventes, CAST(sum(prix_total) AS DECIMAL(20,2)) AS ca_total
      FROM sales GROUP BY id_article) t
JOIN art a ON t.id_article = a.id_article
LEFT JOIN cat k ON t.id_article = k.id_article
"""


def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten biggest spenders of France."""
    inp = RetailInputs(spark, folder)
    return R.top_customers_by_country(inp.sales, inp.customers, "France", 10)


TOP_CUSTOMERS_BY_COUNTRY_SQL = SALES_CTES + """
SELECT s.id_client, c.pays, c.statut_membre,
       CAST(sum(s.prix_total) AS DECIMAL(20,2)) AS depense_totale, count(*) AS nb_achats
FROM sales s JOIN cust c ON s.id_client = c.id_client
WHERE c.pays = 'France'
GROUP BY s.id_client, c.pays, c.statut_membre
ORDER BY depense_totale DESC, s.id_client LIMIT 10
"""
