"""Dashboard jobs: the fact, its filters, the KPI row and the five charts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import dashboard as D
from vitrine.plans.inputs import RetailInputs, half_up_sql
from vitrine.plans.rfm import RFM_CTES, scores_of

# The selection the filtered views are shown with.
EXAMPLE_FILTER = D.SalesFilter(saison="Hiver", pays="France",
                               canaux=("online", "application"),
                               segments=("Champion", "Fidèle"))
EXAMPLE_SEGMENTS = ("Champion", "Inactif", "Potentiel")


def fact_of(inp: RetailInputs, per_category: bool = True) -> DataFrame:
    return D.sales_fact(inp.sales, inp.customers, inp.catalogue, inp.categories, per_category)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sale and category of its article."""
    return fact_of(RetailInputs(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Values offered by the season, channel, country and segment filters."""
    inp = RetailInputs(spark, folder)
    return D.filter_options(fact_of(inp), scores_of(inp))


def filtered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of winter sales to France, online or by app, by Champion or
    Fidèle customers."""
    inp = RetailInputs(spark, folder)
    return D.filter_sales(fact_of(inp), scores_of(inp), EXAMPLE_FILTER)


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPI row, a sale counting once per category."""
    return D.sales_kpis(fact_of(RetailInputs(spark, folder)))


def sales_kpis_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """KPI row, each sale counting once."""
    return D.sales_kpis(fact_of(RetailInputs(spark, folder), per_category=False))


def revenue_by_season_category(spark: SparkSession, folder: str) -> DataFrame:
    """Bar chart: revenue per season and category."""
    return D.revenue_by_season_category(fact_of(RetailInputs(spark, folder)))


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Donut chart: revenue share per channel."""
    return D.channel_share(fact_of(RetailInputs(spark, folder)))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line chart: revenue per month."""
    return D.monthly_revenue(fact_of(RetailInputs(spark, folder)))


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bar chart: buyers of the Champion, Inactif and Potentiel segments."""
    return D.segment_sizes(scores_of(RetailInputs(spark, folder)), EXAMPLE_SEGMENTS)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Bar chart: the ten categories with most revenue."""
    return D.top_categories(fact_of(RetailInputs(spark, folder)), 10)


def refresh_dashboard_datasets(fact: DataFrame, rfm: DataFrame, selection: D.SalesFilter,
                               out_dir: str) -> DataFrame:
    """Rebuild every dashboard dataset under one selection and write each to
    ``out_dir/<name>`` (replacing the previous refresh).

    The filtered fact is persisted once and feeds the KPI row and the four
    fact charts; the segment chart reads the RFM table under the segment
    filter only. Returns (dataset, rows) read back from what was written.
    """
    rfm = rfm.persist(StorageLevel.MEMORY_AND_DISK)
    filtered = D.filter_sales(fact, rfm, selection).persist(StorageLevel.MEMORY_AND_DISK)
    datasets = {
        "filter_options": D.filter_options(fact, rfm),
        "sales_kpis": D.sales_kpis(filtered),
        "revenue_by_season_category": D.revenue_by_season_category(filtered),
        "channel_share": D.channel_share(filtered),
        "monthly_revenue": D.monthly_revenue(filtered),
        "segment_sizes": D.segment_sizes(rfm, selection.segments),
        "top_categories": D.top_categories(filtered, 10),
    }
    spark = fact.sparkSession
    parts = []
    for name, df in datasets.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("dataset"), "rows"))
    filtered.unpersist()
    rfm.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dashboard datasets under the example selection, in a
    fresh folder under the shared checkpoint folder."""
    from vitrine.session import scratch_dir
    inp = RetailInputs(spark, folder)
    return refresh_dashboard_datasets(fact_of(inp), scores_of(inp), EXAMPLE_FILTER,
                                      scratch_dir(spark, "dashboard"))


FACT_CTES = RFM_CTES + """,
fact AS (
  SELECT s.id_transaction, s.id_client, s.date_achat, s.prix_total, s.quantite, s.canal,
         a.nom AS article, a.saison, a.couleur, a.prix AS prix_unitaire, k.nom_group AS categorie,
         c.pays, c.statut_membre, c.age
  FROM sales s JOIN cust c ON s.id_client = c.id_client
  JOIN art a ON s.id_article = a.id_article
  LEFT JOIN cat k ON s.id_article = k.id_article
),
fact1 AS (
  SELECT s.id_transaction, s.id_client, s.date_achat, s.prix_total, s.quantite, s.canal,
         a.nom AS article, a.saison, a.couleur, a.prix AS prix_unitaire
  FROM sales s JOIN art a ON s.id_article = a.id_article
)
"""

SALES_FACT_SQL = FACT_CTES + "SELECT * FROM fact"

FILTER_OPTIONS_SQL = FACT_CTES + """
SELECT DISTINCT 'saison' AS dimension, saison AS value FROM fact WHERE saison IS NOT NULL
UNION SELECT DISTINCT 'canal', canal FROM fact WHERE canal IS NOT NULL
UNION SELECT DISTINCT 'pays', pays FROM fact WHERE pays IS NOT NULL
UNION SELECT DISTINCT 'segment', segment FROM rfm
"""

FILTERED_SALES_SQL = FACT_CTES + """
SELECT * FROM fact
WHERE saison = 'Hiver' AND pays = 'France' AND canal IN ('online', 'application')
  AND id_client IN (SELECT id_client FROM rfm WHERE segment IN ('Champion', 'Fidèle'))
"""


def _kpi_sql(source: str) -> str:
    return f"""
SELECT ca_total, nb_lignes, nb_clients, nb_transactions,
       coalesce({half_up_sql('ca_total', 'nb_lignes')}, 0) AS panier_moyen,
       coalesce({half_up_sql('prix', 'nb_lignes')}, 0) AS prix_unitaire_moyen
FROM (SELECT CAST(coalesce(sum(prix_total), 0) AS DECIMAL(20,2)) AS ca_total, count(*) AS nb_lignes,
             count(DISTINCT id_client) AS nb_clients, count(DISTINCT id_transaction) AS nb_transactions,
             coalesce(sum(prix_unitaire), 0) AS prix
      FROM {source}) k
"""


SALES_KPIS_SQL = FACT_CTES + _kpi_sql("fact")
SALES_KPIS_PER_TRANSACTION_SQL = FACT_CTES + _kpi_sql("fact1")

REVENUE_BY_SEASON_CATEGORY_SQL = FACT_CTES + """
SELECT saison, categorie, CAST(sum(prix_total) AS DECIMAL(20,2)) AS prix_total FROM fact
WHERE saison IS NOT NULL AND categorie IS NOT NULL GROUP BY saison, categorie
"""

CHANNEL_SHARE_SQL = FACT_CTES + """
SELECT canal, prix_total,
  CAST(CAST((2 * CAST(prix_total * 100 AS HUGEINT) * 10000 + CAST(t * 100 AS HUGEINT))
       // (2 * CAST(t * 100 AS HUGEINT)) AS DOUBLE) / 100 AS DECIMAL(8,2)) AS part_pct
FROM (SELECT canal, CAST(sum(prix_total) AS DECIMAL(20,2)) AS prix_total,
             sum(sum(prix_total)) OVER () AS t
      FROM fact GROUP BY canal)
"""

MONTHLY_REVENUE_SQL = FACT_CTES + """
SELECT strftime(date_achat, '%Y-%m') AS mois, CAST(sum(prix_total) AS DECIMAL(20,2)) AS prix_total
FROM fact GROUP BY 1
"""

SEGMENT_SIZES_SQL = FACT_CTES + """
SELECT segment, count(*) AS nb_clients FROM rfm
WHERE segment IN ('Champion', 'Inactif', 'Potentiel') GROUP BY segment
"""

TOP_CATEGORIES_SQL = FACT_CTES + """
SELECT categorie, CAST(sum(prix_total) AS DECIMAL(20,2)) AS prix_total FROM fact
WHERE categorie IS NOT NULL GROUP BY categorie ORDER BY prix_total DESC, categorie LIMIT 10
"""
