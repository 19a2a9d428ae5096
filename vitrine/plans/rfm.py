"""RFM jobs: metrics, scores, segments and their movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import rfm as M
from vitrine.plans.inputs import SALES_CTES, RetailInputs


def metrics_of(inp: RetailInputs) -> DataFrame:
    return M.rfm_metrics(inp.sales, M.DATE_REF)


def scores_of(inp: RetailInputs) -> DataFrame:
    return M.rfm_scores(metrics_of(inp))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend of every buyer at 2024-01-01."""
    return metrics_of(RetailInputs(spark, folder))


def rfm_recency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Recency quintile of every buyer, most recent scoring 5."""
    return M.rfm_recency_score(metrics_of(RetailInputs(spark, folder)))


def rfm_frequency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency quintile of every buyer, ties split by customer id."""
    return M.rfm_frequency_score(metrics_of(RetailInputs(spark, folder)))


def rfm_monetary_score(spark: SparkSession, folder: str) -> DataFrame:
    """Spend quintile of every buyer, ties split by customer id."""
    return M.rfm_monetary_score(metrics_of(RetailInputs(spark, folder)))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Full RFM scoring of every buyer."""
    return scores_of(RetailInputs(spark, folder))


def rfm_segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers per RFM segment."""
    return M.rfm_segment_distribution(scores_of(RetailInputs(spark, folder)))


def rfm_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes and spend per customer country."""
    inp = RetailInputs(spark, folder)
    return M.rfm_by_country(scores_of(inp), inp.customers)


def rfm_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter by quarter segment movements, 2020-04-01 to 2024-01-01."""
    return M.rfm_segment_migration(RetailInputs(spark, folder).sales, M.quarter_starts())


def rfm_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's RFM segment at every quarter start, 2020-04-01 to
    2024-01-01."""
    return M.rfm_segment_history(RetailInputs(spark, folder).sales, M.quarter_starts())


def _bin(r: str, n: str) -> str:
    return f"(CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, (5 * ({r} - 1) + {n} - 2) // ({n} - 1)) END)"


RFM_CTES = SALES_CTES + f""",
metrics AS (
  SELECT id_client, CAST(datediff('day', max(date_achat), DATE '2024-01-01') AS INTEGER) AS recence,
         count(*) AS frequence, CAST(sum(prix_total) AS DECIMAL(20,2)) AS montant
  FROM sales GROUP BY id_client
),
scored AS (
  SELECT id_client, recence, frequence, montant,
    CAST(6 - {_bin('rank() OVER (ORDER BY recence)', 'count(*) OVER ()')} AS INTEGER) AS score_r,
    CAST({_bin('row_number() OVER (ORDER BY frequence, id_client)', 'count(*) OVER ()')} AS INTEGER) AS score_f,
    CAST({_bin('row_number() OVER (ORDER BY montant, id_client)', 'count(*) OVER ()')} AS INTEGER) AS score_m
  FROM metrics
),
rfm AS (
  SELECT *, CAST(score_r + score_f + score_m AS INTEGER) AS score_rfm,
    CASE WHEN score_r + score_f + score_m >= 13 THEN 'Champion'
         WHEN score_r + score_f + score_m >= 10 THEN 'Fidèle'
         WHEN score_r + score_f + score_m >= 7 THEN 'Potentiel'
         WHEN score_r + score_f + score_m >= 5 THEN 'À risque'
         ELSE 'Inactif' END AS segment
  FROM scored
)
"""

RFM_METRICS_SQL = RFM_CTES + "SELECT * FROM metrics"
RFM_RECENCY_SCORE_SQL = RFM_CTES + "SELECT id_client, recence, score_r FROM rfm"
RFM_FREQUENCY_SCORE_SQL = RFM_CTES + "SELECT id_client, frequence, score_f FROM rfm"
RFM_MONETARY_SCORE_SQL = RFM_CTES + "SELECT id_client, montant, score_m FROM rfm"
RFM_SCORES_SQL = RFM_CTES + """
SELECT id_client, recence, frequence, montant, score_r, score_f, score_m, score_rfm, segment FROM rfm
"""
RFM_SEGMENT_DISTRIBUTION_SQL = RFM_CTES + """
SELECT segment, count(*) AS nb_clients FROM rfm GROUP BY segment
"""
RFM_BY_COUNTRY_SQL = RFM_CTES + """
SELECT c.pays, r.segment, count(*) AS nb_clients, CAST(sum(r.montant) AS DECIMAL(20,2)) AS montant_total
FROM rfm r JOIN cust c ON r.id_client = c.id_client GROUP BY c.pays, r.segment
"""

SNAPSHOT_CTES = SALES_CTES + f""",
snaps AS (
  SELECT i AS s, CAST(DATE '2020-04-01' + to_months(CAST(3 * i AS INTEGER)) AS DATE) AS d
  FROM range(16) t(i)
),
m AS (
  SELECT p.s, p.d, x.id_client,
         datediff('day', max(x.date_achat), p.d) AS recence, count(*) AS frequence,
         sum(x.prix_total) AS montant
  FROM snaps p JOIN sales x ON x.date_achat < p.d GROUP BY p.s, p.d, x.id_client
),
sc AS (
  SELECT s, d, id_client,
    6 - {_bin('rank() OVER (PARTITION BY s ORDER BY recence)', 'count(*) OVER (PARTITION BY s)')}
    + {_bin('row_number() OVER (PARTITION BY s ORDER BY frequence, id_client)', 'count(*) OVER (PARTITION BY s)')}
    + {_bin('row_number() OVER (PARTITION BY s ORDER BY montant, id_client)', 'count(*) OVER (PARTITION BY s)')}
    AS total
  FROM m
),
seg AS (
  SELECT s, d, id_client,
    CASE WHEN total >= 13 THEN 'Champion' WHEN total >= 10 THEN 'Fidèle'
         WHEN total >= 7 THEN 'Potentiel' WHEN total >= 5 THEN 'À risque' ELSE 'Inactif' END AS segment
  FROM sc
)
"""

RFM_SEGMENT_MIGRATION_SQL = SNAPSHOT_CTES + """
SELECT a.d AS date_ref, b.segment AS segment_from, a.segment AS segment_to, count(*) AS nb_clients
FROM seg a LEFT JOIN seg b ON b.s = a.s - 1 AND b.id_client = a.id_client
GROUP BY a.d, b.segment, a.segment
"""

RFM_SEGMENT_HISTORY_SQL = SNAPSHOT_CTES + """
SELECT s.d AS date_ref, s.id_client, CAST(m.recence AS INTEGER) AS recence, m.frequence,
       CAST(m.montant AS DECIMAL(20,2)) AS montant, CAST(c.total AS INTEGER) AS score_rfm, s.segment
FROM seg s JOIN m ON m.s = s.s AND m.id_client = s.id_client
JOIN sc c ON c.s = s.s AND c.id_client = s.id_client
"""
