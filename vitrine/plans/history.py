"""Jobs on how buyers, memberships and reported revenue develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import history as H
from vitrine.plans.inputs import SALES_CTES, RetailInputs


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each quarter's new buyers still buy later, and what they spend."""
    return H.cohort_retention(RetailInputs(spark, folder).sales)


COHORT_RETENTION_SQL = SALES_CTES + """,
first AS (SELECT id_client, date_trunc('quarter', min(date_achat)) AS cohorte FROM sales GROUP BY 1),
sizes AS (SELECT cohorte, count(*) AS nb_clients FROM first GROUP BY 1)
SELECT CAST(cohorte AS DATE), datediff('quarter', cohorte, date_achat) AS trimestre, any_value(nb_clients),
       count(DISTINCT id_client), count(DISTINCT id_client) / any_value(nb_clients), sum(prix_total)
FROM sales JOIN first USING (id_client) JOIN sizes USING (cohorte) GROUP BY 1, 2
"""


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue changed at later closings, by late and corrected purchases."""
    inp = RetailInputs(spark, folder)
    return H.revenue_restatements(inp.purchases, inp.customers_raw, inp.articles_raw)


# Builds the whole books of every closing and compares each with the one before.
REVENUE_RESTATEMENTS_SQL = """
WITH closings AS (
  SELECT unnest(generate_series(date_trunc('month', min(recu_le)),
                                date_trunc('month', max(recu_le)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS c
  FROM purchases
),
held AS (
  SELECT c, p.* FROM closings JOIN purchases p ON p.recu_le < c
  QUALIFY row_number() OVER (PARTITION BY c, id_transaction ORDER BY recu_le DESC) = 1
),
books AS (
  SELECT c, strftime(date_achat, '%Y-%m') AS mois, count(*) AS n, sum(prix_total) AS ca FROM held
  WHERE date_achat IS NOT NULL AND quantite > 0 AND prix_total IS NOT NULL AND canal IS NOT NULL
    AND id_client IN (SELECT id_client FROM customers) AND id_article IN (SELECT id_article FROM articles)
  GROUP BY ALL
),
every AS (
  SELECT m.mois, closings.c, coalesce(n, 0) AS n, coalesce(ca, 0) AS ca
  FROM (SELECT DISTINCT mois FROM books) m CROSS JOIN closings
  LEFT JOIN books ON books.mois = m.mois AND books.c = closings.c
),
compared AS (
  SELECT *, lag(n, 1, 0) OVER w AS n0, lag(ca, 1, 0) OVER w AS ca0 FROM every
  WINDOW w AS (PARTITION BY mois ORDER BY c)
)
SELECT mois, CAST(c AS DATE), n, ca, ca - ca0 FROM compared WHERE n <> n0 OR ca <> ca0
"""


def membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's membership periods, with the sales of each."""
    inp = RetailInputs(spark, folder)
    return H.membership_history(inp.customers, inp.table("status_changes"), inp.sales)


MEMBERSHIP_HISTORY_SQL = SALES_CTES + """,
changes AS (
  SELECT DISTINCT id_client, date_effet, lower(trim(statut_membre)) AS statut FROM status_changes
  WHERE id_client IN (SELECT id_client FROM customers)
),
starts AS (
  SELECT * FROM changes
  QUALIFY lag(statut) OVER (PARTITION BY id_client ORDER BY date_effet) IS DISTINCT FROM statut
),
bounds AS (
  SELECT id_client, NULL AS debut, CASE WHEN id_client NOT IN (SELECT id_client FROM changes)
                                        THEN lower(trim(statut_membre)) END AS statut FROM cust
  UNION ALL SELECT id_client, date_effet, statut FROM starts
),
periods AS (
  SELECT *, row_number() OVER w AS periode, lead(debut) OVER w AS next FROM bounds
  WINDOW w AS (PARTITION BY id_client ORDER BY debut NULLS FIRST)
)
SELECT p.id_client, periode, statut, debut, CAST(next - INTERVAL 1 DAY AS DATE), count(id_transaction),
       coalesce(sum(prix_total), 0)
FROM periods p LEFT JOIN sales s ON s.id_client = p.id_client
  AND (debut IS NULL OR date_achat >= debut) AND (next IS NULL OR date_achat < next)
GROUP BY ALL
"""
