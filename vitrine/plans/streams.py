"""Streaming jobs run to completion over a data folder's tables.

Each job streams the table's file(s) with ``availableNow``, writing to a
fresh store and checkpoint under the shared checkpoint folder, and returns
the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans.inputs import SALES_CTES, RetailInputs
from vitrine.plans.rfm import RFM_CTES
from vitrine.session import scratch_dir
from vitrine.sources.store import TableStore
from vitrine.sources.tables import stream_glob, table_path
from vitrine.streaming import csv_files as C
from vitrine.streaming import purchases as P


def _workspace(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    root = scratch_dir(spark, label)
    return TableStore(spark, f"{root}/store"), f"{root}/checkpoint"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return P.purchase_stream(spark, stream_glob(table_path(folder, "purchases")))


def ingest_purchase_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current purchases kept from the streamed feed."""
    store, checkpoint = _workspace(spark, "ingest")
    P._run(P.ingest_purchases(_feed(spark, folder), store, checkpoint))
    return P.read_current_purchases(store)


def stream_daily_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per channel from the streamed feed, corrections included."""
    inp = RetailInputs(spark, folder)
    store, checkpoint = _workspace(spark, "daily-channel")
    versions = P.purchase_versions(_feed(spark, folder), inp.customers_raw, inp.articles_raw)
    P._run(P.daily_channel_revenue(versions, store, checkpoint))
    return P.read_daily_channel_revenue(store)


def stream_rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer recency, frequency and spend from the streamed feed."""
    inp = RetailInputs(spark, folder)
    store, checkpoint = _workspace(spark, "rfm-stream")
    versions = P.purchase_versions(_feed(spark, folder), inp.customers_raw, inp.articles_raw)
    P._run(P.customer_metrics(versions, store, checkpoint))
    return P.read_rfm_metrics(store)


def stream_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows, ids, late rows and amount of the streamed feed."""
    store, checkpoint = _workspace(spark, "arrivals")
    P._run(P.arrival_monitor(_feed(spark, folder), store, checkpoint))
    return P.read_arrival_monitor(store)


def stream_daily_revenue_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue closed four days after the purchase date."""
    inp = RetailInputs(spark, folder)
    store, checkpoint = _workspace(spark, "cutoff")
    P._run(P.daily_revenue_cutoff(_feed(spark, folder), inp.customers_raw, inp.articles_raw,
                                  store, checkpoint))
    return P.read_daily_revenue_cutoff(store)


def stream_csv_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every uploaded file streamed through validation."""
    store, checkpoint = _workspace(spark, "csv-ingest")
    stream = C.csv_file_stream(spark, stream_glob(table_path(folder, "csv_files")))
    P._run(C.ingest_files(stream, store, checkpoint))
    return C.read_file_outcomes(store)


INGEST_PURCHASE_STREAM_SQL = """
SELECT * FROM purchases
QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY recu_le DESC) = 1
"""

STREAM_DAILY_CHANNEL_REVENUE_SQL = SALES_CTES + """
SELECT date_achat, canal, count(*) AS nb_ventes, CAST(sum(prix_total) AS DECIMAL(20,2)) AS ca_total
FROM sales GROUP BY 1, 2
"""

STREAM_RFM_METRICS_SQL = RFM_CTES + "SELECT * FROM metrics"

STREAM_ARRIVAL_MONITOR_SQL = """
SELECT date_trunc('hour', recu_le) AS heure, count(*) AS nb_lignes,
       count(DISTINCT id_transaction) AS nb_ids,
       count(*) FILTER (WHERE date_achat < CAST(recu_le AS DATE) - INTERVAL 3 DAY) AS nb_tardives,
       CAST(coalesce(sum(prix_total), 0) AS DECIMAL(20,2)) AS montant
FROM purchases GROUP BY 1
"""

STREAM_DAILY_REVENUE_CUTOFF_SQL = """
WITH ok AS (
  SELECT *, recu_le < CAST(date_achat + INTERVAL 4 DAY AS TIMESTAMP) AS on_time FROM purchases
  WHERE date_achat IS NOT NULL AND quantite IS NOT NULL AND prix_total IS NOT NULL
    AND canal IS NOT NULL AND quantite > 0
    AND id_client IN (SELECT id_client FROM customers)
    AND id_article IN (SELECT id_article FROM articles)
),
marked AS (
  SELECT *, recu_le >= lag(date_achat) OVER w + INTERVAL 4 DAY AS too_late
  FROM (SELECT DISTINCT id_transaction, recu_le, date_achat, prix_total FROM ok WHERE on_time)
  WINDOW w AS (PARTITION BY id_transaction ORDER BY recu_le)
),
counted AS (
  SELECT id_transaction, date_achat, prix_total
  FROM (SELECT *, bool_or(coalesce(too_late, false)) OVER (PARTITION BY id_transaction ORDER BY recu_le) AS final
        FROM marked)
  WHERE NOT final
  QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY recu_le DESC) = 1
),
late AS (
  SELECT id_transaction, date_achat FROM ok
  WHERE NOT on_time AND id_transaction NOT IN (SELECT id_transaction FROM counted)
  QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY recu_le DESC) = 1
),
days AS (
  SELECT date_achat, 1 AS c, prix_total, 0 AS l FROM counted
  UNION ALL SELECT date_achat, 0, NULL, 1 FROM late
)
SELECT date_achat, CAST(sum(c) AS BIGINT) AS nb_ventes,
       CAST(coalesce(sum(prix_total), 0) AS DECIMAL(20,2)) AS ca_total, CAST(sum(l) AS BIGINT) AS nb_tardives
FROM days GROUP BY date_achat
HAVING CAST(date_achat + INTERVAL 4 DAY AS TIMESTAMP) <= (SELECT max(recu_le) FROM ok)
"""
