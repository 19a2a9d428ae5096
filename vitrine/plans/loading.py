"""Loading jobs: uploaded CSV files, ids, exports, purchase merges and
deletions, each writing to a folder it is given."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import loading as L
from vitrine.plans.inputs import RetailInputs
from vitrine.session import scratch_dir
from vitrine.sources.csv import csv_scan, csv_sink, parse_csv_files as split_files, parse_records
from vitrine.sources.store import TableStore


def parse_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every uploaded file, keyed by file, record and column."""
    return split_files(RetailInputs(spark, folder).table("csv_files"))


def assign_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New ids for uploaded records that have none."""
    inp = RetailInputs(spark, folder)
    records = parse_records(inp.table("csv_files"))
    stored = {t: inp.table(t) for t in L.UPLOAD_TABLES}
    return L.assign_missing_ids(records, stored)


def load_uploads(csv_files: DataFrame, stored: Mapping[str, DataFrame],
                 store: TableStore) -> DataFrame:
    """Validate uploaded files against ``stored`` and, only when every count
    is zero, append the typed records to the store's three tables.

    Everything is validated before the first write. Returns the violation
    counts, one row per (table_name, rule). The records are parsed once and
    persisted, so validation and the writes see the same records.
    """
    records = parse_records(csv_files).persist()
    counts, ready = L.validate_upload(records, stored)
    counts = counts.persist()
    if counts.filter(F.col("violations") > 0).isEmpty():
        store.publish({table: store.stage(table, ready[table]) for table in L.UPLOAD_TABLES}, "append")
    records.unpersist()
    return counts


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the uploaded files against the folder's tables; a clean load
    is appended to a fresh store under the shared checkpoint folder."""
    inp = RetailInputs(spark, folder)
    stored = {t: inp.table(t) for t in L.UPLOAD_TABLES}
    store = TableStore(spark, scratch_dir(spark, "uploads"))
    return load_uploads(inp.table("csv_files"), stored, store)


def export_table_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV at ``path`` (replacing earlier output) and return
    it read back with the same schema."""
    csv_sink(df, path)
    return csv_scan(df.sparkSession, path, df.schema)


def export_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the articles table as CSV and read it back."""
    articles = RetailInputs(spark, folder).articles_raw
    return export_table_csv(articles, f"{scratch_dir(spark, 'export')}/articles")


def merge_purchases(store: TableStore, batch: DataFrame, key: str | None = None) -> None:
    """Merge one batch of the purchase feed into the store's current
    purchases: the batch's newest row per id is appended, and reads keep the
    newest row per id over all batches, so resends, replays and batches in
    any order or split give the same table."""
    store.write("current_purchases", L.merge_newest(batch), "append", key)


def current_purchases(store: TableStore) -> DataFrame:
    """The merged purchases: one row per id_transaction, newest arrival."""
    return L.merge_newest(store.read("current_purchases", schemas.PURCHASES))


def upsert_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the purchase feed, one batch per arrival year, into a fresh
    store and return the merged table."""
    purchases = RetailInputs(spark, folder).purchases
    store = TableStore(spark, scratch_dir(spark, "upsert"))
    years = [r[0] for r in purchases.select(F.year("recu_le").alias("y")).distinct()
             .orderBy("y").collect()]
    for year in years:
        merge_purchases(store, purchases.filter(F.year("recu_le") == year), key=f"year-{year}")
    return current_purchases(store)


def delete_entities(tables: Mapping[str, DataFrame], requests: DataFrame,
                    store: TableStore) -> DataFrame:
    """Apply deletion requests and write the changed tables to ``store``.

    Returns one outcome row per requested id. Refused and absent ids leave
    every table untouched.
    """
    outcomes = L.deletion_outcomes(
        requests, tables["product_groups"], tables["articles"], tables["customers"],
        tables["article_product_groups"], tables["purchases"]).persist()
    store.publish({name: store.stage(name, df) for name, df in L.apply_deletions(outcomes, tables).items()})
    return outcomes


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete group 2, article 7, the greatest never-bought article and
    customer 1, writing the changed tables to a fresh store."""
    inp = RetailInputs(spark, folder)
    tables = {t: inp.table(t) for t in ["product_groups", "articles", "customers",
                                        "article_product_groups", "purchases"]}
    never_bought = (tables["articles"].select("id_article")
                    .join(tables["purchases"].select("id_article"), "id_article", "left_anti")
                    .agg(F.max("id_article").alias("id"))
                    .filter(F.col("id").isNotNull())
                    .select(F.lit("article").alias("entity"), "id"))
    fixed = spark.createDataFrame([("group", 2), ("article", 7), ("customer", 1)],
                                  "entity string, id bigint")
    requests = fixed.unionByName(never_bought)
    return delete_entities(tables, requests, TableStore(spark, scratch_dir(spark, "delete")))


UPSERT_PURCHASES_SQL = """
SELECT * FROM purchases
QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY recu_le DESC) = 1
"""

EXPORT_TABLES_CSV_SQL = "SELECT * FROM articles"

CASCADE_DELETE_SQL = """
WITH req AS (
  SELECT * FROM (VALUES ('group', 2), ('article', 7), ('customer', 1)) t(entity, id)
  UNION SELECT 'article', max(id_article) FROM articles
        WHERE id_article NOT IN (SELECT id_article FROM purchases)
        HAVING max(id_article) IS NOT NULL
),
facts AS (
  SELECT r.entity, CAST(r.id AS BIGINT) AS id,
    CASE r.entity WHEN 'group' THEN r.id IN (SELECT id_group FROM product_groups)
                  WHEN 'article' THEN r.id IN (SELECT id_article FROM articles)
                  ELSE r.id IN (SELECT id_client FROM customers) END AS present,
    CASE r.entity WHEN 'article' THEN r.id IN (SELECT id_article FROM purchases)
                  WHEN 'customer' THEN r.id IN (SELECT id_client FROM purchases)
                  ELSE false END AS used,
    CASE r.entity WHEN 'group' THEN (SELECT count(*) FROM article_product_groups WHERE id_group = r.id)
                  WHEN 'article' THEN (SELECT count(*) FROM article_product_groups WHERE id_article = r.id)
                  ELSE 0 END AS links
  FROM req r
)
SELECT entity, id,
  CASE WHEN NOT present THEN 'absent' WHEN used THEN 'refused' ELSE 'deleted' END AS outcome,
  CAST(CASE WHEN present AND NOT used THEN links ELSE 0 END AS BIGINT) AS links_removed
FROM facts
"""
