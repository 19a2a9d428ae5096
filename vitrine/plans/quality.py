"""Data-quality jobs over the stored input tables, and the quarantine split of
the purchase feed into clean Sales and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import quality as Q
from vitrine.operators import sales as S
from vitrine.plans.inputs import SALES_CTES, RetailInputs
from vitrine.session import scratch_dir


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    inp = RetailInputs(spark, folder)
    return {t: inp.table(t) for t in schemas.INPUT_TABLES}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing a required value, per table and column."""
    return Q.check_not_null(_tables(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the age, price and quantity ranges."""
    return Q.check_ranges(_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows on each primary key and on the category name."""
    return Q.check_unique(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose parent reference does not resolve."""
    return Q.check_foreign_keys(_tables(spark, folder))


def split_purchases(purchases: DataFrame, customers: DataFrame, articles: DataFrame,
                    out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write clean Sales to ``out_dir/sales`` and rejected current purchases,
    with their reason, to ``out_dir/quarantine``; return both read back.

    The classification runs once and is written in one job per output from a
    persisted copy, so both outputs come from the same choice of rows.
    """
    classified = S.classify_purchases(S.current_purchases(purchases), customers, articles)
    classified = classified.persist()
    base = out_dir.rstrip("/")
    classified.filter(F.col("reason").isNull()).drop("reason") \
        .write.mode("overwrite").parquet(f"{base}/sales")
    classified.filter(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(f"{base}/quarantine")
    classified.unpersist()
    spark = purchases.sparkSession
    return spark.read.parquet(f"{base}/sales"), spark.read.parquet(f"{base}/quarantine")


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected current purchases with their reason; clean Sales are written
    beside them."""
    inp = RetailInputs(spark, folder)
    _, rejected = split_purchases(inp.purchases, inp.customers_raw, inp.articles_raw,
                                  scratch_dir(spark, "quarantine"))
    return rejected


def _not_null_sql() -> str:
    parts = []
    for table, cols in schemas.REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}")
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()

CHECK_RANGES_SQL = """
SELECT 'customers' AS table_name, 'age' AS rule, count(*) FILTER (WHERE age < 0 OR age > 120) AS violations FROM customers
UNION ALL SELECT 'articles', 'prix', count(*) FILTER (WHERE prix <= 0) FROM articles
UNION ALL SELECT 'purchases', 'quantite', count(*) FILTER (WHERE quantite <= 0) FROM purchases
"""

CHECK_UNIQUE_SQL = """
SELECT 'customers' AS table_name, 'id_client' AS rule,
       count(id_client) - count(DISTINCT id_client) AS violations FROM customers
UNION ALL SELECT 'product_groups', 'id_group', count(id_group) - count(DISTINCT id_group) FROM product_groups
UNION ALL SELECT 'product_groups', 'nom_group', count(nom_group) - count(DISTINCT nom_group) FROM product_groups
UNION ALL SELECT 'articles', 'id_article', count(id_article) - count(DISTINCT id_article) FROM articles
UNION ALL SELECT 'article_product_groups', 'id_article,id_group',
  (SELECT count(*) FROM article_product_groups WHERE id_article IS NOT NULL AND id_group IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT id_article, id_group FROM article_product_groups
                           WHERE id_article IS NOT NULL AND id_group IS NOT NULL))
UNION ALL SELECT 'purchases', 'id_transaction', count(id_transaction) - count(DISTINCT id_transaction) FROM purchases
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'article_product_groups' AS table_name, 'id_article->articles' AS rule, count(*) AS violations
FROM article_product_groups WHERE id_article IS NOT NULL AND id_article NOT IN (SELECT id_article FROM articles WHERE id_article IS NOT NULL)
UNION ALL SELECT 'article_product_groups', 'id_group->product_groups', count(*)
FROM article_product_groups WHERE id_group IS NOT NULL AND id_group NOT IN (SELECT id_group FROM product_groups WHERE id_group IS NOT NULL)
UNION ALL SELECT 'purchases', 'id_client->customers', count(*)
FROM purchases WHERE id_client IS NOT NULL AND id_client NOT IN (SELECT id_client FROM customers WHERE id_client IS NOT NULL)
UNION ALL SELECT 'purchases', 'id_article->articles', count(*)
FROM purchases WHERE id_article IS NOT NULL AND id_article NOT IN (SELECT id_article FROM articles WHERE id_article IS NOT NULL)
"""

QUARANTINE_INVALID_ROWS_SQL = SALES_CTES + """
SELECT * FROM (
  SELECT *, CASE
    WHEN date_achat IS NULL OR quantite IS NULL OR prix_total IS NULL OR canal IS NULL THEN 'null_field'
    WHEN quantite <= 0 THEN 'bad_quantity'
    WHEN id_client NOT IN (SELECT id_client FROM customers) THEN 'unknown_client'
    WHEN id_article NOT IN (SELECT id_article FROM articles) THEN 'unknown_article'
  END AS reason FROM cur
) WHERE reason IS NOT NULL
"""
