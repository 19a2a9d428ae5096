"""The clean inputs of a data folder, shared by the jobs.

``RetailInputs`` reads the raw tables of a folder once and derives Sales,
current customers, the catalogue and the categories lazily; each is a plan,
not data, until a job runs an action.

``SALES_CTES`` states the same derivations in SQL over the raw tables, as
the prelude of the reference SQL each job keeps next to its code.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import sales as S
from vitrine.sources.tables import read_table


class RetailInputs:
    """Raw tables of one folder and the clean tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def customers_raw(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def articles_raw(self) -> DataFrame:
        return self.table("articles")

    @cached_property
    def sales(self) -> DataFrame:
        return S.sales(self.purchases, self.customers_raw, self.articles_raw)

    @cached_property
    def customers(self) -> DataFrame:
        return S.current_customers(self.customers_raw)

    @cached_property
    def catalogue(self) -> DataFrame:
        return S.catalogue(self.articles_raw)

    @cached_property
    def categories(self) -> DataFrame:
        return S.categories(self.table("article_product_groups"), self.table("product_groups"))


# Reference derivations over the raw tables, for DuckDB.
SALES_CTES = """
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY recu_le DESC) = 1
),
sales AS (
  SELECT * FROM cur
  WHERE date_achat IS NOT NULL AND quantite IS NOT NULL AND prix_total IS NOT NULL
    AND canal IS NOT NULL AND quantite > 0
    AND id_client IN (SELECT id_client FROM customers)
    AND id_article IN (SELECT id_article FROM articles)
),
cust AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY date_inscription DESC NULLS LAST,
    statut_membre DESC NULLS LAST, pays DESC NULLS LAST, age DESC NULLS LAST) = 1
),
art AS (SELECT DISTINCT * FROM articles),
grp AS (SELECT DISTINCT * FROM product_groups),
cat AS (
  SELECT DISTINCT l.id_article, l.id_group, g.nom_group
  FROM article_product_groups l JOIN grp g ON l.id_group = g.id_group
)
"""


def half_up_sql(num: str, den: str, scale: int = 2, precision: int = 20,
                num_scale: int = 2) -> str:
    """SQL for num / den rounded once to ``scale`` decimals, halves away from
    zero, computed on whole numbers."""
    shift = scale - num_scale
    top = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** max(shift, 0)})"
    bottom = f"(CAST({den} AS HUGEINT) * {10 ** max(-shift, 0)})"
    q = (f"(CASE WHEN {top} >= 0 THEN (2 * {top} + {bottom}) // (2 * {bottom}) "
         f"ELSE -((2 * (-{top}) + {bottom}) // (2 * {bottom})) END)")
    return f"CAST(CAST({q} AS DOUBLE) / {10 ** scale} AS DECIMAL({precision},{scale}))"
