"""From raw tables to the clean inputs every report uses.

* current purchases: the feed holds resends (exact copies) and corrections
  (same id, later arrival). The current version of a purchase is its row with
  the greatest ``recu_le``.
* Sales: current purchases with every field filled, a positive quantity and a
  known customer and article. Rejected rows carry the first failing reason.
* current customers: a customer id registered more than once keeps the row with
  the latest ``date_inscription`` (NULL earliest), then the greatest
  ``statut_membre``, ``pays`` and ``age``.
* catalogue and groups: repeated rows are exact copies, one is kept.
* categories: an article's distinct links to a group that exists.

All reductions (a top-1 per key, ``max(struct(...))`` or a distinct) are
applied inside each map task before the shuffle as well as after it, so a hot
id or a pile of copies does not reach one reducer as many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PURCHASE_COLUMNS = ["id_transaction", "id_client", "id_article", "date_achat",
                    "quantite", "prix_total", "canal", "recu_le"]
SALE_FIELDS = ["date_achat", "quantite", "prix_total", "canal"]

# Reasons a current purchase is not a sale, in the order they are tested.
REJECT_REASONS = ["null_field", "bad_quantity", "unknown_client", "unknown_article"]


def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``id_transaction``: the one with the greatest ``recu_le``.

    Rows equal in (id_transaction, recu_le) are identical, so any of them is
    the answer. Spark plans ``row_number() == 1`` as a top-1 limit applied in
    each map task before the shuffle and again after it, so resends are
    collapsed before they move and a pile of copies of one id never reaches
    a reducer as many rows.
    """
    newest = Window.partitionBy("id_transaction").orderBy(F.col("recu_le").desc())
    return (purchases.withColumn("_rank", F.row_number().over(newest))
            .filter(F.col("_rank") == 1)
            .select(*PURCHASE_COLUMNS))


def _known(ids: DataFrame, key: str, flag: str) -> DataFrame:
    return ids.select(key).distinct().withColumn(flag, F.lit(True))


def classify_purchases(current: DataFrame, customers: DataFrame,
                       articles: DataFrame) -> DataFrame:
    """Current purchases with a ``reason`` column, NULL for a valid sale.

    Reasons, first failing wins: 'null_field' (date_achat, quantite,
    prix_total or canal missing), 'bad_quantity' (quantite <= 0),
    'unknown_client', 'unknown_article'. Text is not checked.
    """
    flagged = (current
               .join(_known(customers, "id_client", "_client_ok"), "id_client", "left")
               .join(_known(articles, "id_article", "_article_ok"), "id_article", "left"))
    missing = F.lit(False)
    for c in SALE_FIELDS:
        missing = missing | F.col(c).isNull()
    reason = (F.when(missing, F.lit("null_field"))
              .when(F.col("quantite") <= 0, F.lit("bad_quantity"))
              .when(F.col("_client_ok").isNull(), F.lit("unknown_client"))
              .when(F.col("_article_ok").isNull(), F.lit("unknown_article")))
    return flagged.select(*PURCHASE_COLUMNS, reason.alias("reason"))


def sales(purchases: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    """The Sales table: valid current purchases, with all eight columns.

    Field rules are checked first so that the joins with the customer and
    article ids only carry candidate rows; the semi-joins never duplicate a
    sale whatever the parents' repeats. The id lists are broadcast when
    small; otherwise adaptive execution splits the shuffle partition of a
    customer or article holding a large share of the purchases.
    """
    current = current_purchases(purchases)
    filled = current.filter(
        F.col("date_achat").isNotNull() & F.col("quantite").isNotNull()
        & F.col("prix_total").isNotNull() & F.col("canal").isNotNull()
        & (F.col("quantite") > 0))
    return (filled
            .join(customers.select("id_client"), "id_client", "left_semi")
            .join(articles.select("id_article"), "id_article", "left_semi")
            .select(*PURCHASE_COLUMNS))


def current_customers(customers: DataFrame) -> DataFrame:
    """One row per ``id_client``: latest sign-up, then greatest status,
    country and age (NULL lowest everywhere)."""
    pick = F.max(F.struct("date_inscription", "statut_membre", "pays", "age")).alias("_c")
    return (customers.groupBy("id_client").agg(pick)
            .select("id_client", F.col("_c.age").alias("age"),
                    F.col("_c.statut_membre").alias("statut_membre"),
                    F.col("_c.pays").alias("pays"),
                    F.col("_c.date_inscription").alias("date_inscription")))


def catalogue(articles: DataFrame) -> DataFrame:
    """One row per ``id_article`` (repeated rows are exact copies)."""
    return articles.dropDuplicates(["id_article"])


def groups(product_groups: DataFrame) -> DataFrame:
    """One row per ``id_group`` (repeated rows are exact copies)."""
    return product_groups.dropDuplicates(["id_group"])


def categories(links: DataFrame, product_groups: DataFrame) -> DataFrame:
    """An article's categories: distinct links to an existing group.

    Columns: id_article, id_group, nom_group.
    """
    names = groups(product_groups).select("id_group", "nom_group")
    return (links.select("id_article", "id_group").dropDuplicates()
            .join(names, "id_group").select("id_article", "id_group", "nom_group"))


def buyer_totals(sales_df: DataFrame) -> DataFrame:
    """Per buyer: ``nb`` sales and exact ``total`` of prix_total.

    Aggregating before joining customer attributes shrinks the join input from
    one row per sale to one row per buyer.
    """
    return sales_df.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("nb"), F.sum("prix_total").alias("total"))


def article_totals(sales_df: DataFrame) -> DataFrame:
    """Per sold article: ``nb`` sales and exact ``total`` of prix_total."""
    return sales_df.groupBy("id_article").agg(
        F.count(F.lit(1)).alias("nb"), F.sum("prix_total").alias("total"))
