"""Schemas of the input tables and of the stored outputs.

Column names are the retailer's own (French); types are explicit and never
inferred. Money is exact decimal, ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("id_client", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("statut_membre", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("date_inscription", T.DateType()),
])

PRODUCT_GROUPS = T.StructType([
    T.StructField("id_group", T.LongType()),
    T.StructField("nom_group", T.StringType()),
    T.StructField("description", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("id_article", T.LongType()),
    T.StructField("nom", T.StringType()),
    T.StructField("couleur", T.StringType()),
    T.StructField("prix", T.DecimalType(8, 2)),
    T.StructField("saison", T.StringType()),
    T.StructField("note_moyenne", T.DecimalType(3, 1)),
])

ARTICLE_PRODUCT_GROUPS = T.StructType([
    T.StructField("id_article", T.LongType()),
    T.StructField("id_group", T.LongType()),
])

PURCHASES = T.StructType([
    T.StructField("id_transaction", T.LongType()),
    T.StructField("id_client", T.LongType()),
    T.StructField("id_article", T.LongType()),
    T.StructField("date_achat", T.DateType()),
    T.StructField("quantite", T.IntegerType()),
    T.StructField("prix_total", T.DecimalType(10, 2)),
    T.StructField("canal", T.StringType()),
    T.StructField("recu_le", T.TimestampNTZType()),
])

STATUS_CHANGES = T.StructType([
    T.StructField("id_client", T.LongType()),
    T.StructField("date_effet", T.DateType()),
    T.StructField("statut_membre", T.StringType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
    ])),
])

CSV_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

RFM_SCORES = T.StructType([
    T.StructField("id_client", T.LongType()),
    T.StructField("recence", T.IntegerType()),
    T.StructField("frequence", T.LongType()),
    T.StructField("montant", T.DecimalType(20, 2)),
    T.StructField("score_rfm", T.IntegerType()),
    T.StructField("segment", T.StringType()),
])

# The five loadable input tables, parents first.
INPUT_TABLES = {
    "customers": CUSTOMERS,
    "product_groups": PRODUCT_GROUPS,
    "articles": ARTICLES,
    "article_product_groups": ARTICLE_PRODUCT_GROUPS,
    "purchases": PURCHASES,
}

ALL_TABLES = {
    **INPUT_TABLES,
    "status_changes": STATUS_CHANGES,
    "weather_responses": WEATHER_RESPONSES,
    "csv_files": CSV_FILES,
}

# Id column of each table that receives uploaded records.
ID_COLUMNS = {
    "customers": "id_client",
    "articles": "id_article",
    "purchases": "id_transaction",
}

# Columns that must hold a value, per table.
REQUIRED_COLUMNS = {
    "customers": ["id_client", "age", "statut_membre", "pays", "date_inscription"],
    "product_groups": ["id_group", "nom_group"],
    "articles": ["id_article", "nom", "prix"],
    "article_product_groups": ["id_article", "id_group"],
    "purchases": ["id_transaction", "id_client", "id_article", "date_achat",
                  "quantite", "prix_total", "canal"],
}

# Keys that must be unique: (table, key columns).
UNIQUE_KEYS = [
    ("customers", ["id_client"]),
    ("product_groups", ["id_group"]),
    ("product_groups", ["nom_group"]),
    ("articles", ["id_article"]),
    ("article_product_groups", ["id_article", "id_group"]),
    ("purchases", ["id_transaction"]),
]

# References from a child column to its parent table: (child, column, parent).
FOREIGN_KEYS = [
    ("article_product_groups", "id_article", "articles"),
    ("article_product_groups", "id_group", "product_groups"),
    ("purchases", "id_client", "customers"),
    ("purchases", "id_article", "articles"),
]

# Defaults for a column a CSV file leaves out entirely.
COLUMN_DEFAULTS = {
    "customers": {"statut_membre": "Active"},
    "purchases": {"canal": "online"},
}
