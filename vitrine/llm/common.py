"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a data folder, with whatever columns it has."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``row`` (the whole input row), ``doc``, ``key`` and ``text``.

    (``doc``, ``key``) names a document even where ids repeat or are null: rows
    that agree in both have the same id and text. A null text becomes empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"),
                       F.xxhash64(text).alias("key"), text.alias("text"))


def join_documents(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``found`` to ``rows`` on (``doc``, ``key``), null ids included."""
    found = found.withColumnsRenamed({"doc": "_doc", "key": "_key"})
    same = (F.col("key") == F.col("_key")) & F.col("doc").eqNullSafe(F.col("_doc"))
    return rows.join(found, same, how).drop("_doc", "_key")


def numbered_documents(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Like ``join_documents``, with ``nth``: equal documents numbered from 1.

    The join and the numbering share their columns, so that whole rows move only once.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.withColumns({"_id": F.coalesce(F.col("doc").cast("string"), F.lit("")), "_none": F.isnull("doc")})

    same = ["key", "_id", "_none"]
    return (named(rows).join(named(found).drop("doc"), same)
            .withColumn("nth", F.row_number().over(Window.partitionBy(*same).orderBy("key"))).drop("_id", "_none"))


BROADCAST_ROWS = 1 << 17  # of up to some 200 bytes each


def hinted(df: DataFrame, rows: int) -> DataFrame:
    """A table of ``rows`` rows, to be broadcast if they are few; others are joined by shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
