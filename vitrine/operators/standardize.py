"""One spelling for each value: variants in case, white space and Unicode form."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import stored

# Columns whose values are names that people type.
NAMED_VALUES = {
    "customers": ["pays", "statut_membre"],
    "purchases": ["canal"],
    "articles": ["saison", "couleur"],
    "product_groups": ["nom_group"],
}

FORMS = T.StructType([T.StructField("trimmed", T.StringType()), T.StructField("folded", T.StringType())])


@F.pandas_udf(FORMS)
def _forms(values: pd.Series) -> pd.DataFrame:
    """A value in Unicode's composed form without outer white space, and in lower case."""
    trimmed = values.map(lambda v: unicodedata.normalize("NFC", v).strip())
    return pd.DataFrame({"trimmed": trimmed, "folded": trimmed.str.lower()})


def standard_values(tables: Mapping[str, DataFrame],
                    columns: Mapping[str, Sequence[str]] = NAMED_VALUES) -> DataFrame:
    """Every distinct value of the columns with its standard and its number of rows.

    Values whose trimmed forms differ in case only are variants of each other. The form
    that most rows have is their standard, ties going to the smaller one; blank values
    have none (NULL). Only distinct values are compared, however many rows there are.
    """
    counts = reduce(DataFrame.unionByName, [
        tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("valeur"))
        .agg(F.count("*").alias("nb_lignes"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "valeur", "nb_lignes")
        for table, names in columns.items() for column in names])
    kind = ["table_name", "column_name", "folded"]
    forms = counts.withColumn("form", _forms("valeur")).select("*", "form.*").drop("form")
    best = Window.partitionBy(*kind).orderBy(F.desc("n"), "trimmed")
    standards = (forms.groupBy(*kind, "trimmed").agg(F.sum("nb_lignes").alias("n"))
                 .withColumn("nth", F.row_number().over(best)).where("nth = 1")
                 .select(*kind, F.nullif("trimmed", F.lit("")).alias("valeur_standard")))
    return forms.join(standards, kind).select(
        "table_name", "column_name", "valeur", "valeur_standard", "nb_lignes")


def standardized_tables(tables: Mapping[str, DataFrame], standards: DataFrame) -> dict[str, DataFrame]:
    """The tables with each value replaced by its standard; all else stays.

    ``standards`` are those of ``standard_values``, best read from a stored table: Spark then
    knows their size and broadcasts them while they are few.
    """
    changed = stored(standards.where(~F.col("valeur").eqNullSafe(F.col("valeur_standard"))))
    out = {}
    for table, names in NAMED_VALUES.items():
        df = tables[table]
        for column in names:
            new = changed.where((F.col("table_name") == table) & (F.col("column_name") == column)) \
                .select(F.col("valeur").alias("_old"), F.col("valeur_standard").alias("_new"))
            df = df.join(new, F.col(column) == F.col("_old"), "left").withColumn(
                column, F.when(F.col("_old").isNull(), F.col(column)).otherwise(F.col("_new"))).drop("_old", "_new")
        out[table] = df.select(*tables[table].columns)
    return out
