"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read with their declared schema, so a drifting file fails loudly
instead of changing types downstream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table, whole or projected to ``columns``.

    The projection reaches the Parquet scan, so only those columns are read.
    """
    schema = schemas.ALL_TABLES[table]
    path = table_path(folder, table)
    missing = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    df = spark.read.schema(schema).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_tables(spark: SparkSession, folder: str,
                tables: Iterable[str] = tuple(schemas.INPUT_TABLES)) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in tables}


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The streaming file source lists a folder or a glob. Wrapping the last
    character in a one-character class turns a single-file dataset into a
    glob that matches only that file, and leaves a folder path a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
