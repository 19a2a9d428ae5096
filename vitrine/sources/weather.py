"""Saved daily-weather API responses as files.

A response is a JSON document with ``latitude``, ``longitude``, ``timezone``
and ``daily.time`` / ``daily.temperature_2m_mean`` arrays. A folder of saved
responses reads into the same rows as the ``weather_responses`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_JSON = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
    ])),
])


def weather_json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Saved responses under ``path`` (one JSON document per file) as
    weather_responses rows; the file's modification time stands for the
    request time and a hash of its path for the response id."""
    docs = (spark.read.schema(RESPONSE_JSON).option("multiLine", "true").json(path)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_mtime", F.col("_metadata.file_modification_time")))
    return docs.select(F.xxhash64("_file").alias("response_id"),
                       F.col("_mtime").cast("timestamp_ntz").alias("requested_at"),
                       "latitude", "longitude", "timezone", "daily")
