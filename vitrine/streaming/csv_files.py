"""Streaming ingest of uploaded CSV files.

New files are picked up as they arrive (durable progress in the checkpoint).
Each file is checked on its own records; a clean file is appended whole to
its table, a faulty one is quarantined whole, and every file gets one outcome
row. Writes are keyed by batch id, so a restart neither loses nor repeats a
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine import schemas
from vitrine.operators import loading as L
from vitrine.sources.csv import parse_records
from vitrine.sources.store import TableStore, batch_key

OUTCOMES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("faulty", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def csv_file_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.CSV_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def file_checks(records: DataFrame) -> dict[str, DataFrame]:
    """Typed records of each upload table with a per-record ``faulty`` flag:
    a parse fault, a NULL required column other than the id, a range fault,
    or a non-NULL id repeated within its file."""
    out = {}
    for table in L.UPLOAD_TABLES:
        key = schemas.ID_COLUMNS[table]
        typed = L.typed_records(records, table)
        repeats = (typed.filter(F.col(key).isNotNull()).groupBy("file_id", key)
                   .agg(F.count(F.lit(1)).alias("_rep")))
        typed = typed.join(repeats, ["file_id", key], "left")
        missing = F.lit(False)
        for c in schemas.REQUIRED_COLUMNS[table]:
            if c != key:
                missing = missing | F.col(c).isNull()
        bad_range = F.coalesce(~F.expr(L.UPLOAD_RANGES[table]), F.lit(False))
        faulty = (F.col("parse_fault") | missing | bad_range
                  | (F.coalesce(F.col("_rep"), F.lit(0)) > 1))
        out[table] = typed.withColumn("faulty", faulty).drop("_rep")
    return out


def ingest_files(stream: DataFrame, store: TableStore, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Validate and load each micro-batch of new files."""
    def load(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch, batch_id)
        if store.has_key("file_outcomes", key):
            return
        files = batch.persist()
        checked = {t: df.persist() for t, df in file_checks(parse_records(files)).items()}
        per_file = None
        for table, df in checked.items():
            counts = df.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"),
                                               F.count_if("faulty").alias("faulty"))
            per_file = counts if per_file is None else per_file.unionByName(counts)
        outcomes = (files.select("file_id", "table_name")
                    .join(per_file, "file_id", "left")
                    .select("file_id", "table_name",
                            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                            F.coalesce("faulty", F.lit(0)).cast("long").alias("faulty"))
                    .withColumn("outcome", F.when(F.col("faulty") > 0, "quarantined")
                                .otherwise("loaded"))).persist()
        loaded = outcomes.filter(F.col("outcome") == "loaded").select("file_id")
        for table, df in checked.items():
            clean = df.join(loaded, "file_id", "left_semi")
            if table == "purchases":
                clean = clean.withColumn("recu_le", F.coalesce("recu_le", "received_at"))
            store.write(table, clean.select(*schemas.INPUT_TABLES[table].fieldNames()),
                        "append", key=key)
        quarantined = files.join(outcomes.filter(F.col("outcome") == "quarantined")
                                 .select("file_id"), "file_id", "left_semi")
        store.write("quarantined_files", quarantined, "append", key=key)
        store.write("file_outcomes", outcomes, "append", key=key)
        outcomes.unpersist()
        for df in checked.values():
            df.unpersist()
        files.unpersist()

    writer = (stream.writeStream.queryName("csv_files_ingest")
              .option("checkpointLocation", checkpoint).foreachBatch(load))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_file_outcomes(store: TableStore) -> DataFrame:
    return store.read("file_outcomes", OUTCOMES)
