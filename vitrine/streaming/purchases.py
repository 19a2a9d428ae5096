"""Structured Streaming jobs over the purchase feed.

Every job reads the feed with a durable checkpoint and writes each
micro-batch through :class:`~vitrine.sources.store.TableStore` under a key
made of the batch id. After a stop or crash Spark replays the unfinished
batch with the same id, whose key is then either already committed (nothing
is written again) or not (it is written once), so no row is lost or applied
twice.

* ``ingest_purchases`` keeps the current purchases (newest ``recu_le`` per
  id_transaction).
* ``daily_channel_revenue`` and ``customer_metrics`` join each batch's newest
  versions with the versions stored for the same ids. Where a newer one arrived,
  the old sale is taken off the sums and the new one added, each only if it passes
  the Sales rules. So corrections that move a sale to another day, channel or
  customer are accounted for exactly. Versions and sums appear in one commit.
* ``arrival_monitor`` and ``daily_revenue_cutoff`` append per-batch partial
  aggregates and merge them when read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine import schemas
from vitrine.operators.sales import current_purchases
from vitrine.sources.store import TableStore, batch_key

CURRENT = "current_purchases"


def purchase_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchase feed as a stream of new Parquet files under ``source``
    (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()
    return query


def _start(df: DataFrame, batch_fn, checkpoint: str, name: str,
           available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_purchases(stream: DataFrame, store: TableStore, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the store's current purchases up to date from the feed."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.write(CURRENT, current_purchases(batch), "append", key=batch_key(batch, batch_id))
    return _start(stream, merge, checkpoint, "ingest_purchases", available_now)


def read_current_purchases(store: TableStore) -> DataFrame:
    return current_purchases(store.read(CURRENT, schemas.PURCHASES))


_SALE = T.StructType([
    T.StructField("id_client", T.LongType()),
    T.StructField("date_achat", T.DateType()),
    T.StructField("canal", T.StringType()),
    T.StructField("prix_total", T.DecimalType(10, 2)),
])

VERSIONS = T.StructType([
    T.StructField("id_transaction", T.LongType()),
    T.StructField("recu_le", T.TimestampNTZType()),
    T.StructField("sale", _SALE),
    T.StructField("before", _SALE),
])

# Number of increments after which a stored table is rewritten as one.
COMPACT_AFTER = 50


def purchase_versions(stream: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    """Each arrived version of a purchase with the ``sale`` it stands for, NULL if none.

    A version is a sale when its fields are filled, its quantity positive and
    its customer and article known (stream-static joins on the distinct ids).
    """
    known_c = customers.select("id_client").distinct().withColumn("_c", F.lit(True))
    known_a = articles.select("id_article").distinct().withColumn("_a", F.lit(True))
    valid = (F.col("date_achat").isNotNull() & F.col("quantite").isNotNull()
             & F.col("prix_total").isNotNull() & F.col("canal").isNotNull()
             & (F.col("quantite") > 0) & F.col("_c").isNotNull() & F.col("_a").isNotNull())
    return (stream.join(known_c, "id_client", "left").join(known_a, "id_article", "left")
            .select("id_transaction", "recu_le", F.when(valid, F.struct(*_SALE.fieldNames())).alias("sale")))


def _newest(versions: DataFrame) -> DataFrame:
    by_arrival = Window.partitionBy("id_transaction").orderBy(F.desc("recu_le"))
    return versions.withColumn("_nth", F.row_number().over(by_arrival)).where("_nth = 1").drop("_nth")


def _summed(changes: DataFrame, keys: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(F.sum("d_nb").alias("d_nb"),
                                      F.sum("d_ca").cast("decimal(20,2)").alias("d_ca"))


def _keep_sums(versions: DataFrame, store: TableStore, checkpoint: str, table: str,
               schema: T.StructType, available_now: bool) -> StreamingQuery:
    """Append to ``table`` how each batch changes the number and revenue of sales per
    key of ``schema``, and to ``<table>_versions`` the versions that caused it."""
    keys = [c for c in schema.fieldNames() if not c.startswith("d_")]
    held_table = f"{table}_versions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch, batch_id)
        if store.has_key(table, key):
            return
        held = _newest(store.read(held_table, VERSIONS)
                       .join(batch.select("id_transaction"), "id_transaction", "left_semi"))
        newer = (_newest(batch).join(held.select("id_transaction", F.col("recu_le").alias("_held_le"),
                                                 F.col("sale").alias("before")), "id_transaction", "left")
                 .where("_held_le IS NULL OR recu_le > _held_le").select(*VERSIONS.fieldNames()))
        folder = store.stage(held_table, newer)
        signed = F.explode(F.array(F.struct(F.lit(1).alias("d_nb"), F.col("sale").alias("sale")),
                                   F.struct(F.lit(-1).alias("d_nb"), F.col("before").alias("sale"))))
        changes = (store.spark.read.schema(VERSIONS).parquet(folder).select(signed.alias("c"))
                   .where("c.sale IS NOT NULL").select("c.d_nb", "c.sale.*")
                   .withColumn("d_ca", F.col("prix_total") * F.col("d_nb")))
        store.publish({held_table: folder, table: store.stage(table, _summed(changes, keys))}, "append", key)
        if len(store.folders(table)) > COMPACT_AFTER:
            store.write(held_table, _newest(store.read(held_table, VERSIONS)))
            store.write(table, _summed(store.read(table, schema), keys))

    return _start(versions, merge, checkpoint, table, available_now)


DAILY_DELTAS = T.StructType([
    T.StructField("date_achat", T.DateType()),
    T.StructField("canal", T.StringType()),
    T.StructField("d_nb", T.LongType()),
    T.StructField("d_ca", T.DecimalType(20, 2)),
])


def daily_channel_revenue(versions: DataFrame, store: TableStore, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep revenue per (date_achat, canal) from ``purchase_versions``."""
    return _keep_sums(versions, store, checkpoint, "daily_channel_deltas", DAILY_DELTAS, available_now)


def read_daily_channel_revenue(store: TableStore) -> DataFrame:
    return (_summed(store.read("daily_channel_deltas", DAILY_DELTAS), ["date_achat", "canal"])
            .where("d_nb > 0")
            .select("date_achat", "canal", F.col("d_nb").alias("nb_ventes"), F.col("d_ca").alias("ca_total")))


CUSTOMER_DELTAS = T.StructType([
    T.StructField("id_client", T.LongType()),
    T.StructField("date_achat", T.DateType()),
    T.StructField("d_nb", T.LongType()),
    T.StructField("d_ca", T.DecimalType(20, 2)),
])


def customer_metrics(versions: DataFrame, store: TableStore, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep per-customer, per-day sale counts and spend from ``purchase_versions``."""
    return _keep_sums(versions, store, checkpoint, "customer_deltas", CUSTOMER_DELTAS, available_now)


def read_rfm_metrics(store: TableStore, date_ref: date = date(2024, 1, 1)) -> DataFrame:
    """Recency, frequency and spend per buyer from the customer deltas."""
    per_client = (_summed(store.read("customer_deltas", CUSTOMER_DELTAS), ["id_client", "date_achat"])
                  .groupBy("id_client").agg(
                      F.max(F.when(F.col("d_nb") > 0, F.col("date_achat"))).alias("_last"),
                      F.sum("d_nb").alias("frequence"),
                      F.sum("d_ca").cast("decimal(20,2)").alias("montant")))
    return (per_client.filter(F.col("frequence") > 0)
            .select("id_client",
                    F.datediff(F.lit(date_ref), F.col("_last")).cast("int").alias("recence"),
                    "frequence", "montant"))


HOURLY_PARTS = T.StructType([
    T.StructField("heure", T.TimestampNTZType()),
    T.StructField("id_transaction", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("amount", T.DecimalType(20, 2)),
])


def arrival_monitor(stream: DataFrame, store: TableStore, checkpoint: str,
                    late_after_days: int = 3, available_now: bool = True) -> StreamingQuery:
    """Per hour of arrival: rows, ids, late rows and amount, kept as per
    (hour, id) partial counts so that distinct ids merge exactly."""
    def write(batch: DataFrame, batch_id: int) -> None:
        late = F.col("date_achat") < F.date_sub(F.to_date("recu_le"), late_after_days)
        # Arrival times have no zone; date_trunc would shift hours where the session's clocks change.
        hour = F.expr("recu_le - make_dt_interval(0, 0, minute(recu_le), extract(SECOND FROM recu_le))")
        parts = batch.groupBy(hour.alias("heure"), "id_transaction").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.coalesce(F.sum("prix_total"), F.lit(0)).cast("decimal(20,2)").alias("amount"))
        store.write("hourly_parts", parts, "append", key=batch_key(batch, batch_id))
    return _start(stream, write, checkpoint, "arrival_monitor", available_now)


def read_arrival_monitor(store: TableStore) -> DataFrame:
    per_id = (store.read("hourly_parts", HOURLY_PARTS).groupBy("heure", "id_transaction")
              .agg(F.sum("n").alias("n"), F.sum("late").alias("late"),
                   F.sum("amount").alias("amount")))
    return per_id.groupBy("heure").agg(
        F.sum("n").alias("nb_lignes"), F.count(F.lit(1)).alias("nb_ids"),
        F.sum("late").alias("nb_tardives"),
        F.sum("amount").cast("decimal(20,2)").alias("montant"))


CUTOFF_PARTS = T.StructType([
    T.StructField("id_transaction", T.LongType()),
    T.StructField("on_time", T.BooleanType()),
    T.StructField("recu_le", T.TimestampNTZType()),
    T.StructField("date_achat", T.DateType()),
    T.StructField("prix_total", T.DecimalType(10, 2)),
])


def daily_revenue_cutoff(stream: DataFrame, customers: DataFrame, articles: DataFrame,
                         store: TableStore, checkpoint: str, days: int = 4,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each batch's rows passing the Sales field rules, marked on time
    when received before date_achat + ``days`` at 00:00."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ok = (batch.filter(F.col("date_achat").isNotNull() & F.col("quantite").isNotNull()
                           & F.col("prix_total").isNotNull() & F.col("canal").isNotNull()
                           & (F.col("quantite") > 0))
              .join(customers.select("id_client"), "id_client", "left_semi")
              .join(articles.select("id_article"), "id_article", "left_semi"))
        rows = ok.select("id_transaction", (F.col("recu_le") < _cutoff("date_achat", days)).alias("on_time"),
                         "recu_le", "date_achat", "prix_total").distinct()
        store.write("cutoff_rows", rows, "append", key=batch_key(batch, batch_id))
    return _start(stream, write, checkpoint, "daily_revenue_cutoff", available_now)


def _cutoff(day: str | Column, days: int) -> Column:
    return F.date_add(day, days).cast("timestamp_ntz")


def read_daily_revenue_cutoff(store: TableStore, days: int = 4) -> DataFrame:
    """Per closed day: counted ids, their revenue, and ids with no on-time row.

    In order of arrival, an on-time row takes the place of the one counted before only if
    that one's day was still open. So the last row before the first that came too late for
    its predecessor counts, and a closed day keeps its revenue. A day is closed once the
    latest arrival seen is past its cutoff."""
    rows = store.read("cutoff_rows", CUTOFF_PARTS)
    arrived = Window.partitionBy("id_transaction").orderBy("recu_le")
    counted_day = F.last(F.when(F.col("on_time"), F.col("date_achat")), ignorenulls=True).over(
        arrived.rowsBetween(Window.unboundedPreceding, -1))
    too_late = F.col("on_time") & F.coalesce(F.col("recu_le") >= _cutoff(counted_day, days), F.lit(False))
    final = F.max("too_late").over(arrived.rowsBetween(Window.unboundedPreceding, 0))
    per_id = rows.withColumn("too_late", too_late).withColumn("final", final).groupBy("id_transaction").agg(
        F.max(F.when(F.col("on_time") & ~F.col("final"), F.struct("recu_le", "date_achat", "prix_total")))
        .alias("_on"),
        F.max(F.when(~F.col("on_time"), F.struct("recu_le", "date_achat"))).alias("_late"))
    seen = rows.agg(F.max("recu_le")).collect()[0][0]
    counted = per_id.filter(F.col("_on").isNotNull()).select(
        F.col("_on.date_achat").alias("date_achat"), F.col("_on.prix_total").alias("prix_total"),
        F.lit(0).alias("late"))
    late = per_id.filter(F.col("_on").isNull()).select(
        F.col("_late.date_achat").alias("date_achat"),
        F.lit(None).cast("decimal(10,2)").alias("prix_total"), F.lit(1).alias("late"))
    days_out = counted.unionByName(late).groupBy("date_achat").agg(
        F.count(F.col("prix_total")).alias("nb_ventes"),
        F.coalesce(F.sum("prix_total"), F.lit(0)).cast("decimal(20,2)").alias("ca_total"),
        F.sum("late").cast("long").alias("nb_tardives"))
    if seen is None:
        return days_out.limit(0)
    closed = F.date_add("date_achat", days).cast("timestamp_ntz") <= F.lit(seen)
    return days_out.filter(closed)
