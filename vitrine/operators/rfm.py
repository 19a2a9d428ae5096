"""RFM customer segmentation: recency, frequency and monetary value.

Scores are quintiles 1-5 computed exactly at any scale:

* recency is binned on its value, so equal recencies share a score. Its rank
  (1 + buyers with a smaller recency) comes from a histogram with one row per
  distinct recency, that is one per calendar day, which stays small whatever
  the number of buyers, and is broadcast back.
* frequency and amount are binned on the position in (value, id_client)
  order, ties split by id, from :func:`vitrine.operators.ranking.with_positions`.

Every function accepts an optional ``snapshot`` column: metrics of several
reference dates are then scored in one pass, each snapshot on its own buyers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import quintile_bin, segment_name
from vitrine.operators.ranking import with_positions

DATE_REF = date(2024, 1, 1)
RFM_COLUMNS = ["id_client", "recence", "frequence", "montant", "score_r", "score_f",
               "score_m", "score_rfm", "segment"]


def rfm_metrics(sales_df: DataFrame, date_ref: date = DATE_REF) -> DataFrame:
    """Per buyer: ``recence`` days from the last purchase to ``date_ref``
    (negative when later), ``frequence`` sales and exact ``montant`` spend.

    Purchases after ``date_ref`` are kept. Customers without sales are absent.
    """
    agg = sales_df.groupBy("id_client").agg(
        F.max("date_achat").alias("_last"),
        F.count(F.lit(1)).alias("frequence"),
        F.sum("prix_total").cast("decimal(20,2)").alias("montant"))
    return agg.select("id_client",
                      F.datediff(F.lit(date_ref), F.col("_last")).cast("int").alias("recence"),
                      "frequence", "montant")


def _group_cols(snapshot: str | None) -> list[str]:
    return [snapshot] if snapshot else []


def recency_scores(metrics: DataFrame, snapshot: str | None = None) -> DataFrame:
    """``score_r`` per distinct recency (and snapshot): 6 - bin(rank).

    Returns one row per (snapshot, recence) with ``score_r``; join it back on
    those keys. Its size is the number of distinct days, not of buyers.
    """
    keys = _group_cols(snapshot)
    hist = metrics.groupBy(*keys, "recence").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*keys).orderBy("recence")
               .rowsBetween(Window.unboundedPreceding, -1))
    everyone = Window.partitionBy(*keys)
    ranked = hist.select(
        *keys, "recence",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).alias("_rank"),
        F.sum("_n").over(everyone).alias("_buyers"))
    return ranked.select(*keys, "recence",
                         (F.lit(6) - quintile_bin(F.col("_rank"), F.col("_buyers")))
                         .cast("int").alias("score_r"))


def with_recency_score(metrics: DataFrame, snapshot: str | None = None) -> DataFrame:
    # One row per distinct (snapshot, recency): bounded by snapshots x days.
    scores = F.broadcast(recency_scores(metrics, snapshot))
    return metrics.join(scores, _group_cols(snapshot) + ["recence"])


def with_position_score(metrics: DataFrame, value: str, score: str,
                        snapshot: str | None = None) -> DataFrame:
    """Add ``score`` = bin of the position in (value, id_client) order."""
    placed = with_positions(metrics, [value, "id_client"], group=snapshot,
                            position="_pos", size="_buyers")
    return (placed.withColumn(score, quintile_bin(F.col("_pos"), F.col("_buyers")))
            .drop("_pos", "_buyers"))


def rfm_recency_score(metrics: DataFrame) -> DataFrame:
    return with_recency_score(metrics).select("id_client", "recence", "score_r")


def rfm_frequency_score(metrics: DataFrame) -> DataFrame:
    return with_position_score(metrics, "frequence", "score_f").select(
        "id_client", "frequence", "score_f")


def rfm_monetary_score(metrics: DataFrame) -> DataFrame:
    return with_position_score(metrics, "montant", "score_m").select(
        "id_client", "montant", "score_m")


def rfm_scores(metrics: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Metrics, the three scores, their sum and the segment of every buyer.

    The two positional scores are chained, each range-partitioning the
    previous result, so the buyer rows are never joined back on id_client.
    """
    scored = with_position_score(metrics, "frequence", "score_f", snapshot)
    scored = with_position_score(scored, "montant", "score_m", snapshot)
    scored = rfm_segment(with_recency_score(scored, snapshot))
    return scored.select(*_group_cols(snapshot), *RFM_COLUMNS)


def rfm_segment(scores: DataFrame) -> DataFrame:
    """Add ``score_rfm`` (sum of the three scores, 3-15) and ``segment``."""
    total = (F.col("score_r") + F.col("score_f") + F.col("score_m")).cast("int")
    return scores.withColumn("score_rfm", total).withColumn("segment", segment_name(total))


def rfm_segment_distribution(rfm: DataFrame) -> DataFrame:
    """Buyers per segment."""
    return rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("nb_clients"))


def rfm_by_country(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer country as stored, segment): buyers and exact spend."""
    return (rfm.join(customers.select("id_client", "pays"), "id_client")
            .groupBy("pays", "segment")
            .agg(F.count(F.lit(1)).alias("nb_clients"),
                 F.sum("montant").cast("decimal(20,2)").alias("montant_total")))


def quarter_starts(first: date = date(2020, 4, 1), count: int = 16) -> list[date]:
    """``count`` quarter starts from ``first``."""
    out = []
    year, month = first.year, first.month
    for _ in range(count):
        out.append(date(year, month, 1))
        month += 3
        if month > 12:
            month -= 12
            year += 1
    return out


def snapshot_metrics(sales_df: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """RFM metrics at several reference dates, in one pass over the sales.

    Snapshot ``s`` (0-based, dates ascending) covers sales dated before its
    date and measures recency to it. Sales are first reduced to one row per
    buyer and period between two snapshot dates. Running totals over a buyer's
    periods then hold for every snapshot until its next period, so no snapshot
    is added up from copies.
    """
    dates = sorted(snapshot_dates)
    last = len(dates) - 1
    # First snapshot that includes a sale: the number of dates <= date_achat.
    first = sum((F.when(F.col("date_achat") >= F.lit(d), 1).otherwise(0) for d in dates),
                F.lit(0))
    periods = (sales_df.withColumn("_first", first)
               .filter(F.col("_first") <= last)
               .groupBy("id_client", "_first")
               .agg(F.max("date_achat").alias("_last"), F.count(F.lit(1)).alias("_n"),
                    F.sum("prix_total").alias("_sum")))
    in_order = Window.partitionBy("id_client").orderBy("_first")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_snapshot = periods.select(
        "id_client", "_first", F.max("_last").over(so_far).alias("_last"),
        F.sum("_n").over(so_far).alias("frequence"),
        F.sum("_sum").over(so_far).cast("decimal(20,2)").alias("montant"),
        (F.lead("_first", 1, last + 1).over(in_order) - 1).alias("_until"),
    ).withColumn("snapshot", F.explode(F.sequence("_first", "_until")))
    ref = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("snapshot") + 1)
    return per_snapshot.select(
        "snapshot", "id_client",
        F.datediff(ref, F.col("_last")).cast("int").alias("recence"),
        "frequence", "montant", ref.alias("date_ref"))


def rfm_segment_history(sales_df: DataFrame,
                        snapshot_dates: Sequence[date] | None = None) -> DataFrame:
    """Every buyer's metrics, total score and segment at each snapshot date,
    each snapshot scored over its own buyers (sales dated before it)."""
    dates = sorted(snapshot_dates or quarter_starts())
    metrics = snapshot_metrics(sales_df, dates)
    scored = rfm_scores(metrics.drop("date_ref"), snapshot="snapshot")
    ref = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("snapshot") + 1)
    return scored.select(ref.alias("date_ref"), "id_client", "recence", "frequence", "montant",
                         "score_rfm", "segment")


def rfm_segment_migration(sales_df: DataFrame,
                          snapshot_dates: Sequence[date] | None = None) -> DataFrame:
    """Per snapshot date and (segment_from, segment_to): customers moving.

    ``segment_from`` is the segment at the previous snapshot, NULL at the first
    one or when the customer was not yet a buyer.
    """
    dates = sorted(snapshot_dates or quarter_starts())
    metrics = snapshot_metrics(sales_df, dates)
    scored = rfm_scores(metrics.drop("date_ref"), snapshot="snapshot").select(
        "snapshot", "id_client", "segment")
    # Who has bought once is in every later snapshot, so the row before is the snapshot before.
    before = Window.partitionBy("id_client").orderBy("snapshot")
    moves = scored.withColumn("segment_from", F.lag("segment").over(before))
    ref = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("snapshot") + 1)
    return (moves.groupBy("snapshot", "segment_from", "segment")
            .agg(F.count(F.lit(1)).alias("nb_clients"))
            .select(ref.alias("date_ref"), "segment_from",
                    F.col("segment").alias("segment_to"), "nb_clients"))
