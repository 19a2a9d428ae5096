"""Approximate versions of the buyer counts, RFM quintiles and spend
percentiles, for when an exact distributed sort or distinct count costs too
much.

All use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
Greenwald-Khanna quantile summaries for percentiles, built per partition and
merged, so no step moves more than a sketch per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import segment_name

ACCURACY = 100_000  # quantile summaries: rank error at most n / ACCURACY


def approx_buyers_by_country(sales_df: DataFrame, customers: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per country estimated with HyperLogLog++ (relative
    standard deviation ``rsd``), and the exact number of sales.

    Sales are first counted per buyer, so the join with the customers moves
    one row per buyer, and the per-country sketches are merged from
    per-partition partial sketches.
    """
    per_buyer = sales_df.groupBy("id_client").agg(F.count(F.lit(1)).alias("_n"))
    return (per_buyer.join(customers.select("id_client", "pays"), "id_client")
            .groupBy("pays")
            .agg(F.approx_count_distinct("id_client", rsd).cast("double")
                 .alias("nb_clients_approx"),
                 F.sum("_n").cast("long").alias("nb_transactions")))


def _cut_positions(n: int) -> list[int]:
    """1-based positions t_k = floor(k (n - 1) / 5) + 1, k = 1..4: a rank above
    t_k scores above k."""
    return [k * (n - 1) // 5 + 1 for k in range(1, 5)]


def _order_key(value: str, id_col: str, id_span: int, scale: int = 0):
    """A double ordering rows by (value, id): value * 10^scale * id_span + id,
    ``scale`` being the value's number of decimals, so that distinct values
    stay further apart than any two ids."""
    whole = F.round(F.col(value) * F.lit(10 ** scale)).cast("double")
    return whole * F.lit(float(id_span)) + F.col(id_col).cast("double")


def approx_rfm_scores(metrics: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """RFM scores from approximate quintile cut points.

    A quintile score is 1 + the number of cut points below the buyer's key,
    the cut points being the keys at positions t_k. Recency keys are its
    values (ties share a score; the recency score is reversed); frequency and
    amount keys order by value then customer id. The four order statistics
    of each key come from one quantile summary, so buyers are never sorted.
    """
    stats = metrics.agg(F.count(F.lit(1)).alias("n"), F.max("id_client").alias("top"),
                        F.min("id_client").alias("low")).collect()[0]
    n = stats["n"]
    if n == 0:
        return metrics.select(*metrics.columns, *[F.lit(None).cast("int").alias(c) for c in
                              ("score_r", "score_f", "score_m", "score_rfm")],
                              F.lit(None).cast("string").alias("segment"))
    span = int(stats["top"]) - int(stats["low"]) + 1
    fractions = [(t - 0.5) / n for t in _cut_positions(n)]
    keyed = metrics.withColumn("_idn", F.col("id_client") - F.lit(int(stats["low"])))
    keyed = keyed.withColumns({
        "_kr": F.col("recence").cast("double"),
        "_kf": _order_key("frequence", "_idn", span),
        "_km": _order_key("montant", "_idn", span, scale=2),
    })
    # Four cut points per key: one small row, used as literals.
    cuts = keyed.agg(*[F.percentile_approx(k, fractions, accuracy).alias(k)
                       for k in ("_kr", "_kf", "_km")]).collect()[0]

    def score(key: str) -> F.Column:
        above = [F.when(F.col(key) > F.lit(float(c)), 1).otherwise(0) for c in cuts[key]]
        return sum(above, F.lit(1))

    scored = keyed.select(
        "id_client", "recence", "frequence", "montant",
        (F.lit(6) - score("_kr")).cast("int").alias("score_r"),
        score("_kf").cast("int").alias("score_f"),
        score("_km").cast("int").alias("score_m"))
    total = (F.col("score_r") + F.col("score_f") + F.col("score_m")).cast("int")
    return scored.select("*", total.alias("score_rfm"), segment_name(total).alias("segment"))


def approx_spend_percentiles(metrics: DataFrame, ps: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = ACCURACY) -> DataFrame:
    """Approximate values at positions ceil(p n) of the buyers' spend."""
    cuts = metrics.agg(F.percentile_approx("montant", list(ps), accuracy).alias("_v"))
    return cuts.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
        F.col("_v").alias("montant_approx"))))


def frequent_articles(sales_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Articles with at least ``share`` of all sales, with their count.

    Counting per article is a map-side aggregation with one row per article
    and task, so the exact count costs no more than a sketch here; the result
    meets any approximation bound.
    """
    total = sales_df.count()
    counts = sales_df.groupBy("id_article").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.filter(F.col("_n") >= F.lit(share * total))
            .select("id_article", F.col("_n").cast("double").alias("nb_ventes_approx")))
