"""Datasets behind the sales dashboard.

The dashboard's fact has one row per sale and category of its article, so a
two-category sale is counted twice in revenue, means and channel or monthly
totals, as the dashboard always showed it. ``sales_fact(..., per_category=
False)`` keeps one row per sale for figures that must count each sale once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import month_label, round_ratio_half_up

FACT_COLUMNS = ["id_transaction", "id_client", "date_achat", "prix_total", "quantite",
                "canal", "article", "saison", "couleur", "prix_unitaire", "categorie",
                "pays", "statut_membre", "age"]


def sales_fact(sales_df: DataFrame, customers: DataFrame, catalogue: DataFrame,
               cats: DataFrame, per_category: bool = True) -> DataFrame:
    """The wide sales table: sale x customer x article x category.

    Articles and their categories are joined first, a dimension-sized join, so
    the sales meet two tables only. A sale without category keeps one row with
    a NULL ``categorie``. With ``per_category=False`` the category is left out
    and every sale gives exactly one row (``categorie`` NULL).
    """
    articles = catalogue.select("id_article", F.col("nom").alias("article"), "saison",
                                "couleur", F.col("prix").alias("prix_unitaire"))
    if per_category:
        articles = articles.join(
            cats.select("id_article", F.col("nom_group").alias("categorie")),
            "id_article", "left")
    else:
        articles = articles.withColumn("categorie", F.lit(None).cast("string"))
    return (sales_df
            .join(customers.select("id_client", "pays", "statut_membre", "age"), "id_client")
            .join(articles, "id_article")
            .select(*FACT_COLUMNS))


@dataclass(frozen=True)
class SalesFilter:
    """A dashboard selection. ``None`` or an empty list means no filter."""
    saison: str | None = None
    pays: str | None = None
    canaux: Sequence[str] = field(default_factory=tuple)
    segments: Sequence[str] = field(default_factory=tuple)


def filter_season_country(fact: DataFrame, saison: str | None = None,
                          pays: str | None = None) -> DataFrame:
    if saison is not None:
        fact = fact.filter(F.col("saison") == F.lit(saison))
    if pays is not None:
        fact = fact.filter(F.col("pays") == F.lit(pays))
    return fact


def filter_channels(fact: DataFrame, canaux: Sequence[str] = ()) -> DataFrame:
    return fact.filter(F.col("canal").isin(list(canaux))) if canaux else fact


def filter_segments(fact: DataFrame, rfm: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Keep sales of customers whose segment is listed.

    Skipped when the list is empty or the RFM table has no row; the check
    reads at most one RFM row.
    """
    if not segments or rfm.isEmpty():
        return fact
    chosen = rfm.filter(F.col("segment").isin(list(segments))).select("id_client")
    return fact.join(chosen, "id_client", "left_semi").select(*fact.columns)


def filter_sales(fact: DataFrame, rfm: DataFrame, selection: SalesFilter) -> DataFrame:
    """All four filters combined with AND."""
    out = filter_season_country(fact, selection.saison, selection.pays)
    out = filter_channels(out, selection.canaux)
    return filter_segments(out, rfm, selection.segments)


def filter_options(fact: DataFrame, rfm: DataFrame) -> DataFrame:
    """(dimension, value) for the four filters: distinct non-NULL values of
    saison, canal and pays in the fact and the segments of the RFM table.

    The three fact columns are read in one pass and deduplicated map-side.
    """
    pairs = fact.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value"))
          for c in ("saison", "canal", "pays")])).alias("p")).select("p.*")
    segments = rfm.select(F.lit("segment").alias("dimension"), F.col("segment").alias("value"))
    return (pairs.unionByName(segments).filter(F.col("value").isNotNull()).distinct())


def one_row_per_sale(fact: DataFrame) -> DataFrame:
    """The fact reduced to one row per id_transaction (its rows differ only
    in categorie, which becomes NULL)."""
    return (fact.withColumn("categorie", F.lit(None).cast("string"))
            .dropDuplicates(["id_transaction"]).select(*fact.columns))


def sales_kpis(fact: DataFrame, per_transaction: bool = False) -> DataFrame:
    """The headline figures: revenue, rows, distinct buyers and sales, mean
    basket per row and mean unit price per row; all 0 on empty input.
    ``per_transaction`` counts each sale once instead of once per category."""
    if per_transaction:
        fact = one_row_per_sale(fact)
    agg = fact.agg(
        F.coalesce(F.sum("prix_total"), F.lit(0)).cast("decimal(20,2)").alias("ca_total"),
        F.count(F.lit(1)).alias("nb_lignes"),
        F.count_distinct("id_client").alias("nb_clients"),
        F.count_distinct("id_transaction").alias("nb_transactions"),
        F.coalesce(F.sum("prix_unitaire"), F.lit(0)).alias("_prix"))
    zero = F.lit(0).cast("decimal(20,2)")
    return agg.select(
        "ca_total", "nb_lignes", "nb_clients", "nb_transactions",
        F.coalesce(round_ratio_half_up(F.col("ca_total"), F.col("nb_lignes")), zero)
        .alias("panier_moyen"),
        F.coalesce(round_ratio_half_up(F.col("_prix"), F.col("nb_lignes")), zero)
        .alias("prix_unitaire_moyen"))


def revenue_by_season_category(fact: DataFrame) -> DataFrame:
    """Revenue per (saison, categorie); rows with either NULL are dropped."""
    return (fact.dropna(subset=["saison", "categorie"])
            .groupBy("saison", "categorie")
            .agg(F.sum("prix_total").cast("decimal(20,2)").alias("prix_total")))


def channel_share(fact: DataFrame, per_transaction: bool = False) -> DataFrame:
    """Revenue per channel and its percentage of all revenue (2 decimals).

    The share is taken over the per-channel rows, a handful, so the window
    over all of them is cheap.
    """
    if per_transaction:
        fact = one_row_per_sale(fact)
    per_channel = fact.groupBy("canal").agg(
        F.sum("prix_total").cast("decimal(20,2)").alias("prix_total"))
    total = F.sum("prix_total").over(Window.partitionBy())
    return per_channel.select(
        "canal", "prix_total",
        round_ratio_half_up(F.col("prix_total") * 100, total, scale=2, precision=8,
                            num_scale=2, den_scale=2).alias("part_pct"))


def monthly_revenue(fact: DataFrame, per_transaction: bool = False) -> DataFrame:
    """Revenue per 'yyyy-MM' month of purchase; months without rows absent."""
    if per_transaction:
        fact = one_row_per_sale(fact)
    return (fact.groupBy(month_label(F.col("date_achat")).alias("mois"))
            .agg(F.sum("prix_total").cast("decimal(20,2)").alias("prix_total")))


def segment_sizes(rfm: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Buyers per segment, narrowed by the segment filter only."""
    if segments:
        rfm = rfm.filter(F.col("segment").isin(list(segments)))
    return rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("nb_clients"))


def top_categories(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most revenue, ties by smaller name."""
    return (fact.filter(F.col("categorie").isNotNull())
            .groupBy("categorie")
            .agg(F.sum("prix_total").cast("decimal(20,2)").alias("prix_total"))
            .orderBy(F.col("prix_total").desc(), F.col("categorie"))
            .limit(n))
