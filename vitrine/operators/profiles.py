"""What kinds of customers buy: best categories by profile, categories bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_ranking_by_profile(sales: DataFrame, customers: DataFrame, articles: DataFrame,
                                categories: DataFrame) -> DataFrame:
    """Sales and revenue per customer profile, season and category, ranked by revenue.

    A profile is a country, a membership status or a decade of age ('20' for 20 to 29,
    NULL outside 0-120). A sale counts once in each of the three and for each category of
    its article. Categories of equal revenue share a rank.

    Each sale takes its article's season and categories along, and sales are added up by
    those. Added up by article first, they would hardly get fewer.
    """
    decade = F.when(F.col("age").between(0, 120), (F.floor(F.col("age") / 10) * 10).cast("string"))
    kinds = customers.select("id_client", "pays", "statut_membre", decade.alias("decade"))
    kept = articles.select("id_article", "saison").join(
        categories.groupBy("id_article").agg(F.collect_set("id_group").alias("groups")), "id_article")
    totals = (sales.select("id_client", "id_article", "prix_total").join(kept, "id_article").join(kinds, "id_client")
              .select("pays", "statut_membre", "decade", "saison", F.explode("groups").alias("id_group"), "prix_total")
              .groupBy("pays", "statut_membre", "decade", "saison", "id_group")
              .agg(F.count("*").alias("n"), F.sum("prix_total").alias("total")))
    names = categories.groupBy("id_group").agg(F.first("nom_group").alias("categorie"))
    profiles = F.inline(F.array(*[
        F.struct(F.lit(name).alias("profil"), F.col(column).alias("valeur"))
        for name, column in (("pays", "pays"), ("statut_membre", "statut_membre"), ("age", "decade"))]))
    ranked = Window.partitionBy("profil", "valeur", "saison").orderBy(F.desc("ca_total"))
    return (totals.select(profiles, "saison", "id_group", "n", "total")
            .groupBy("profil", "valeur", "saison", "id_group")
            .agg(F.sum("n").alias("nb_ventes"), F.sum("total").cast("decimal(20,2)").alias("ca_total"))
            .join(names, "id_group")
            .select("profil", "valeur", "saison", "id_group", "categorie", "nb_ventes", "ca_total")
            .withColumn("rang", F.rank().over(ranked)))


def basket_affinity(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs of categories that a customer buys in one calendar month (a basket).

    ``support`` is the share of all baskets that hold both; ``lift`` compares it with what
    independent categories would give. A basket is reduced to its set of categories, and
    equal sets are counted before pairs are formed, so that neither a huge basket nor many
    alike ones make more pairs than there are.
    """
    month = F.trunc("date_achat", "month").alias("mois")
    bought = sales.select("id_client", month, "id_article").distinct().join(
        categories.select("id_article", "id_group"), "id_article", "left")
    sets = (bought.groupBy("id_client", "mois").agg(F.array_sort(F.collect_set("id_group")).alias("held"))
            .groupBy("held").agg(F.count("*").alias("n")))
    # A category with itself gives the baskets that hold it.
    pairs = (sets.withColumn("id_group_a", F.explode("held"))
             .withColumn("id_group_b", F.explode(F.filter("held", lambda g: g >= F.col("id_group_a"))))
             .groupBy("id_group_a", "id_group_b").agg(F.sum("n").alias("n")))
    names = categories.select("id_group", "nom_group").distinct()
    single = pairs.where("id_group_a = id_group_b").select(F.col("id_group_a").alias("id_group"), "n") \
        .join(names, "id_group")
    a, b = (single.toDF(f"id_group_{s}", f"n_{s}", f"categorie_{s}") for s in "ab")
    total = F.lit(sets.agg(F.sum("n")).first()[0] or 0).cast("double")
    return (pairs.where("id_group_a < id_group_b").join(a, "id_group_a").join(b, "id_group_b")
            .select("id_group_a", "id_group_b", "categorie_a", "categorie_b", F.col("n").alias("nb_paniers"),
                    (F.col("n") / total).alias("support"),
                    (F.col("n") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
