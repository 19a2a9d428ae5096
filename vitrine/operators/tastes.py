"""Buyers grouped by taste, and what buyers of like taste would buy next.

A buyer's taste is the share of each category in its purchases. Groups of like taste
come from k-means. Articles are ranked once per group, by how often its buyers bought
them, drawn towards the articles' overall sales where a group bought little. A buyer is
then offered the first articles of its group's list that it has not bought. It can have
bought at most as many of them as it has bought articles, so that many more entries of
the list are enough, and pairs of all buyers and articles are never formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import with_positions
from vitrine.session import saved

GROUPS = 8
PRIOR_SALES = 2000     # weight of overall sales in a group's ranking
LIST_HEAD = 10_000     # entries of each group's list that are broadcast


def tastes(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """``id_client`` and ``taste``: the share of each category, by ascending ``id_group``."""
    ids = [r[0] for r in categories.select("id_group").distinct().orderBy("id_group").collect()]
    bought = (sales.groupBy("id_client", "id_article").agg(F.count("*").alias("n"))
              .join(categories.select("id_article", "id_group"), "id_article"))
    per_group = bought.groupBy("id_client").agg(
        F.sum("n").alias("total"), *[F.sum(F.when(F.col("id_group") == g, F.col("n")).otherwise(0)).alias(f"_{g}")
                                     for g in ids])
    return per_group.select("id_client", F.array(*[F.col(f"_{g}") / F.col("total") for g in ids])
                            .cast("array<double>").alias("taste"))


def taste_groups(buyers: DataFrame, k: int = GROUPS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Buyers (``id_client``, ``taste``) with their ``groupe`` from 1 and their ``distance``
    to its mean taste, and the groups with their size and mean taste."""
    rows = saved(buyers.withColumn("features", array_to_vector("taste")))
    if rows.isEmpty():
        none = rows.select("id_client", F.lit(0).alias("groupe"), F.lit(0.0).alias("distance"))
        return none, rows.select(F.lit(0).alias("groupe"), F.lit(0).cast("long").alias("taille"), "taste")
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(rows)
    placed = model.transform(rows).withColumn("groupe", F.col("prediction") + 1)
    size = len(model.clusterCenters()[0])
    groups = saved(placed.groupBy("groupe").agg(
        F.count("*").alias("taille"), F.array(*[F.avg(F.col("taste")[i]) for i in range(size)]).alias("moyenne")))
    gap = F.aggregate(F.zip_with("taste", "moyenne", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    return (placed.join(F.broadcast(groups), "groupe").select("id_client", "groupe", F.sqrt(gap).alias("distance")),
            groups)


def recommend_articles(sales: DataFrame, articles: DataFrame, groups: DataFrame, n: int = 12) -> DataFrame:
    """``id_client``, ``rang`` from 1 and ``id_article`` of the ``n`` articles that each buyer
    most likely buys next: articles with a price above 0 that it hasn't bought yet.

    ``groups`` has the ``groupe`` of buyers; those without one follow overall sales.
    """
    offered = saved(articles.where("prix > 0").select("id_article").distinct())
    bought = saved(sales.groupBy("id_client", "id_article").agg(F.count("*").alias("n"))
                   .join(offered, "id_article", "left_semi")
                   .join(groups.select("id_client", "groupe"), "id_client", "left").fillna(0, ["groupe"]))
    buyers = sales.select("id_client").distinct().join(groups.select("id_client", "groupe"), "id_client", "left") \
        .fillna(0, ["groupe"]).join(bought.groupBy("id_client").agg(F.count("*").alias("known")), "id_client", "left")

    overall = bought.groupBy("id_article").agg(F.sum("n").alias("all_n"))
    total = overall.agg(F.sum("all_n")).first()[0] or 1
    names = F.array(*[F.lit(r[0]) for r in buyers.select("groupe").distinct().collect()]).cast("array<int>")
    lists = (offered.join(overall, "id_article", "left").withColumn("groupe", F.explode(names))
             .join(bought.groupBy("groupe", "id_article").agg(F.sum("n").alias("n")), ["groupe", "id_article"], "left")
             .select("groupe", "id_article", (-(F.coalesce("n", F.lit(0)) + PRIOR_SALES * F.coalesce(
                 "all_n", F.lit(0)) / total)).alias("_weight")))
    ranked = saved(with_positions(lists, ["_weight", "id_article"], group="groupe").select(
        "groupe", "id_article", F.col("position").cast("long")))
    length = offered.count()
    wanted = buyers.select("id_client", "groupe", F.explode(F.sequence(
        F.lit(1).cast("long"), F.least(F.coalesce("known", F.lit(0)) + n, F.lit(length)))).alias("position")) \
        if length else buyers.select("id_client", "groupe", F.lit(0).cast("long").alias("position"))
    # Every buyer looks at the head of a list; only the greatest buyers look beyond.
    head, tail = F.col("position") <= LIST_HEAD, F.col("position") > LIST_HEAD
    found = reduce(DataFrame.unionByName, [
        wanted.where(head).join(F.broadcast(ranked.where(head)), ["groupe", "position"]),
        wanted.where(tail).join(ranked.where(tail), ["groupe", "position"])])
    best = Window.partitionBy("id_client").orderBy("position")
    return (found.join(bought.select("id_client", "id_article"), ["id_client", "id_article"], "left_anti")
            .withColumn("rang", F.row_number().over(best)).where(F.col("rang") <= n)
            .select("id_client", "rang", "id_article"))
