"""How buyers, memberships and reported revenue develop over time.

Every job first brings the purchases down to one row per customer and quarter, customer
and day, or purchase and closing, so that what follows doesn't grow with the sales of a
single customer or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.sales import classify_purchases


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Activity and spend of each quarter's new buyers in every quarter since.

    A buyer's cohort (``cohorte``) is the quarter of the first purchase; ``trimestre``
    counts quarters from there. Quarters without a sale of the cohort have no row.
    """
    per_buyer = (sales.groupBy("id_client", F.trunc("date_achat", "quarter").alias("quarter"))
                 .agg(F.sum("prix_total").alias("ca"))
                 .withColumn("cohorte", F.min("quarter").over(Window.partitionBy("id_client"))))
    since = (F.months_between("quarter", "cohorte") / 3).cast("int")
    cohorts = per_buyer.groupBy("cohorte", since.alias("trimestre")).agg(
        F.count(F.lit(1)).alias("nb_actifs"), F.sum("ca").cast("decimal(20,2)").alias("ca_total"))
    # All buyers of a cohort buy in its own quarter.
    size = F.max(F.when(F.col("trimestre") == 0, F.col("nb_actifs"))).over(Window.partitionBy("cohorte"))
    return cohorts.withColumn("nb_clients", size).select(
        "cohorte", "trimestre", "nb_clients", "nb_actifs",
        (F.col("nb_actifs") / F.col("nb_clients")).alias("taux_retention"), "ca_total")


def revenue_restatements(purchases: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    """The months whose revenue changed, at each month-end closing.

    A purchase row enters the books at the first closing after its arrival and takes the
    place of the row held before. Both changes are booked to the rows' own months, and
    the running totals of a month are its figures at each closing.
    """
    closing = F.add_months(F.trunc(F.to_date("recu_le"), "month"), 1)
    newest = Window.partitionBy("id_transaction", "arrete").orderBy(F.desc("recu_le"))
    entered = (purchases.withColumn("arrete", closing)
               .withColumn("nth", F.row_number().over(newest)).where("nth = 1"))
    sale = F.when(F.col("reason").isNull(), F.struct(
        F.date_format("date_achat", "yyyy-MM").alias("mois"), F.col("prix_total").alias("ca")))
    versions = classify_purchases(entered, customers, articles).select(
        "id_transaction", closing.alias("arrete"), sale.alias("sale"))
    before = F.lag("sale").over(Window.partitionBy("id_transaction").orderBy("arrete"))
    changes = (versions.withColumn("before", before)
               .select("arrete", F.explode(F.array(
                   F.struct(F.lit(1).alias("sign"), F.col("sale").alias("sale")),
                   F.struct(F.lit(-1).alias("sign"), F.col("before").alias("sale")))).alias("change"))
               .where("change.sale IS NOT NULL")
               .groupBy(F.col("change.sale.mois").alias("mois"), "arrete")
               .agg(F.sum("change.sign").alias("nb"),
                    F.sum(F.col("change.sale.ca") * F.col("change.sign")).cast("decimal(20,2)").alias("ecart"))
               .where("nb <> 0 OR ecart <> 0"))
    so_far = Window.partitionBy("mois").orderBy("arrete")
    return changes.select("mois", "arrete", F.sum("nb").over(so_far).alias("nb_ventes"),
                          F.sum("ecart").over(so_far).cast("decimal(20,2)").alias("ca_total"), "ecart")


def membership_history(customers: DataFrame, status_changes: DataFrame, sales: DataFrame) -> DataFrame:
    """The periods of each customer's membership status, with the sales of each.

    ``customers`` has one row per id. Period 1 covers all days before the first change;
    its status is unknown, or the customer's own if there is no change. Changes to the
    status already held start no period; those of unknown customers are left out.
    """
    def status(column):
        return F.lower(F.trim(column)).alias("statut")

    by_day = Window.partitionBy("id_client").orderBy("debut")
    changes = (status_changes.select("id_client", F.col("date_effet").alias("debut"), status("statut_membre"))
               .dropDuplicates(["id_client", "debut"])
               .join(customers.select("id_client"), "id_client", "left_semi")
               .withColumn("held", F.lag("statut").over(by_day))
               .withColumn("first", F.row_number().over(by_day) == 1))
    starts = changes.where(F.col("first") | ~F.col("statut").eqNullSafe(F.col("held")))
    changed = changes.where("first").select("id_client", F.lit(True).alias("changed"))
    opening = customers.join(changed, "id_client", "left").select(
        "id_client", F.lit(None).cast("date").alias("debut"),
        F.when(F.col("changed").isNull(), status("statut_membre")).alias("statut"))
    periods = opening.unionByName(starts.select("id_client", "debut", "statut")).select(
        "id_client", F.col("debut").alias("jour"), F.lit(1).alias("start"), "statut",
        F.lit(0).cast("long").alias("nb"), F.lit(0).cast("decimal(20,2)").alias("ca"))
    days = sales.groupBy("id_client", F.col("date_achat").alias("jour")).agg(
        F.count(F.lit(1)).alias("nb"), F.sum("prix_total").cast("decimal(20,2)").alias("ca")).select(
        "id_client", "jour", F.lit(0).alias("start"), F.lit(None).cast("string").alias("statut"), "nb", "ca")
    # In order of days, a sale belongs to the last period that started.
    in_order = (Window.partitionBy("id_client").orderBy("jour", F.desc("start"))
                .rowsBetween(Window.unboundedPreceding, 0))
    totals = (periods.unionByName(days)
              .withColumn("periode", F.sum("start").over(in_order).cast("int"))
              .groupBy("id_client", "periode")
              .agg(F.max("statut").alias("statut"), F.max(F.when(F.col("start") == 1, F.col("jour"))).alias("debut"),
                   F.sum("nb").alias("nb_ventes"), F.sum("ca").cast("decimal(20,2)").alias("ca_total")))
    following = F.lead("debut").over(Window.partitionBy("id_client").orderBy("periode"))
    return totals.select("id_client", "periode", "statut", "debut", F.date_sub(following, 1).alias("fin"),
                         "nb_ventes", "ca_total")
