"""Churn probability of members at past dates, from what was known at each date.

Members who are about to leave tend to fall silent first. So members are put in cells by
how many days they have been silent and by how many purchases they would have made in
that time at their usual pace. A cell's probability at a date is the share of its members
at all earlier dates that left within the quarter after, drawn towards the share of all
members where the cell had few. Nothing dated or received later takes part.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import saved

SILENT_DAYS = (0, 30, 60, 90, 120, 180, 240, 365, 540)
MISSED_PURCHASES = (0.25, 0.5, 1, 1.5, 2, 3, 4, 6)
PRIOR_MEMBERS = 50      # weight of all members in a cell's share
FIRST_GUESS = (1, 100)  # leavers among members, before anything was seen


def _quarter(day: Column) -> Column:
    """Quarters since year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def _bin(value: Column, limits: tuple) -> Column:
    """How many limits the value reaches; 0 for NULL."""
    return sum((F.coalesce((value >= limit).cast("int"), F.lit(0)) for limit in limits), F.lit(0))


def status_periods(changes: DataFrame) -> DataFrame:
    """Each status change with the day of the customer's next one (``jusqu_au``)."""
    status = F.regexp_replace(F.lower("statut_membre"), r"^[\s ]+|[\s ]+$", "")
    following = Window.partitionBy("id_client").orderBy("date_effet")
    return (changes.select("id_client", "date_effet", (status == "left club").alias("left")).distinct()
            .withColumn("jusqu_au", F.lead("date_effet").over(following)))


def purchase_spans(purchases: DataFrame, first: int, last: int) -> DataFrame:
    """Per buyer, its purchases by the quarter starts at which the feed held them (``spans``):
    ``start`` and ``end``, number of purchases and days of the first and last one. A
    correction counts from its arrival on."""
    arrivals = Window.partitionBy("id_transaction").orderBy("recu_le")
    known = purchases.select("id_transaction", "id_client", "date_achat", "recu_le",
                             F.lead("recu_le").over(arrivals).alias("_next"))
    start = F.greatest(_quarter(F.col("recu_le")), _quarter(F.col("date_achat"))) + 1
    end = F.coalesce(_quarter(F.col("_next")), F.lit(last))
    spans = (known.where("date_achat is not null")
             .select("id_client", "date_achat", F.greatest(start, F.lit(first)).alias("start"),
                     F.least(end, F.lit(last)).alias("end")).where("start <= end"))
    return (spans.groupBy("id_client", "start", "end").agg(
        F.count("*").alias("n"), F.min("date_achat").alias("first"), F.max("date_achat").alias("last"))
        .groupBy("id_client").agg(F.collect_list(F.struct("start", "end", "n", "first", "last")).alias("spans")))


def with_habits(buyers: DataFrame) -> DataFrame:
    """Number of purchases and days of the first and last one that were known at ``quarter``,
    in place of ``spans``."""
    known = F.filter("spans", lambda s: F.col("quarter").between(s["start"], s["end"]))
    return buyers.withColumn("known", known).withColumns({
        "n": F.aggregate("known", F.lit(0).cast("long"), lambda n, s: n + s["n"]),
        "first": F.array_min("known.first"), "last": F.array_max("known.last")}).drop("spans", "known")


def purchase_habits(purchases: DataFrame, first: int, last: int) -> DataFrame:
    """A row per buyer and quarter start at which purchases of it were known."""
    each = purchase_spans(purchases, first, last).withColumn("quarter", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return with_habits(each).where("n > 0")


def churn_scores_history(purchases: DataFrame, customers: DataFrame, changes: DataFrame,
                         first: date = date(2020, 4, 1), last: date = date(2024, 1, 1)) -> DataFrame:
    """``date_ref``, ``id_client`` and ``proba_depart`` of each member at every quarter start.

    Members have signed up before the date and have not left since, by the status changes
    before it. The probability is that of leaving within the three months from it on.
    """
    low, high = (d.year * 4 + (d.month - 1) // 3 for d in (first, last))
    signed = customers.groupBy("id_client").agg(F.min("date_inscription").alias("since")).where("since is not null")
    # A departure without a date came before the first quarter start.
    departures = status_periods(changes).where("left").groupBy("id_client").agg(F.collect_list(F.struct(
        F.coalesce(_quarter(F.col("date_effet")), F.lit(low - 1)).alias("quarter"),
        F.coalesce(_quarter(F.col("jusqu_au")), F.lit(high)).alias("until"))).alias("departures"))
    quarter = F.col("quarter")
    gone = F.exists("departures", lambda d: (d["quarter"] < quarter) & (quarter <= d["until"]))
    leaves = F.exists("departures", lambda d: d["quarter"] == quarter)
    # All that is known of a customer is joined in one row, which is then repeated for each quarter.
    present = (signed.join(departures, "id_client", "left")
               .join(purchase_spans(purchases, low, high), "id_client", "left")
               .withColumn("quarter", F.explode(F.sequence(F.lit(low), F.lit(high))))
               .where((_quarter(F.col("since")) < quarter) & ~F.coalesce(gone, F.lit(False))))
    start = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1))
    silent = F.datediff(start, "last")
    # Ninety days more keep the pace of new buyers down.
    missed = silent * F.col("n") / (F.datediff(start, "first") + 90)
    cell = _bin(silent, SILENT_DAYS) * (len(MISSED_PURCHASES) + 1) + _bin(missed, MISSED_PURCHASES)
    members = saved(with_habits(present).select(
        "id_client", "quarter", start.alias("date_ref"), cell.alias("cell"),
        F.coalesce(leaves, F.lit(False)).cast("int").alias("leaves")))

    # From here on, a row per quarter and cell. Counts go to all later quarters.
    seen = (members.groupBy("quarter", "cell").agg(F.count("*").alias("n"), F.sum("leaves").alias("left"))
            .where(F.col("quarter") < high)
            .withColumn("quarter", F.explode(F.sequence(F.col("quarter") + 1, F.lit(high)))))
    cells = seen.groupBy("quarter", "cell").agg(F.sum("n").alias("n"), F.sum("left").alias("left"))
    overall = seen.groupBy("quarter").agg(F.sum("n").alias("all_n"), F.sum("left").alias("all_left"))
    zero = F.lit(0)
    base = ((F.coalesce("all_left", zero) + FIRST_GUESS[0]) / (F.coalesce("all_n", zero) + FIRST_GUESS[1]))
    share = (F.coalesce("left", zero) + PRIOR_MEMBERS * base) / (F.coalesce("n", zero) + PRIOR_MEMBERS)
    return (members.join(F.broadcast(cells), ["quarter", "cell"], "left")
            .join(F.broadcast(overall), "quarter", "left")
            .select("date_ref", "id_client", share.alias("proba_depart")))
