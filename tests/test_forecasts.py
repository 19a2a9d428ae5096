"""Forecasts, churn over time and recommendations: what they may know and how well they do."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, sf_dir
from vitrine import schemas
from vitrine.operators import churn_history as H
from vitrine.operators import forecast, tastes
from vitrine.plans import forecasts
from vitrine.plans.inputs import SALES_CTES, RetailInputs
from vitrine.sources.tables import read_table

FOLDER = sf_dir("sf0.01")


def test_a_steady_season_is_forecast_exactly(spark):
    rows = [(g, date(y, m, 3), g * 10 * m) for g in (1, 2) for y in (2020, 2021, 2022) for m in range(1, 13)]
    later = [(1, date(2023, 1, 1), 10**6), (3, date(2023, 5, 1), 7)]
    got = forecast.forecast_year(spark.createDataFrame(rows + later, "id_group long, mois date, units long"),
                                 date(2023, 1, 1)).collect()
    assert {(r.id_group, r.mois): round(r.quantite_prevue, 6) for r in got} == {
        (g, f"2023-{m:02d}"): g * 10 * m for g in (1, 2) for m in range(1, 13)}


def test_one_month_of_history_is_enough(spark):
    one = spark.createDataFrame([(1, date(2022, 12, 1), 5)], "id_group long, mois date, units long")
    got = {r.mois: r.quantite_prevue for r in forecast.forecast_year(one, date(2023, 1, 1)).collect()}
    assert len(got) == 12 and got["2023-12"] == pytest.approx(5) and sum(got.values()) == pytest.approx(5)
    assert forecast.forecast_year(one, date(2022, 1, 1)).collect() == []


def test_demand_beats_last_years_months(spark):
    sold = {(g, m): q for g, m, q in duck_rows(FOLDER, SALES_CTES + """
        SELECT id_group, strftime(date_achat, '%Y-%m'), CAST(sum(quantite) AS DOUBLE)
        FROM sales JOIN cat USING (id_article) GROUP BY ALL""")}
    rows = forecasts.demand_forecast(spark, FOLDER).collect()
    assert {(r.id_group, r.mois[:4]) for r in rows} == {(g, "2023") for g, m in sold if m < "2023"}
    error = sum(abs(r.quantite_prevue - sold.get((r.id_group, r.mois), 0)) for r in rows)
    plain = sum(abs(sold.get((r.id_group, "2022" + r.mois[4:]), 0) - sold.get((r.id_group, r.mois), 0)) for r in rows)
    assert error <= plain


def scores(purchases, customers, changes):
    return {(r.date_ref, r.id_client): r.proba_depart for r in
            H.churn_scores_history(purchases, customers, changes).collect()}


def test_later_rows_never_change_a_churn_score(spark):
    purchases, customers, changes = (read_table(spark, sf_dir("sf0.001"), t)
                                     for t in ("purchases", "customers", "status_changes"))
    day = date(2022, 4, 1)
    whole = scores(purchases, customers, changes)
    past = scores(purchases.where((F.col("recu_le") < F.lit(day)) & (F.col("date_achat") < F.lit(day))),
                  customers.where(F.col("date_inscription") < F.lit(day)), changes.where(F.col("date_effet") < F.lit(day)))
    known = {k: v for k, v in whole.items() if k[0] <= day}
    assert len(known) > 500 and known == {k: v for k, v in past.items() if k[0] <= day}


def test_members_come_and_go(spark):
    customers = spark.createDataFrame([(1, 30, "x", "F", date(2020, 4, 1)), (2, 30, "x", "F", date(2020, 3, 31)),
                                       (3, 30, "x", "F", None)], schemas.CUSTOMERS)
    changes = spark.createDataFrame([(2, date(2020, 7, 1), "LEFT club "), (2, date(2021, 1, 1), " active"),
                                     (2, date(2021, 1, 2), "Left Club"), (2, date(2021, 1, 2), "Left Club")],
                                    schemas.STATUS_CHANGES)
    found = scores(spark.createDataFrame([], schemas.PURCHASES), customers, changes)
    members = {client: sorted(d for d, c in found if c == client) for client in (1, 2, 3)}
    assert members[1][0] == date(2020, 7, 1) and len(members[1]) == 15 and members[3] == []
    assert members[2] == [date(2020, 4, 1), date(2020, 7, 1)]  # gone after 1 July; back for one day


def test_a_correction_counts_from_its_arrival(spark):
    feed = [(1, 5, 9, date(2020, 3, 1), 1, D("1.00"), "web", datetime(2020, 3, 2)),
            (1, 5, 9, date(2020, 2, 1), 1, D("1.00"), "web", datetime(2020, 7, 1)),
            (2, 5, 9, date(2020, 3, 5), 1, D("1.00"), "web", datetime(2020, 9, 1))]
    low = 2020 * 4 + 1
    got = sorted(map(tuple, H.purchase_habits(spark.createDataFrame(feed, schemas.PURCHASES), low, low + 2).collect()))
    assert got == [(5, low, 1, date(2020, 3, 1), date(2020, 3, 1)), (5, low + 1, 1, date(2020, 3, 1), date(2020, 3, 1)),
                   (5, low + 2, 2, date(2020, 2, 1), date(2020, 3, 5))]


def test_leavers_score_above_stayers(spark):
    folder = sf_dir("sf0.1")
    found = forecasts.churn_scores_history(spark, folder).toPandas()
    left = pd.DataFrame(duck_rows(folder, """
        SELECT DISTINCT CAST(date_trunc('quarter', date_effet) AS DATE), id_client FROM status_changes
        WHERE lower(trim(statut_membre)) = 'left club'"""), columns=["date_ref", "id_client"]).assign(leaves=True)
    found = found.merge(left, "left", ["date_ref", "id_client"])
    for day in (date(2022, 10, 1), date(2023, 1, 1), date(2023, 4, 1), date(2023, 7, 1), date(2023, 10, 1)):
        at = found[found.date_ref == day]
        leaves, rank = at.leaves.notna(), at.proba_depart.rank()
        n = leaves.sum()
        assert n >= 100 and (rank[leaves].sum() - n * (n + 1) / 2) / (n * (len(at) - n)) >= 0.65


def test_recommendations_skip_what_was_bought(spark, monkeypatch):
    monkeypatch.setattr(tastes, "LIST_HEAD", 3)  # most places lie beyond the broadcast head
    sales = [(1, a) for a in (1, 1, 2, 3, 4, 5)] + [(2, 1), (2, 7), (3, 9)] + [(4, a) for a in range(1, 9)]
    articles = [(a, D("5.00") if a != 6 else D("0.00")) for a in range(1, 9)]
    groups = spark.createDataFrame([(1, 1), (2, 1), (4, 2)], "id_client long, groupe int")
    found = tastes.recommend_articles(spark.createDataFrame(sales, "id_client long, id_article long"),
                                      spark.createDataFrame(articles, "id_article long, prix decimal(8,2)"), groups, 4)
    got = {}
    for r in found.orderBy("id_client", "rang").collect():
        got.setdefault(r.id_client, []).append((r.rang, r.id_article))
    assert [a for _, a in got[1]] == [7, 8] and 4 not in got  # all that are left, none left
    assert len(got[2]) == len(got[3]) == 4 and not {1, 7, 6} & {a for _, a in got[2]}
    assert all([r for r, _ in rows] == list(range(1, len(rows) + 1)) for rows in got.values())


def test_recommended_articles_are_bought(spark):
    cutoff = date(2023, 10, 1)
    rows = duck_rows(FOLDER, SALES_CTES + "SELECT id_client, id_article, date_achat FROM sales")
    priced = {a for a, in duck_rows(FOLDER, "SELECT id_article FROM articles WHERE prix > 0")}
    bought, later, counts = {}, set(), {}
    for client, article, day in rows:
        if day < cutoff:
            bought.setdefault(client, set()).add(article)
            counts[article] = counts.get(article, 0) + 1
        else:
            later.add((client, article))
    popular = sorted(counts.keys() & priced, key=lambda a: (-counts[a], a))
    plain = sum((c, a) in later for c, had in bought.items() for a in [a for a in popular if a not in had][:12])
    found = forecasts.article_recommendations(spark, FOLDER).collect()
    assert {r.id_client for r in found} == set(bought)
    assert len(found) == sum(min(12, len(priced - had)) for had in bought.values())
    assert not any(r.id_article in bought[r.id_client] for r in found)
    assert plain >= 100 and sum((r.id_client, r.id_article) in later for r in found) >= 0.8 * plain


def test_taste_groups_are_nearest(spark):
    inp = RetailInputs(spark, FOLDER)
    buyers = tastes.tastes(inp.sales, inp.categories).toPandas().set_index("id_client")
    found = forecasts.taste_groups(spark, FOLDER).toPandas().set_index("id_client").loc[buyers.index]
    points = np.stack(buyers.taste)
    assert np.allclose(points.sum(1), 1)
    means = np.stack([points[found.groupe == g].mean(0) for g in range(1, 9)])
    gaps = np.sqrt(((points[:, None] - means) ** 2).sum(2))
    assert np.allclose(gaps[np.arange(len(gaps)), found.groupe - 1], found.distance)
    assert (found.distance <= gaps.min(1) + 1e-9).mean() >= 0.99
    assert (found.distance ** 2).sum() <= 0.8 * ((points - points.mean(0)) ** 2).sum()


def test_taste_groups_of_nobody(spark):
    buyers, groups = tastes.taste_groups(spark.createDataFrame([], "id_client long, taste array<double>"))
    assert buyers.collect() == groups.collect() == []


def test_recommendations_derive_the_sales_once(spark, capsys):
    forecasts.article_recommendations(spark, sf_dir("sf0.001")).explain()
    assert "recu_le" not in capsys.readouterr().out


def test_a_buyers_purchases_come_in_one_row(spark):
    feed = [(i, 5, 9, date(2020, 3 * i, 1), 1, D("1.00"), "web", datetime(2020, 3 * i, 2)) for i in (1, 2, 3)]
    low = 2020 * 4 + 1
    row, = H.purchase_spans(spark.createDataFrame(feed, schemas.PURCHASES), low, low + 2).collect()
    assert row.id_client == 5 and sorted(s.start for s in row.spans) == [low, low + 1, low + 2]
