"""Reports, RFM and dashboard figures on the hand-computed fixture."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tests.fixture import write_fixture
from vitrine.operators import dashboard as Dash
from vitrine.plans import dashboard, reports, rfm
from vitrine.plans.dashboard import fact_of
from vitrine.plans.inputs import RetailInputs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_priciest_articles_uses_the_accented_season(spark, folder):
    assert [r[0] for r in rows(reports.priciest_articles(spark, folder))] == [1, 2]


def test_big_spenders_is_strictly_above_the_threshold(spark, folder):
    assert rows(reports.big_spenders(spark, folder)) == [(2, 2, D("520.00"))]


def test_latest_sales_goes_through_the_bridge(spark, folder):
    out = rows(reports.latest_sales(spark, folder))
    assert len(out) == 6
    assert 3 not in {r[0] for r in out}
    assert [(r[0], r[5]) for r in out] == [(1, "Tops"), (1, "Bottoms"), (2, "Tops"),
                                           (4, "Bottoms"), (5, "Tops"), (5, "Bottoms")]


def test_revenue_by_country_counts_buyers_only(spark, folder):
    assert sorted(rows(reports.revenue_by_country(spark, folder))) == [
        ("France", 4, D("1020.00"), 2, D("510.00")),
        ("Suède", 1, D("100.00"), 1, D("100.00")),
    ]


def test_articles_above_season_avg_is_strict(spark, folder):
    assert rows(reports.articles_above_season_avg(spark, folder)) == [
        (1, "Polo Noir", "Été", D("100.00"), D("75.00"))]


def test_revenue_by_channel_has_no_fan_out(spark, folder):
    assert sorted(rows(reports.revenue_by_channel(spark, folder))) == [
        ("application", 1, D("20.00"), D("20.00")),
        ("magasin", 1, D("100.00"), D("100.00")),
        ("online", 3, D("1000.00"), D("333.33")),
    ]


def test_top_group_per_season_keeps_the_null_season(spark, folder):
    out = rows(reports.top_group_per_season(spark, folder).orderBy("saison"))
    assert out == [(None, "Bottoms", D("20.00"), 1), ("Été", "Tops", D("600.00"), 3)]


def test_sales_by_season_and_its_view(spark, folder):
    out = sorted(rows(reports.sales_by_season(spark, folder)), key=str)
    assert out == sorted([("Été", 3, D("600.00"), D("200.00")),
                          ("Hiver", 1, D("500.00"), D("500.00")),
                          (None, 1, D("20.00"), D("20.00"))], key=str)
    assert spark.sql("SELECT count(*) FROM vue_ventes_par_saison").collect()[0][0] == 3


def test_top_articles_left_joins_categories(spark, folder):
    out = rows(reports.top_articles(spark, folder))
    assert len(out) == 5
    assert sum(1 for r in out if r[0] == 1) == 2
    assert [r[3] for r in out if r[0] == 3] == [None]


def test_top_customers_by_country_order(spark, folder):
    out = rows(reports.top_customers_by_country(spark, folder))
    assert [(r[0], r[3]) for r in out] == [(2, D("520.00")), (1, D("500.00"))]


def test_rfm_scores_on_the_fixture(spark, folder):
    out = sorted(rows(rfm.rfm_scores(spark, folder)))
    assert out == [
        (1, 1, 2, D("500.00"), 5, 3, 3, 11, "Fidèle"),
        (2, 31, 2, D("520.00"), 3, 5, 5, 13, "Champion"),
        (3, 1402, 1, D("100.00"), 1, 1, 1, 3, "Inactif"),
    ]


def test_sales_kpis_count_a_sale_once_per_category(spark, folder):
    assert rows(dashboard.sales_kpis(spark, folder)) == [
        (D("1620.00"), 7, 3, 5, D("231.43"), D("85.00"))]
    per_sale = rows(dashboard.sales_kpis_per_transaction(spark, folder))[0]
    assert per_sale[0] == D("1120.00") and per_sale[1] == 5


def test_revenue_by_season_category_drops_null_keys(spark, folder):
    assert sorted(rows(dashboard.revenue_by_season_category(spark, folder))) == [
        ("Été", "Bottoms", D("500.00")), ("Été", "Tops", D("600.00"))]


def test_top_categories_drop_only_null(spark, folder):
    assert rows(dashboard.top_categories(spark, folder)) == [
        ("Tops", D("600.00")), ("Bottoms", D("520.00"))]


def test_empty_selection_keeps_every_row(spark, folder):
    inp = RetailInputs(spark, folder)
    fact = fact_of(inp)
    out = Dash.filter_sales(fact, rfm.scores_of(inp), Dash.SalesFilter())
    assert out.count() == fact.count() == 7


def test_no_matching_sale_gives_zero_kpis_and_empty_charts(spark, folder):
    inp = RetailInputs(spark, folder)
    fact = Dash.filter_sales(fact_of(inp), rfm.scores_of(inp), Dash.SalesFilter(pays="Italie"))
    assert rows(Dash.sales_kpis(fact)) == [(D("0.00"), 0, 0, 0, D("0.00"), D("0.00"))]
    for chart in (Dash.revenue_by_season_category, Dash.channel_share, Dash.monthly_revenue,
                  Dash.top_categories):
        assert chart(fact).count() == 0


def test_channel_share_sums_to_one_hundred(spark, folder):
    shares = rows(dashboard.channel_share(spark, folder))
    assert sum(r[2] for r in shares) == pytest.approx(D("100.00"), abs=D("0.02"))


def test_segment_filter_uses_rfm(spark, folder):
    inp = RetailInputs(spark, folder)
    sel = Dash.SalesFilter(segments=("Champion",))
    out = Dash.filter_sales(fact_of(inp), rfm.scores_of(inp), sel)
    assert {r[0] for r in out.select("id_client").distinct().collect()} == {2}
    sizes = rows(Dash.segment_sizes(rfm.scores_of(inp), ("Champion", "Inactif")))
    assert sorted(sizes) == [("Champion", 1), ("Inactif", 1)]


def test_views_and_filter_options(spark, folder):
    opts = rows(dashboard.filter_options(spark, folder))
    dims = {d for d, _ in opts}
    assert dims == {"saison", "canal", "pays", "segment"}
    assert ("saison", None) not in opts
    assert ("pays", "Italie") not in opts
