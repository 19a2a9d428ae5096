"""Profiles, baskets and standard spellings on small hand-made tables."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal as D
from itertools import combinations

import numpy as np

from vitrine import schemas
from vitrine.operators import profiles as P

SALES = "id_client long, id_article long, date_achat date, prix_total decimal(10,2)"
LINKS = "id_article long, id_group long, nom_group string"


def test_equal_revenue_shares_a_rank(spark):
    day = date(2023, 1, 1)
    sales = spark.createDataFrame([(1, 1, day, D("10.00")), (1, 2, day, D("4.00")), (2, 2, day, D("6.00")),
                                   (2, 3, day, D("3.00")), (3, 3, day, D("1.00"))], SALES)
    customers = spark.createDataFrame([(1, 29, "Active", "France", None), (2, 20, "Active", "France", None),
                                       (3, 130, None, "Suède", None)], schemas.CUSTOMERS)
    articles = spark.createDataFrame([(1, "Été"), (2, "Été"), (3, "Été")], "id_article long, saison string")
    links = spark.createDataFrame([(1, 1, "A"), (2, 2, "B"), (3, 3, "C"), (3, 4, "D")], LINKS)
    got = {(r.profil, r.valeur, r.categorie): (r.nb_ventes, r.ca_total, r.rang)
           for r in P.category_ranking_by_profile(sales, customers, articles, links).collect()}
    for profile in (("pays", "France"), ("age", "20"), ("statut_membre", "Active")):
        assert got[*profile, "A"] == (1, D("10.00"), 1) and got[*profile, "B"] == (2, D("10.00"), 1)
        assert got[*profile, "C"] == (1, D("3.00"), 3) and got[*profile, "D"] == (1, D("3.00"), 3)
    assert got["age", None, "C"] == got["statut_membre", None, "D"] == got["pays", "Suède", "C"] == (1, D("1.00"), 1)
    assert len(got) == 18


def test_baskets_match_brute_force(spark):
    random = np.random.default_rng(3)
    rows = [(int(c), int(a), date(2023, int(m), 5), D("1.00")) for c, a, m in zip(
        random.integers(0, 9, 400), np.minimum(random.geometric(0.2, 400), 12), random.integers(1, 4, 400))]
    links = [(a, g, f"g{g}") for a in range(1, 12) for g in {a % 5, a % 3}]
    baskets = {}
    for c, a, d, _ in rows:
        baskets.setdefault((c, d.month), set()).update(g for article, g, _ in links if article == a)
    single = {g: sum(g in b for b in baskets.values()) for g in range(5)}
    expected = {}
    for a, b in combinations(range(5), 2):
        n = sum(a in basket and b in basket for basket in baskets.values())
        if n:
            expected[a, b] = (n, n / len(baskets), n * len(baskets) / (single[a] * single[b]))
    found = P.basket_affinity(spark.createDataFrame(rows, SALES), spark.createDataFrame(links, LINKS)).collect()
    assert {(r.id_group_a, r.id_group_b): (r.nb_paniers, r.support, r.lift) for r in found} == expected


def test_sales_are_not_grouped_by_article_for_the_ranking(spark, capsys):
    day = date(2023, 1, 1)
    sales = spark.createDataFrame([(1, 1, day, D("10.00"))], SALES)
    customers = spark.createDataFrame([(1, 29, "Active", "France", None)], schemas.CUSTOMERS)
    articles = spark.createDataFrame([(1, "Été")], "id_article long, saison string")
    links = spark.createDataFrame([(1, 1, "A")], LINKS)
    P.category_ranking_by_profile(sales, customers, articles, links).explain()
    groups = re.findall(r"keys=\[(pays#.*?)\]", capsys.readouterr().out)
    assert groups and not any("id_article" in keys for keys in groups)
