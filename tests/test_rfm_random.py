"""Exact quintiles at any partitioning: randomized comparisons with pandas'
qcut on ranks, and with a sort done in Python."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal as D

import pandas as pd
import pytest

from tests.conftest import sf_dir
from vitrine.operators import approx as X
from vitrine.operators import rfm as M
from vitrine.operators.ranking import with_positions
from vitrine.plans import rfm
from vitrine.plans.inputs import RetailInputs


def random_metrics(seed: int, n: int):
    rng = random.Random(seed)
    ids = rng.sample(range(1, 10 * n + 10), n)
    rows = []
    for i in ids:
        rows.append((i, rng.choice([1, 2, 2, 3, 5, 8, 30, 31, 200]),
                     rng.choice([1, 1, 1, 2, 2, 3, 4, 9]),
                     D(rng.choice(["10.00", "10.00", "25.50", "99.99", "100.00"]))
                     + D(rng.randint(0, 3)) / 100))
    return rows


def pandas_scores(rows):
    pdf = pd.DataFrame(rows, columns=["id_client", "recence", "frequence", "montant"])
    pdf = pdf.sort_values("id_client")
    pdf["score_r"] = 5 - pd.qcut(pdf["recence"].rank(method="min"), 5, labels=False,
                                 duplicates="drop")
    pdf["score_f"] = pd.qcut(pdf["frequence"].rank(method="first"), 5, labels=False) + 1
    pdf["score_m"] = pd.qcut(pdf["montant"].astype(float).rank(method="first"), 5,
                             labels=False) + 1
    return {r.id_client: (r.score_r, r.score_f, r.score_m) for r in pdf.itertuples()}


@pytest.mark.parametrize("seed,n", [(1, 25), (2, 26), (3, 27), (4, 28), (5, 29), (6, 103),
                                    (7, 502), (8, 1234)])
def test_scores_match_qcut(spark, seed, n):
    rows = random_metrics(seed, n)
    metrics = spark.createDataFrame(rows, "id_client long, recence int, frequence long, "
                                          "montant decimal(20,2)").repartition(5)
    got = {r.id_client: (r.score_r, r.score_f, r.score_m)
           for r in M.rfm_scores(metrics).collect()}
    expected = pandas_scores(rows)
    # qcut on recency ranks can merge bins; the ladder then uses rank bins.
    for cid, (r, f, m) in expected.items():
        assert got[cid][1:] == (f, m)
    ranks = pd.Series([x[1] for x in rows]).rank(method="min")
    recency_bins = {rows[i][0]: 6 - max(1, -(-5 * (int(ranks[i]) - 1) // (n - 1)))
                    for i in range(n)}
    assert {c: s[0] for c, s in got.items()} == recency_bins


@pytest.mark.parametrize("parts,ranges", [(1, 1), (3, 2), (7, 11)])
def test_positions_are_a_total_sort(spark, parts, ranges):
    rng = random.Random(parts)
    rows = [(i, rng.choice([0, 0, 0, 1, 2])) for i in rng.sample(range(100000), 3001)]
    df = spark.createDataFrame(rows, "k long, v int").repartition(parts)
    got = {r.k: r.position for r in with_positions(df, ["v", "k"], num_ranges=ranges).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_grouped_positions_restart_per_group(spark):
    rows = [(g, i) for g in range(4) for i in range(50 * (g + 1))]
    df = spark.createDataFrame(rows, "g int, i long")
    out = with_positions(df, ["i"], group="g", num_ranges=6).collect()
    for r in out:
        assert r.position == r.i + 1 and r.group_size == 50 * (r.g + 1)


def test_scores_do_not_depend_on_partitions(spark):
    folder = sf_dir("sf0.01")
    a = {tuple(r) for r in rfm.rfm_scores(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in rfm.rfm_scores(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_approx_scores_within_tolerance(spark):
    folder = sf_dir("sf0.01")
    metrics = rfm.metrics_of(RetailInputs(spark, folder))
    exact = {r.id_client: r for r in M.rfm_scores(metrics).collect()}
    approx = {r.id_client: r for r in X.approx_rfm_scores(metrics, accuracy=200).collect()}
    n = len(exact)
    tol = 0.001 * n
    by_f = sorted(exact.values(), key=lambda r: (r.frequence, r.id_client))
    pos_f = {r.id_client: i + 1 for i, r in enumerate(by_f)}
    changes = [k * (n - 1) // 5 + 1.5 for k in range(1, 5)]
    for cid, e in exact.items():
        a = approx[cid]
        if a.score_f != e.score_f:
            assert abs(a.score_f - e.score_f) == 1
            assert min(abs(pos_f[cid] - c) for c in changes) <= max(tol, 1) + n / 200
        assert a.score_rfm == a.score_r + a.score_f + a.score_m


def test_approx_buyers_and_frequent_articles_within_bounds(spark):
    from pyspark.sql import functions as F
    from vitrine.plans import approx, reports
    folder = sf_dir("sf0.01")
    exact = {r.pays: r for r in reports.revenue_by_country(spark, folder).collect()}
    for r in approx.approx_buyers_by_country(spark, folder).collect():
        assert abs(r.nb_clients_approx - exact[r.pays].nb_clients) <= 0.05 * exact[r.pays].nb_clients
        assert r.nb_transactions == exact[r.pays].nb_transactions
    sales = RetailInputs(spark, folder).sales
    n = sales.count()
    counts = {r.id_article: r.c for r in sales.groupBy("id_article").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    listed = {r.id_article: r.nb_ventes_approx
              for r in approx.approx_top_articles(spark, folder).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(listed)
    assert all(counts[a] >= 0.009 * n and abs(v - counts[a]) <= 0.001 * n
               for a, v in listed.items())


def test_approx_percentiles_within_rank_tolerance(spark):
    import math
    from vitrine.plans import approx
    folder = sf_dir("sf0.01")
    values = sorted(r.montant for r in rfm.rfm_metrics(spark, folder).collect())
    n = len(values)
    for r in approx.approx_spend_percentiles(spark, folder).collect():
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.montant_approx]
        assert min(abs(p - target) for p in positions) <= 0.001 * n + 1


SALES = [(1, date(2020, 1, 5), D("2.00")), (1, date(2020, 8, 1), D("3.00")), (2, date(2020, 5, 1), D("4.00"))]
SALES_SCHEMA = "id_client long, date_achat date, prix_total decimal(10,2)"


def test_snapshots_run_totals_over_periods(spark, capsys):
    found = M.snapshot_metrics(spark.createDataFrame(SALES, SALES_SCHEMA), M.quarter_starts(count=4))
    got = sorted((r.snapshot, r.id_client, r.recence, r.frequence, r.montant) for r in found.collect())
    assert got == [(0, 1, 87, 1, D("2.00")), (1, 1, 178, 1, D("2.00")), (1, 2, 61, 1, D("4.00")),
                   (2, 1, 61, 2, D("5.00")), (2, 2, 153, 1, D("4.00")), (3, 1, 153, 2, D("5.00")),
                   (3, 2, 245, 1, D("4.00"))]
    found.explain()
    assert "keys=[snapshot" not in capsys.readouterr().out  # no copy of a buyer's totals is grouped again


def test_segment_moves_need_no_join_with_the_snapshot_before(spark, capsys):
    found = M.rfm_segment_migration(spark.createDataFrame(SALES, SALES_SCHEMA), M.quarter_starts(count=4))
    assert sum(r.nb_clients for r in found.collect() if r.segment_from is None) == 2
    found.explain()
    assert "LeftOuter" not in capsys.readouterr().out
