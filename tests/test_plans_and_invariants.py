"""Plan shape and cross-report invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vitrine.plans import dashboard, reports, rfm, weather
from vitrine.plans.inputs import RetailInputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(reports.revenue_by_channel(spark, sf_dir("sf0.001")))
    # Customers and articles are read for their ids only.
    assert "struct<id_client:bigint>" in plan
    assert "struct<id_article:bigint>" in plan
    assert "note_moyenne" not in plan and "date_inscription" not in plan


def test_exact_ranking_uses_ranges_not_a_single_task_sort(spark):
    inp = RetailInputs(spark, sf_dir("sf0.001"))
    scored = rfm.scores_of(inp)
    plan = plan_text(scored)
    assert "row_number()" not in plan and "rank(" not in plan


def test_revenue_totals_agree(spark):
    folder = sf_dir("sf0.01")
    totals = [
        reports.revenue_by_country(spark, folder).agg(F.sum("ca_total")).collect()[0][0],
        reports.revenue_by_channel(spark, folder).agg(F.sum("ca_total")).collect()[0][0],
        reports.sales_by_season(spark, folder).agg(F.sum("chiffre_affaires")).collect()[0][0],
        rfm.rfm_metrics(spark, folder).agg(F.sum("montant")).collect()[0][0],
        dashboard.sales_kpis_per_transaction(spark, folder).collect()[0]["ca_total"],
    ]
    assert len(set(totals)) == 1


def test_enrichment_keeps_every_sale(spark):
    folder = sf_dir("sf0.01")
    inp = RetailInputs(spark, folder)
    assert weather.enrich_with_temperature(spark, folder).count() == inp.sales.count()


def test_fact_counts_a_two_category_sale_twice(spark):
    folder = sf_dir("sf0.01")
    kpis = dashboard.sales_kpis(spark, folder).collect()[0]
    per_sale = dashboard.sales_kpis_per_transaction(spark, folder).collect()[0]
    assert kpis["nb_transactions"] == per_sale["nb_lignes"]
    assert kpis["nb_lignes"] > per_sale["nb_lignes"]
    assert kpis["ca_total"] > per_sale["ca_total"]


def test_last_history_snapshot_equals_the_scores(spark):
    from datetime import date
    folder = sf_dir("sf0.01")
    inp = RetailInputs(spark, folder)
    assert inp.sales.filter(F.col("date_achat") >= F.lit(date(2024, 1, 1))).count() == 0
    history = {(r.id_client, r.score_rfm, r.segment) for r in rfm.rfm_segment_history(
        spark, folder).filter(F.col("date_ref") == F.lit(date(2024, 1, 1))).collect()}
    scores = {(r.id_client, r.score_rfm, r.segment) for r in rfm.rfm_scores(spark, folder).collect()}
    assert history == scores
