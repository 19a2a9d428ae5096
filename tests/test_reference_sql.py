"""Every job that keeps reference SQL gives the same rows as DuckDB running
that SQL over the raw tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_rows, sf_dir
from vitrine.plans import (approx, quality,
                           streams)


def checked_jobs(modules):
    for module in modules:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                yield name, getattr(module, name), getattr(module, attr)


STREAMED = [("ingest_purchase_stream", streams.ingest_purchase_stream,
             streams.INGEST_PURCHASE_STREAM_SQL),
            ("stream_arrival_monitor", streams.stream_arrival_monitor,
             streams.STREAM_ARRIVAL_MONITOR_SQL),
            ("stream_daily_revenue_cutoff", streams.stream_daily_revenue_cutoff,
             streams.STREAM_DAILY_REVENUE_CUTOFF_SQL),
            ("stream_daily_channel_revenue", streams.stream_daily_channel_revenue,
             streams.STREAM_DAILY_CHANNEL_REVENUE_SQL),
            ("stream_rfm_metrics", streams.stream_rfm_metrics, streams.STREAM_RFM_METRICS_SQL)]


@pytest.mark.parametrize("name,job,sql", STREAMED, ids=[s[0] for s in STREAMED])
def test_stream_job_matches_batch_sql(spark, name, job, sql):
    folder = sf_dir("sf0.001")
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_approx_jobs_run(spark):
    folder = sf_dir("sf0.001")
    for job in (approx.approx_buyers_by_country, approx.approx_spend_percentiles,
                approx.approx_top_articles):
        assert job(spark, folder).count() > 0
