"""Committed writes, stream restarts and repeatable refresh runs."""

from __future__ import annotations
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import  sf_dir
from vitrine.sources.tables import read_table


def split_feed(spark, folder, parts):
    """Write the purchase feed as ``parts`` files in arrival order."""
    # A single window over the small test feed, only to cut it into parts.
    arrival = Window.orderBy("recu_le", "id_transaction")
    feed = read_table(spark, sf_dir("sf0.001"), "purchases").withColumn(
        "_b", F.ntile(parts).over(arrival))
    for b in range(1, parts + 1):
        feed.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part-{b}")
    return folder


def test_saved_weather_files_read_like_the_table(spark, workdir):
    from vitrine.operators import weather as W
    from vitrine.sources.weather import weather_json_scan
    # A made-up saved response for the test.
    doc = ('{"latitude": 48.85, "longitude": 2.35, "timezone": "Europe/Paris", "daily": '
           '{"time": ["2021-03-01", "2021-03-02"], "temperature_2m_mean": [12.0, 12.5]}}')
    with open(f"{workdir}/r1.json", "w") as fh:
        fh.write(doc)
    responses = weather_json_scan(spark, workdir)
    monthly = W.monthly_temperature(W.flatten_weather(responses)).collect()
    assert [(r.annee, r.mois, r.temp_mois) for r in monthly] == [(2021, 3, D("12.2"))]
