"""Quintile bins, segment names and exact rounding."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrine.functions import (half_even_quotient, half_up_quotient, quintile_bin,
                               round_ratio_half_up, segment_name)
from vitrine.operators import rfm as M
from vitrine.operators import weather as W


def bins(spark, n):
    df = spark.range(1, n + 1).select(quintile_bin(F.col("id"), F.lit(n)).alias("b"))
    return [r.b for r in df.orderBy(F.monotonically_increasing_id()).collect()]


def test_quintiles_of_seven_and_eight_ranks(spark):
    assert bins(spark, 7) == [1, 1, 2, 3, 4, 5, 5]
    assert bins(spark, 8) == [1, 1, 2, 3, 3, 4, 5, 5]
    assert bins(spark, 1) == [1]
    assert bins(spark, 2) == [1, 5]


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 7, 9, 11, 12, 13, 14, 23, 101, 2999])
def test_quintile_bin_equals_qcut_on_ranks(spark, n):
    expected = list(pd.qcut(pd.Series(range(1, n + 1)), 5, labels=False) + 1)
    assert bins(spark, n) == expected


def recency_scores(spark, values):
    metrics = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                    "id_client long, recence int")
    out = M.with_recency_score(metrics).orderBy("id_client")
    return [r.score_r for r in out.collect()]


def test_recency_ties_share_a_score(spark):
    assert recency_scores(spark, [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]) == [5, 5, 5, 4, 3, 3, 2, 2, 1, 1]


def test_coinciding_cut_points(spark):
    assert recency_scores(spark, [3, 3, 3, 3, 3, 9]) == [5, 5, 5, 5, 5, 1]


def test_segment_limits(spark):
    df = spark.createDataFrame([(t,) for t in [4, 5, 6, 7, 9, 10, 12, 13]], "t int")
    names = [r.s for r in df.select(segment_name(F.col("t")).alias("s")).collect()]
    assert names == ["Inactif", "À risque", "À risque", "Potentiel", "Potentiel",
                     "Fidèle", "Fidèle", "Champion"]


def test_half_even_monthly_mean(spark):
    days = spark.createDataFrame([(date(2021, 3, 1), 12.0), (date(2021, 3, 2), 12.5),
                                  (date(2021, 3, 3), None), (date(2021, 4, 1), 12.0),
                                  (date(2021, 4, 2), 12.5), (date(2021, 4, 3), 12.25),
                                  (date(2021, 5, 1), None), (date(2021, 6, 1), -0.25),
                                  (date(2021, 6, 2), -0.05)],
                                 "jour date, temp double")
    out = {(r.annee, r.mois): r.temp_mois for r in W.monthly_temperature(days).collect()}
    assert out[(2021, 3)] == D("12.2")
    assert out[(2021, 5)] is None
    assert out[(2021, 6)] == D("-0.2")


def test_mean_rounds_once(spark):
    rows = [(D("0.01"),)] * 10_000 + [(D("0.00"),)] * 10_001
    df = spark.createDataFrame(rows, "x decimal(10,2)").agg(F.sum("x").alias("s"),
                                                            F.count("x").alias("n"))
    got = df.select(round_ratio_half_up(F.col("s"), F.col("n")).alias("m")).collect()[0].m
    assert got == D("0.00")
    averaged = spark.createDataFrame(rows, "x decimal(10,2)").agg(
        F.round(F.avg("x"), 2).alias("m")).collect()[0].m
    assert averaged == D("0.01")


def test_half_up_and_half_even_quotients(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 2), (-7, 2), (1, 3), (2, 3), (3, 0)],
                               "n long, d long")
    out = [(r.u, r.e) for r in df.select(half_up_quotient(F.col("n"), F.col("d")).alias("u"),
                                         half_even_quotient(F.col("n"), F.col("d")).alias("e"))
           .collect()]
    assert out == [(3, 2), (-3, -2), (4, 4), (-4, -4), (0, 0), (1, 1), (None, None)]
