"""Cohorts, restated revenue, membership periods and closed days: cases worked out by hand
and a replay of arrivals one by one."""

import random
from datetime import date, datetime
from decimal import Decimal as D

from vitrine import schemas
from vitrine.operators import history


def purchase(number, client, day, amount, arrival, quantity=1):
    return (number, client, 1, day, quantity, D(amount), "online", arrival)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.ALL_TABLES[name])


def customers(spark, *rows):
    return table(spark, "customers", [(i, 30, status, "France", None) for i, status in rows])


def articles(spark):
    return table(spark, "articles", [(1, "Polo", "Noir", D(10), "Hiver", None)])


def test_cohorts_skip_quarters_without_sales(spark):
    at = datetime(2024, 1, 1)
    sales = table(spark, "purchases", [
        purchase(1, 1, date(2022, 12, 31), 10, at), purchase(2, 1, date(2023, 4, 1), 5, at),
        purchase(3, 2, date(2022, 10, 1), 1, at), purchase(4, 3, date(2023, 6, 30), 2, at)])
    got = sorted(map(tuple, history.cohort_retention(sales).collect()))
    assert got == [(date(2022, 10, 1), 0, 2, 2, 1.0, D(11)), (date(2022, 10, 1), 2, 2, 1, 0.5, D(5)),
                   (date(2023, 4, 1), 0, 1, 1, 1.0, D(2))]


def test_restatements_follow_corrections(spark):
    jan, feb = date(2023, 1, 10), date(2023, 2, 1)
    first = purchase(1, 1, jan, 10, datetime(2023, 1, 11))
    rows = [first, first,
            purchase(1, 1, jan, 12, datetime(2023, 1, 31, 23)),  # before the first closing
            purchase(1, 1, feb, 12, datetime(2023, 2, 1)),  # at a closing: in the next one's books
            purchase(1, 1, feb, 12, datetime(2023, 3, 5)),  # changes nothing
            purchase(1, 1, feb, 12, datetime(2023, 5, 5), quantity=0)]  # no sale any more
    got = history.revenue_restatements(table(spark, "purchases", rows), customers(spark, (1, None)),
                                       articles(spark)).collect()
    assert sorted(map(tuple, got)) == [
        ("2023-01", date(2023, 2, 1), 1, D(12), D(12)), ("2023-01", date(2023, 3, 1), 0, D(0), D(-12)),
        ("2023-02", date(2023, 3, 1), 1, D(12), D(12)), ("2023-02", date(2023, 6, 1), 0, D(0), D(-12))]


def test_membership_periods(spark):
    changes = table(spark, "status_changes", [
        (1, date(2023, 1, 1), "Active"), (1, date(2023, 1, 1), "Active"), (1, date(2023, 2, 1), " ACTIVE "),
        (1, date(2023, 3, 1), "Left Club"), (9, date(2023, 3, 1), "Active")])
    at = datetime(2024, 1, 1)
    sales = table(spark, "purchases", [
        purchase(n, 1, day, 10, at) for n, day in enumerate(
            [date(2022, 12, 31), date(2023, 1, 1), date(2023, 2, 28), date(2023, 3, 1)])])
    got = history.membership_history(customers(spark, (1, "Left Club"), (2, " Active"), (3, None)), changes, sales)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, None, None, date(2022, 12, 31), 1, D(10)),
        (1, 2, "active", date(2023, 1, 1), date(2023, 2, 28), 2, D(20)),
        (1, 3, "left club", date(2023, 3, 1), None, 1, D(10)),
        (2, 1, "active", None, None, 0, D(0)), (3, 1, None, None, None, 0, D(0))]
