"""The spend forecast against repeating each buyer's last year, and its blindness to later rows."""

from datetime import date

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vitrine.operators.customer_value import forecast_spend, habits
from vitrine.plans.inputs import RetailInputs

CUTOFF = date(2023, 1, 1)


def test_forecast_beats_the_bar_and_ignores_later_sales(spark):
    sales = RetailInputs(spark, sf_dir("sf0.01")).sales.cache()
    found = {r.id_client: r.depense_prevue for r in forecast_spend(sales, CUTOFF).collect()}
    buyers = {r.id_client: r for r in habits(sales, F.lit(CUTOFF)).collect()}
    assert found.keys() == buyers.keys() and min(found.values()) >= 0
    plain = {i: r.last_year for i, r in buyers.items()}

    def error(forecast):
        return sum(abs(forecast[i] - r.next) for i, r in buyers.items())

    def best_tenth(forecast):
        best = sorted(buyers, key=lambda i: (-forecast[i], i))[:len(buyers) // 10]
        return sum(buyers[i].next for i in best)

    print("error", error(found), error(plain), "best tenth", best_tenth(found), best_tenth(plain))
    assert error(found) <= 1.1 * error(plain) and best_tenth(found) >= 0.9 * best_tenth(plain)
    past = sales.where(F.col("date_achat") < F.lit(CUTOFF))
    again = {r.id_client: r.depense_prevue for r in forecast_spend(past, CUTOFF).collect()}
    assert again.keys() == found.keys() and all(abs(again[i] - x) < 1e-6 * (1 + x) for i, x in found.items())


def test_forecast_without_a_past(spark):
    schema = "id_client long, date_achat date, prix_total decimal(10,2)"
    assert forecast_spend(spark.createDataFrame([], schema), CUTOFF).count() == 0
    new = spark.createDataFrame([(1, date(2022, 5, 1), None), (2, date(2023, 5, 1), None)], schema)
    assert [tuple(r) for r in forecast_spend(new, CUTOFF).collect()] == [(1, 0.0)]
