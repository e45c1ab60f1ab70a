"""The demand forecast against what was sold, and against a plain one."""

import datetime as dt
import os

import pytest

from comptoir.plans import forecast
from tests.conftest import data_root
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder, most", [("sf0.1", 0.5), ("sf0.01", 0.75), ("odd", 0.75)])
def test_errs_far_less_than_the_last_four_weeks(spark, folder, most):
    data_dir = os.path.join(data_root(), folder)
    plain = {row[:2]: row[2:] for row in duckdb_rows(forecast.PLAIN_FORECAST_SQL, data_dir)[1]}
    rows = forecast.category_demand_forecast_job(spark, data_dir).collect()
    assert len(rows) == len(plain)
    assert {(row.category, row.sale_date): row.actual_units for row in rows} == {key: value[1] for key, value in plain.items()}
    error = sum(abs(row.expected_units - row.actual_units) for row in rows)
    of_plain = sum(abs(expected - actual) for expected, actual in plain.values())
    assert min(row.expected_units for row in rows) >= 0 and error <= most * of_plain, error / of_plain


def test_short_histories(spark):
    sales = [(f"V{day}", dt.date(2024, 1, 1) + dt.timedelta(days=day), "P1", 2, None, None, dt.datetime(2024, 3, 1)) for day in range(35)]
    ddl = "sale_id string, sale_date date, product_id string, quantity int, status string, amount bigint, loaded_at timestamp"
    purchases = spark.createDataFrame(sales, ddl)
    products = spark.createDataFrame([("P1", None)], "product_id string, category string")
    rows = forecast.category_demand_forecast(purchases, products).collect()
    assert len(rows) == 28 and all(row.category is None and row.actual_units == 2 and abs(row.expected_units - 2) < 1e-9 for row in rows)
    assert forecast.category_demand_forecast(purchases.limit(0), products).count() == 0
    assert forecast.category_demand_forecast(purchases.where("sale_id = 'V3'"), products, start=dt.date(2024, 1, 1)).count() == 0
