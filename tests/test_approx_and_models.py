"""Approximate aggregates against exact answers; models on held-out data."""

import random

from pyspark.sql import functions as F

from comptoir.plans import revenue
from comptoir.tables import read_table


def test_approx_distinct_buyers_within_five_percent(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    approx = revenue.approx_distinct_buyers_daily(purchases)
    exact = (purchases.where("sale_date is not null").groupBy("sale_date")
             .agg(F.count_distinct("shopper_id").alias("exact")))
    rows = approx.join(exact, "sale_date").collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert abs(r.approx_buyers - r.exact) <= 0.05 * r.exact, r


def test_approx_quantiles_rank_error(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    products = read_table(spark, sf001, "products")
    got = {r.category: r for r in revenue.approx_amount_quantiles_by_category(purchases, products).collect()}
    values = {}
    for r in purchases.join(products.select("product_id", "category"), "product_id").collect():
        if r.amount is not None:
            values.setdefault(r.category, []).append(r.amount)
    assert set(got) >= set(values)
    for category, amounts in values.items():
        n = len(amounts)
        for q, v in ((0.5, got[category].p50), (0.9, got[category].p90)):
            assert v in amounts
            assert sum(a <= v for a in amounts) >= (q - 0.01) * n
            assert sum(a >= v for a in amounts) >= (1 - q - 0.01) * n
