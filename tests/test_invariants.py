"""Cross-report invariants on the sf0.01 tables."""

from pyspark.sql import functions as F

from comptoir.plans import reports, revenue
from comptoir.tables import read_table


def _tables(spark, data_dir):
    return (read_table(spark, data_dir, n) for n in ("purchases", "products", "refunds", "shoppers"))


def test_totals_agree_across_reports(spark, sf001):
    purchases, products, refunds, shoppers = _tables(spark, sf001)
    matched = purchases.join(products.select("product_id"), "product_id")
    matched_total = matched.agg(F.sum("amount")).first()[0]
    metrics = reports.category_metrics_long(purchases, products)
    assert metrics.where("metric = 'TOTAL_RECETTES'").agg(F.sum("value")).first()[0] == matched_total
    share = revenue.category_revenue_share(purchases, products)
    assert abs(share.agg(F.sum("share")).first()[0] - 1.0) < 1e-9
    monthly = revenue.monthly_category_revenue(purchases, products)
    assert monthly.agg(F.sum("revenue")).first()[0] == matched_total
    assert monthly.agg(F.sum("sales_count")).first()[0] == matched.count()
    dated_total = purchases.where("sale_date is not null").agg(F.sum("amount")).first()[0]
    trend = reports.daily_revenue_trend(purchases).orderBy(F.col("sale_date").desc()).first()
    assert trend.running_total == dated_total


def test_one_profile_and_one_last_sale_per_buyer(spark, sf001):
    purchases, _, refunds, _ = _tables(spark, sf001)
    buyers = purchases.select("shopper_id").distinct().count()
    profiles = reports.buyer_profiles(purchases, refunds)
    assert profiles.count() == profiles.select("shopper_id").distinct().count() == buyers
    history = reports.customer_purchase_history(purchases)
    last = history.where("is_last_sale")
    assert last.count() == buyers
    totals = purchases.groupBy("shopper_id").agg(F.sum("amount").alias("total"))
    joined = last.join(totals, last.shopper_id.eqNullSafe(totals.shopper_id))
    assert joined.where(~F.col("running_spend").eqNullSafe(F.col("total"))).count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    purchases, products, refunds, shoppers = _tables(spark, sf001)
    shuffled = purchases.repartition(13, "amount")
    for build in (lambda p: reports.customer_purchase_history(p),
                  lambda p: reports.product_top_sales(p),
                  lambda p: reports.customer_segments(p, shoppers),
                  lambda p: reports.category_status_pivot(p, products),
                  lambda p: revenue.tag_revenue(p, products)):
        a, b = build(purchases), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
