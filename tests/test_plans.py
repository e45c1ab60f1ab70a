"""Physical plan shape: what makes the jobs hold up on large inputs."""

import contextlib
import io

import pytest

from comptoir.plans import  reports, revenue


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_top_sales_limit_runs_before_the_shuffle(spark, sf001):
    text = plan_text(reports.product_top_sales_job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(reports.product_sales_search_job(spark, sf001))
    assert "GreaterThanOrEqual(amount,50000)" in text and "LessThanOrEqual(amount,500000)" in text
    assert "ReadSchema: struct<sale_id:string,product_id:string,amount:bigint>" in text
    text = plan_text(reports.taxed_sales_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,livree)]" in text


def test_product_catalogue_is_broadcast(spark, sf001):
    text = plan_text(reports.category_metrics_long_job(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


WRITING_OR_FITTING = {"clean_sales_job", "retail_report_batch_job", "enriched_sales_job", "refund_consistency_check_job",
                      "sales_feed_merge_job", "shopper_kmeans_segments_job", "refund_propensity_model_job"}

# windows without a partition key, each over an aggregate bounded by the
# calendar (one row per day) or by the catalogue (one row per product)
SINGLE_PARTITION_ALLOWED = {"daily_revenue_trend_job", "rolling_seven_day_revenue_job",
                            "daily_refund_trend_job", "top_products_by_revenue_job",
                            "category_revenue_share_job",
                            # global aggregates: each task sends one partial row
                            "null_audit_job", "shopper_rfm_job", "sales_rule_check_job"}


def test_purchase_history_sorts_once_for_both_window_functions(spark, sf001):
    text = plan_text(reports.customer_purchase_history_job(spark, sf001))
    tree = text.split("\n\n")[0]
    assert tree.count("Window (") == 1


def test_purchase_history_is_windowed_and_sorted_in_one_shuffle(spark, sf001):
    tree = plan_text(reports.customer_purchase_history_job(spark, sf001)).split("\n\n")[0]
    assert tree.count("Exchange (") == 1 and tree.count("Sort (") == 1
