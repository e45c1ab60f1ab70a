"""Tables that grow with arriving sales: any cut into rounds gives the full answer."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from comptoir.plans import history, mart
from comptoir.session import stored
from comptoir.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows

SALES_DDL = ("sale_id string, sale_date date, month string, shopper_id string, product_id string, "
             "region string, quantity int, amount bigint, status string, loaded_at timestamp")


def rounds_of(purchases, kind):
    if kind == "one":
        return [purchases]
    if kind == "by load year":
        years = sorted(row[0] for row in purchases.select(F.year("loaded_at")).distinct().collect())
        return [purchases.where(F.year("loaded_at") == year) for year in years]
    # newest first, so the rest arrives late, and one round twice
    late = F.col("loaded_at") > F.lit("2024-06-01").cast("timestamp")
    return [purchases.where(late), purchases.where(~late), purchases.where(~late)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["one", "by load year", "late"])
def test_any_rounds_give_the_same_mart_and_history(spark, scratch, folder, kind):
    data_dir = os.path.join(data_root(), folder)
    purchases, products = read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "products")
    for arrived in rounds_of(purchases, kind):
        mart.apply_sales(spark, f"{scratch}/mart", arrived, products)
        history.apply_versions(spark, f"{scratch}/history", arrived)
    assert_same_rows(mart.read_mart(spark, f"{scratch}/mart"), mart.MONTHLY_SALES_MART_SQL, data_dir)
    assert_same_rows(history.read_history(spark, f"{scratch}/history"), history.SALE_VERSION_HISTORY_SQL, data_dir)
    # what is known already changes nothing
    assert mart.apply_sales(spark, f"{scratch}/mart", purchases, products) == 0
    assert not history.apply_versions(spark, f"{scratch}/history", purchases)


def sale(sale_id, day, amount, loaded, status="livree", region="Lome"):
    return (sale_id, day, None, None, "P1", region, 1, amount, status, dt.datetime(2024, 1, loaded))


def test_only_months_that_a_round_touches_are_computed(spark, scratch):
    products = spark.createDataFrame([("P1", "A")], "product_id string, category string")
    frame = lambda *rows: spark.createDataFrame(list(rows), SALES_DDL)
    january, february, march = (dt.date(2024, month, 5) for month in (1, 2, 3))
    assert mart.apply_sales(spark, scratch, frame(sale("a", january, 5, 1), sale("b", february, 7, 1), sale("c", None, 1, 1)), products) == 3
    # a sale moves from January, which is then empty, to March
    assert mart.apply_sales(spark, scratch, frame(sale("a", march, 6, 2)), products) == 2
    # an older version arrives late and replaces nothing
    assert mart.apply_sales(spark, scratch, frame(sale("a", january, 5, 1)), products) == 0
    got = sorted(((row.sale_month or "", row.revenue) for row in mart.read_mart(spark, scratch).collect()))
    assert got == [("", 1), ("2024-02", 7), ("2024-03", 6)]
    # and back again
    assert mart.apply_sales(spark, scratch, frame(sale("a", january, 8, 3, status=None)), products) == 2
    got = {(row.sale_month, row.revenue, row.delivered_revenue) for row in mart.read_mart(spark, scratch).collect()}
    assert got == {(None, 1, 1), ("2024-01", 8, None), ("2024-02", 7, 7)}


def test_the_first_round_stores_each_sale_once(spark, scratch, monkeypatch):
    copies = []
    monkeypatch.setattr(mart, "stored", lambda frame, name: copies.append(name) or stored(frame, name))
    products = spark.createDataFrame([("P1", "A")], "product_id string, category string")
    for number, rounds_with_a_copy in ((1, 0), (2, 1)):
        arrived = spark.createDataFrame([sale("a", dt.date(2024, 1, 5), number, number)], SALES_DDL)
        assert mart.apply_sales(spark, scratch, arrived, products) == 1
        assert len(copies) == rounds_with_a_copy
    assert [row.revenue for row in mart.read_mart(spark, scratch).collect()] == [2]


def test_only_sales_that_a_round_restates_are_marked(spark, scratch):
    products = spark.createDataFrame([("P1", "A")], "product_id string, category string")
    january = dt.date(2024, 1, 5)
    for number, ids in ((1, "ab"), (2, "ac")):
        arrived = spark.createDataFrame([sale(name, january, 10 ** number, number) for name in ids], SALES_DDL)
        assert mart.apply_sales(spark, scratch, arrived, products) == 1
    marks = {(row.sale_id, row.round): row.restated for row in spark.read.parquet(f"{scratch}/sales").collect()}
    assert marks == {("a", 1): False, ("b", 1): False, ("a", 2): True, ("c", 2): False}
    assert [(row.sales_count, row.revenue) for row in mart.read_mart(spark, scratch).collect()] == [(3, 210)]


@pytest.mark.parametrize("most_ids", [None, 1])
def test_restated_sales_count_once_however_many_there_are(spark, scratch, monkeypatch, most_ids):
    if most_ids:
        monkeypatch.setattr(mart, "IDS_BROADCAST_MAX_ROWS", most_ids)
    products = spark.createDataFrame([("P1", "A")], "product_id string, category string")
    january, february = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    rounds = [[sale("a", january, 1, 1), sale("b", january, 10, 1), sale("c", None, 100, 1), sale(None, january, 1000, 1)],
              [sale("a", february, 2, 2), sale("a", february, 2, 2), sale("c", None, None, 2), sale("d", january, 20, 2)],
              [sale("a", january, 3, 3), sale("b", january, 9, 1), sale("c", None, 300, 3), sale(None, january, 2000, 3)]]
    for rows in rounds:
        assert mart.apply_sales(spark, scratch, spark.createDataFrame(rows, SALES_DDL), products) > 0
    got = {(row.sale_month, row.sales_count, row.revenue) for row in mart.read_mart(spark, scratch).collect()}
    assert got == {("2024-01", 4, 2033), (None, 1, 300)}


def test_months_are_computed_in_one_pass_over_their_sales(spark, scratch, capsys):
    products = spark.createDataFrame([("P1", "A")], "product_id string, category string")
    for number in (1, 2):
        mart.apply_sales(spark, scratch, spark.createDataFrame([sale("a", dt.date(2024, 1, 5), number, number)], SALES_DDL), products)
    mart._last_rows(spark.read.schema(mart._SALES_SCHEMA).parquet(f"{scratch}/sales")).explain()
    plan = capsys.readouterr().out
    # all sales once, and the ids of the restated ones
    assert plan.count("FileScan") == 2 and "Union" not in plan


def test_a_round_that_failed_half_way_is_finished_by_the_next(spark, scratch, monkeypatch):
    products = spark.createDataFrame([("P1", "A")], "product_id string, category string")
    arrived = spark.createDataFrame([sale("a", dt.date(2024, 1, 5), 5, 1)], SALES_DDL)

    def fail(*args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(mart, "join_dimension", fail)
        with pytest.raises(RuntimeError):
            mart.apply_sales(spark, f"{scratch}/mart", arrived, products)
        broken.setattr(history, "version_intervals", fail)
        with pytest.raises(RuntimeError):
            history.apply_versions(spark, f"{scratch}/history", arrived)
    assert mart.apply_sales(spark, f"{scratch}/mart", arrived, products) == 1
    assert history.apply_versions(spark, f"{scratch}/history", arrived)
    assert [row.revenue for row in mart.read_mart(spark, f"{scratch}/mart").collect()] == [5]
    assert [row.amount for row in history.read_history(spark, f"{scratch}/history").collect()] == [5]


def test_a_late_version_splits_its_interval(spark, scratch):
    frame = lambda *rows: spark.createDataFrame(list(rows), SALES_DDL)
    history.apply_versions(spark, scratch, frame(sale("a", None, 5, 1), sale("a", None, 5, 9), sale("b", None, None, 1, None)))
    assert history.read_history(spark, scratch).count() == 2
    history.apply_versions(spark, scratch, frame(sale("a", None, 5, 4, "annulee")))
    got = [(row.newest_rank, row.status, row.valid_from.day, row.valid_to and row.valid_to.day)
           for row in history.read_history(spark, scratch).where("sale_id = 'a'").orderBy("newest_rank").collect()]
    assert got == [(1, "livree", 9, None), (2, "annulee", 4, 9), (3, "livree", 1, 4)]


@pytest.mark.parametrize("most_ids", [None, 1])
def test_histories_are_the_same_however_many_sales_a_round_touches(spark, scratch, monkeypatch, most_ids):
    if most_ids:
        monkeypatch.setattr(history, "IDS_BROADCAST_MAX_ROWS", most_ids)
    rounds = [[sale("a", None, 5, 3), sale("b", None, None, 3, None), sale("c", None, 1, 1), sale("c", None, 1, 2)],
              # an earlier load, an exact repeat, a greater amount at a known load, a lower one
              [sale("a", None, 5, 1), sale("b", None, None, 3, None), sale("c", None, 4, 2), sale("c", None, 0, 1)],
              [sale("a", None, 6, 2), sale("d", None, 1, 1), sale("d", None, 1, 1)]]
    for rows in rounds:
        assert history.apply_versions(spark, scratch, spark.createDataFrame(rows, SALES_DDL))
    assert not history.apply_versions(spark, scratch, spark.createDataFrame(rounds[1], SALES_DDL))
    got = {(row.sale_id, row.newest_rank, row.amount, row.valid_from.day, row.valid_to and row.valid_to.day)
           for row in history.read_history(spark, scratch).collect()}
    assert got == {("a", 3, 5, 1, 2), ("a", 2, 6, 2, 3), ("a", 1, 5, 3, None), ("b", 1, None, 3, None),
                   ("c", 2, 1, 1, 2), ("c", 1, 4, 2, None), ("d", 1, 1, 1, None)}
    # sales that the last round didn't touch keep their intervals
    rounds_of_sales = {(row.sale_id, row.round) for row in spark.read.parquet(f"{scratch}/intervals").collect()}
    assert rounds_of_sales == {("a", 1), ("b", 1), ("c", 1), ("a", 2), ("c", 2), ("a", 3), ("d", 3)}


def test_intervals_need_one_sort(spark, capsys):
    versions = spark.createDataFrame([], history._VERSIONS)
    history.version_intervals(versions).explain()
    assert capsys.readouterr().out.count("- Sort ") == 1
