"""Feed upsert against a brute-force Python merge; the batch job's outputs."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from comptoir.plans import batch, merge, reports
from comptoir.tables import PURCHASES_SCHEMA, RetailTables, read_table
from tests import feed_reference as ref
from tests.oracle import normalise

SALE = ref.FIELDS


def _key(value):
    # nulls lowest, as in the merge rule
    return (value is not None, value)


def python_merge(data_dir):
    path = os.path.join(data_dir, "purchases.parquet")
    versions = {}
    for row in duckdb.sql(f"SELECT {', '.join(SALE)}, loaded_at FROM read_parquet('{path}')").fetchall():
        fields = dict(zip(SALE, row[:9]))
        arrival = row[9].astimezone(dt.timezone.utc).replace(tzinfo=None)
        rank = (arrival, 0, _key(None), _key(None), _key(fields["status"]), _key(fields["amount"]),
                tuple(_key(fields[c]) for c in ("sale_date", "month", "shopper_id", "product_id",
                                                "region", "quantity")))
        versions.setdefault(fields["sale_id"], []).append((rank, fields, arrival))
    for batch_id, _, received_at, line_no, line in ref.data_rows(data_dir):
        fields, bad = ref.strict(line)
        if bad or fields["sale_id"] is None:
            continue
        arrival = received_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        rank = (arrival, 1, _key(batch_id), _key(line_no), _key(fields["status"]),
                _key(fields["amount"]), ())
        versions.setdefault(fields["sale_id"], []).append((rank, fields, arrival))
    result = []
    for sale_id, options in versions.items():
        _, fields, arrival = max(options, key=lambda o: o[0])
        result.append(tuple(normalise(fields[c]) for c in SALE) + (normalise(arrival),))
    return sorted(result, key=repr)


def test_merge_matches_python(spark, sf001):
    got = merge.sales_feed_merge_job(spark, sf001)
    rows = sorted((tuple(normalise(v) for v in r) for r in got.collect()), key=repr)
    assert rows == python_merge(sf001)


def test_merge_is_idempotent(spark, sf0001, scratch):
    table = f"{scratch}/sales"
    merge.create_sales_table(read_table(spark, sf0001, "purchases"), table)
    loaded = set(os.listdir(table))
    feed = read_table(spark, sf0001, "purchase_feed")
    assert merge.merge_feed(spark, table, feed) > 0
    merged = set(os.listdir(table))
    assert loaded < merged
    once = merge.read_sales_table(spark, table)
    assert once.schema == PURCHASES_SCHEMA
    assert merge.merge_feed(spark, table, feed) == 0
    assert set(os.listdir(table)) == merged


def test_merge_after_a_half_written_one_gives_the_same_table(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "purchase_feed")
    for name in ("whole", "retried"):
        merge.create_sales_table(read_table(spark, sf0001, "purchases"), f"{scratch}/{name}")
    # some files of the feed arrived before the first try failed
    merge.merge_feed(spark, f"{scratch}/retried", feed.where("batch_id % 3 = 0"))
    for name in ("whole", "retried"):
        merge.merge_feed(spark, f"{scratch}/{name}", feed)
    whole, retried = (merge.read_sales_table(spark, f"{scratch}/{name}") for name in ("whole", "retried"))
    assert whole.exceptAll(retried).count() == 0 and retried.exceptAll(whole).count() == 0


def test_batch_job_writes_every_report(spark, sf0001, scratch):
    tables = RetailTables.load(spark, sf0001)
    counts = {r.table_name: r.row_count for r in batch.run_report_batch(spark, tables, scratch).collect()}
    assert counts == {name: df.count() for name, df in tables.as_dict().items()}
    for name, plan in batch.report_plans(tables).items():
        written = spark.read.parquet(f"{scratch}/reports/{name}")
        assert written.exceptAll(plan).count() == 0 and plan.exceptAll(written).count() == 0, name
        preview = spark.read.parquet(f"{scratch}/previews/{name}")
        assert preview.count() == min(10, plan.count()), name
    first = spark.read.parquet(f"{scratch}/previews/taxed_sales").collect()
    expected = reports.taxed_sales(tables.purchases).limit(10).collect()
    assert [r.amount_with_tax for r in first] == [r.amount_with_tax for r in expected]
    fixes = spark.read.parquet(f"{scratch}/clean_sales_fixes").first()[0]
    assert fixes == reports.clean_sales(tables.purchase_feed).where(F.col("was_fixed")).count()


def test_previews_keep_the_order_of_a_report_in_many_files(spark, scratch):
    # one sale loaded four times, sales without shopper, date or amount, and exact copies
    loads = [("V1", dt.date(2024, 1, 2), "C1", amount, dt.datetime(2024, 1, day)) for day, amount in ((9, 1), (3, 20), (5, None), (4, 300))]
    rows = [*loads, *[("V2", None, None, 7, dt.datetime(2024, 1, 1))] * 2,
            *[(f"V{number}", dt.date(2024, 1, 1), f"C{number}", number, dt.datetime(2024, 1, 1)) for number in range(3, 40)]]
    sales = spark.createDataFrame(rows, "sale_id string, sale_date date, shopper_id string, amount bigint, loaded_at timestamp")
    history = reports.customer_purchase_history(sales)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        batch._write_report(spark, "histories", history, None, scratch)
        batch._write_report(spark, "none", history.where("amount > 1000"), None, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spark.read.parquet(f"{scratch}/reports/histories").inputFiles()) > 4
    preview = [tuple(row) for row in spark.read.parquet(f"{scratch}/previews/histories").collect()]
    assert [row[4] for row in preview[:6]] == [7, 14, 20, 320, 320, 321]
    assert preview == [tuple(row) for row in history.limit(10).collect()]
    assert spark.read.parquet(f"{scratch}/previews/none").count() == 0


def test_previews_read_the_first_files_only(spark, scratch):
    spark.range(100).repartitionByRange(5, "id").sortWithinPartitions("id").write.parquet(f"{scratch}/report")
    first = batch._first_files(spark, f"{scratch}/report")
    assert first.count() < 40 and {row.id for row in first.collect()} >= set(range(10))
