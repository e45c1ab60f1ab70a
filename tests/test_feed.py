"""Feed parsing against a brute-force Python reading of the same lines."""

from collections import Counter

import pytest

from comptoir.plans import reports
from tests import feed_reference as ref
from tests.oracle import normalise, spark_rows


def _as_rows(dicts, columns):
    return Counter(tuple(normalise(d[c]) for c in columns) for d in dicts)


def test_clean_sales_matches_python_and_reports_count(spark, sf001):
    expected = []
    for *_, line in ref.data_rows(sf001):
        row = ref.lenient(line)
        fixed = row["amount"] is None
        expected.append({"sale_id": row["sale_id"], "sale_date": row["sale_date"],
                         "amount": 0 if fixed else row["amount"], "status": row["status"],
                         "was_fixed": fixed})
    df = reports.clean_sales_job(spark, sf001)
    cols, got = spark_rows(df)
    assert Counter(got) == _as_rows(expected, cols)
    counted = spark.read.parquet(f"{df.inputFiles()[0].rsplit('/', 2)[0]}/fixed_amounts")
    assert counted.first()["fixed_amounts"] == sum(1 for e in expected if e["was_fixed"])
