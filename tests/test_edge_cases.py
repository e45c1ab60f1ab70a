"""Small invented tables exercising nulls, ties, gaps and hot groups."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.functions.money import truncated_mean, with_rate
from comptoir.operators.sequence import next_row, running_sum, running_sum_through_step
from comptoir.plans import catalogue, quality, reports, revenue

SALES_DDL = ("sale_id string, sale_date date, month string, shopper_id string, product_id string, "
             "region string, quantity int, amount bigint, status string, loaded_at timestamp")
D = dt.date
T0 = dt.datetime(2024, 1, 1)


def sales(spark, rows):
    full = [(r.get("sale_id", "V1"), r.get("sale_date"), r.get("month"), r.get("shopper_id"),
             r.get("product_id"), r.get("region"), r.get("quantity"), r.get("amount"),
             r.get("status", "livree"), r.get("loaded_at", T0)) for r in rows]
    return spark.createDataFrame(full, SALES_DDL)


def test_tax_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(25,), (75,), (47975,), (None,), (-75,)], "amount bigint")
    got = [r[0] for r in df.select(with_rate(F.col("amount"), Decimal("0.18"))).collect()]
    assert got == [30, 89, 56611, None, -89]


def test_truncated_mean(spark):
    df = spark.createDataFrame([(3, 2), (-7, 2), (5, 0), (None, 1)], "t bigint, n bigint")
    got = [r[0] for r in df.select(truncated_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [1, -3, None, None]


def test_pivot_fills_missing_and_all_null_cells(spark):
    purchases = sales(spark, [
        {"product_id": "P1", "amount": 5, "status": "livree"},
        {"product_id": "P1", "amount": None, "status": "annulee"},
        {"product_id": "P2", "amount": 7, "status": "Livree"},
    ])
    products = spark.createDataFrame([("P1", "A"), ("P2", None)], "product_id string, category string")
    got = [tuple(r) for r in reports.category_status_pivot(purchases, products).collect()]
    assert got == [(None, 0, 0, 0), ("A", 0, 0, 5)]


def test_top_sales_ties_and_null_amounts(spark):
    rows = [{"sale_id": s, "product_id": p, "amount": a} for s, p, a in [
        ("a", "X", 9), ("b", "X", 9), ("c", "X", 5),
        ("d", "Y", 9), ("e", "Y", 8), ("f", "Y", 7), ("g", "Y", 7),
        ("h", "Z", 9), ("i", "Z", None)]]
    got = [(r.product_id, r.sale_id, r.rank, r.medal) for r in reports.product_top_sales(sales(spark, rows)).collect()]
    ranks = {(p, s): (k, m) for p, s, k, m in got}
    assert ranks[("X", "a")] == (1, "OR") and ranks[("X", "b")] == (1, "OR") and ranks[("X", "c")] == (3, "BRONZE")
    assert sorted(k for (p, _), (k, _) in ranks.items() if p == "Y") == [1, 2, 3, 3]
    assert ranks[("Z", "i")] == (2, "ARGENT")


def test_daily_trend_gap_and_null_day(spark):
    days = [(D(2024, 1, 1), 10), (D(2024, 1, 2), 20), (D(2024, 1, 3), 20), (D(2024, 1, 4), None),
            (D(2024, 1, 5), 5), (D(2024, 1, 9), 1)]
    purchases = sales(spark, [{"sale_date": d, "amount": a} for d, a in days])
    got = [(r.trend, r.running_total) for r in reports.daily_revenue_trend(purchases).collect()]
    assert got == [("STABLE", 10), ("HAUSSE", 30), ("STABLE", 50), ("STABLE", 50), ("STABLE", 55),
                   ("BAISSE", 56)]


def test_rolling_window_counts_calendar_days(spark):
    days = [(D(2024, 1, 1), 1), (D(2024, 1, 7), 2), (D(2024, 1, 8), 4), (D(2024, 1, 20), None)]
    purchases = sales(spark, [{"sale_date": d, "amount": a} for d, a in days])
    got = {r.sale_date: r.rolling_7d for r in revenue.rolling_revenue(purchases).collect()}
    assert got == {D(2024, 1, 1): 1, D(2024, 1, 7): 3, D(2024, 1, 8): 6, D(2024, 1, 20): None}


def _hot_group(spark):
    # one shopper with many sales over a few days, a null shopper and a null date
    rows = []
    for i in range(300):
        rows.append({"sale_id": f"V{i:04d}", "shopper_id": "HOT", "sale_date": D(2024, 1, 1 + i % 5),
                     "amount": None if i % 7 == 0 else i})
    rows += [{"sale_id": "N1", "shopper_id": None, "sale_date": None, "amount": 4},
             {"sale_id": "N2", "shopper_id": None, "sale_date": D(2024, 2, 1), "amount": None},
             {"sale_id": "S1", "shopper_id": "S", "sale_date": None, "amount": None},
             {"sale_id": "S2", "shopper_id": "S", "sale_date": D(2024, 3, 1), "amount": 3}]
    return sales(spark, rows).repartition(7)


def _python_order(rows):
    def key(r):
        return (r.sale_date is not None, r.sale_date or D.min, r.sale_id, r.loaded_at,
                r.amount is not None, r.amount or 0)
    groups = {}
    for r in rows:
        groups.setdefault(r.shopper_id, []).append(r)
    return {g: sorted(rs, key=key) for g, rs in groups.items()}


@pytest.mark.parametrize("hot_rows", [100, 1_000_000])
def test_running_sum_and_next_row_match_a_python_scan(spark, hot_rows):
    df = _hot_group(spark)
    by_group = _python_order(df.collect())
    expected_sum, expected_next = {}, {}
    for g, rs in by_group.items():
        total = None
        for i, r in enumerate(rs):
            if r.amount is not None:
                total = (total or 0) + r.amount
            expected_sum[r.sale_id] = (total, i == len(rs) - 1)
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            expected_next[r.sale_id] = (nxt.sale_id if nxt else None, nxt.sale_date if nxt else None)
    order = ["sale_id", "loaded_at", "amount"]
    got = running_sum(df, "shopper_id", "sale_date", order, "amount", "run", last_flag="last",
                      hot_group_rows=hot_rows).collect()
    assert {r.sale_id: (r.run, r.last) for r in got} == expected_sum
    got = next_row(df, "shopper_id", "sale_date", order, ["sale_id", "sale_date"],
                   hot_group_rows=hot_rows).collect()
    assert {r.sale_id: (r.next_sale_id, r.next_sale_date) for r in got} == expected_next


@pytest.mark.parametrize("hot_rows", [100, 1_000_000])
def test_range_running_sum_shares_one_total_per_day(spark, hot_rows):
    df = _hot_group(spark)
    got = {r.sale_id: r.run for r in running_sum_through_step(
        df, "shopper_id", "sale_date", "amount", "run", hot_group_rows=hot_rows).collect()}
    rows = df.collect()
    for r in rows:
        same_or_before = [x.amount for x in rows if x.shopper_id == r.shopper_id and x.amount is not None
                          and (x.sale_date is None or (r.sale_date is not None and x.sale_date <= r.sale_date))]
        assert got[r.sale_id] == (sum(same_or_before) if same_or_before else None)


def _feed(spark, lines):
    # invented file: header then the given data lines
    rows = [(1, "f.csv", T0, 1, "\ufeffa,b")] + [(1, "f.csv", T0, i + 2, l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "batch_id long, file_name string, received_at timestamp, "
                                       "line_no int, line string")


def test_explode_inner_and_outer(spark):
    products = spark.createDataFrame(
        [("P1", "a, b", {"k": "v", "n": None}), ("P2", "", {}), ("P3", None, None)],
        "product_id string, tags string, specs map<string,string>")
    tags = [(r.product_id, r.pos, r.tag) for r in catalogue.product_tags(products).collect()]
    assert tags == [("P1", 0, "a"), ("P1", 1, " b"), ("P2", 0, "")]
    assert len(catalogue.product_tags(products, outer=True).collect()) == 4
    assert len(catalogue.product_specs(products).collect()) == 2
    assert len(catalogue.product_specs(products, outer=True).collect()) == 4


def test_like_pattern_has_no_escape(spark):
    products = spark.createDataFrame([("1", "Pro\\X", "c"), ("2", "ProX", "c"), ("3", "pro", "c")],
                                     "product_id string, product_name string, category string")
    assert [r.product_id for r in catalogue.product_name_like(products, "Pro\\_").collect()] == ["1"]
    assert [r.product_id for r in catalogue.product_name_like(products, "%Pro%").collect()] == ["1", "2"]


def test_skew_aware_join_equals_plain_join(spark):
    from comptoir.operators.joins import hot_keys, skew_aware_join
    # invented facts: one key with most rows, many null keys, a key missing from the dimension
    facts = spark.createDataFrame([("HOT", i) for i in range(500)] + [(None, i) for i in range(250)]
                                  + [("A", 1), ("B", 2), ("X", 4)],
                                  "k string, v int").repartition(5)
    dim = spark.createDataFrame([("HOT", "h1"), ("HOT", "h2"), ("A", "a"), ("B", "b"), (None, "n")],
                                "k string, name string")
    assert sorted(map(tuple, hot_keys(facts, "k", min_rows=100).collect()), key=str) == [("HOT", 5), (None, 3)]
    assert hot_keys(facts, "k") is None and hot_keys(facts, "k", min_rows=600) is None
    for how in ("left", "inner"):
        got = skew_aware_join(facts, dim, "k", how, min_rows=100)
        plain = facts.join(dim, "k", how)
        assert got.count() == plain.count()
        assert got.columns == plain.columns
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
        assert "_piece" in got._jdf.queryExecution().toString()
        # hot keys looked up in the table that the facts come from
        some = facts.where("v % 2 = 0")
        dealt = skew_aware_join(some, dim, "k", how, min_rows=300, source=facts)
        assert sorted(dealt.collect(), key=str) == sorted(some.join(dim, "k", how).collect(), key=str)
        assert "_piece" in dealt._jdf.queryExecution().toString()


def test_hot_keys_far_below_one_percent_are_split(spark):
    from comptoir.operators.joins import hot_keys
    facts = spark.range(40_000).selectExpr("if(id < 600, id % 3, id) as k")
    assert {row.hot_key for row in hot_keys(facts, "k", min_rows=200).collect()} == {0, 1, 2}


def test_rules_count_every_row_and_name_what_broke(spark):
    rows = sales(spark, [{"sale_id": "A", "amount": 5}, {"sale_id": "B", "amount": -5}, {"sale_id": "B", "amount": -5},
                         {"sale_id": "C", "amount": None}])
    rules = {"positive": "amount > 0", "not_b": "sale_id != 'B'"}
    counts = {row.rule_name: tuple(row)[1:] for row in quality.rule_counts(rows, rules).collect()}
    assert counts == {"positive": (1, 2, 1), "not_b": (2, 2, 0)}
    broken = quality.rows_breaking_rules(rows, rules).collect()
    assert [row.broken_rules for row in broken] == [["positive", "not_b"]] * 2


def test_reason_keywords_same_with_hot_sale_split(spark):
    # invented: one sale stored many times, refunded twice; others once
    purchases = sales(spark, [{"sale_id": "HOT", "amount": i} for i in range(200)]
                      + [{"sale_id": "S1", "amount": 5}, {"sale_id": "S2", "amount": None}])
    refunds = spark.createDataFrame(
        [("R1", "HOT", "Colis abîmé"), ("R2", "HOT", " retard"), ("R3", "S1", ""), ("R4", "S2", None),
         ("R5", "S9", "inconnu")], "refund_id string, sale_id string, reason string")
    split = reports.return_reason_keywords(purchases, refunds, hot_sale_rows=50)
    plain = reports.return_reason_keywords(purchases, refunds)
    assert split.count() == plain.count() == 401
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_dimension_join_same_above_and_below_the_broadcast_bound(spark, sf001):
    from comptoir.operators.joins import join_dimension
    from comptoir.tables import read_table
    sales_rows = read_table(spark, sf001, "purchases").select("sale_id", "product_id", "amount")
    catalogue = read_table(spark, sf001, "products").select("product_id", "category")
    for how in ("inner", "left"):
        broadcast = join_dimension(sales_rows, catalogue, "product_id", how)
        # a bound of one row forces the shuffle path; the busiest product is hot at 100 rows
        shuffled = join_dimension(sales_rows, catalogue, "product_id", how, max_rows=1, hot_min_rows=100)
        assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_tag_cleaning_trims_dedupes_and_drops_empty(spark):
    from comptoir.functions.text import clean_list_items
    df = spark.createDataFrame([("a, b,a,,  ",), ("",), (None,), ("éco,éco, Éco",)], "t string")
    got = [sorted(r[0]) for r in df.select(clean_list_items(F.col("t"))).collect()]
    assert got == [["a", "b"], [], [], ["Éco", "éco"]]


def test_existence_label_never_matches_null_keys(spark):
    from comptoir.operators.joins import label_existence
    left = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    right = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    got = sorted((r.k or "", r.flag) for r in label_existence(left, right, "k", "flag").collect())
    assert got == [("", False), ("a", True), ("a", True), ("b", False)]


def test_a_region_with_a_negative_sum_has_shares(spark):
    purchases = sales(spark, [{"product_id": "P1", "region": "Kara", "amount": -10}, {"product_id": "P2", "region": "Kara", "amount": 4},
                              {"product_id": "P1", "region": "Lome", "amount": 4}, {"product_id": "P2", "region": "Lome", "amount": -4}])
    products = spark.createDataFrame([("P1", "A"), ("P2", "B")], "product_id string, category string")
    got = {(row.region, row.category): row.share for row in revenue.region_category_mix(purchases, products).collect()}
    assert got == {("Kara", "A"): 10 / 6, ("Kara", "B"): -4 / 6, ("Lome", "A"): None, ("Lome", "B"): None}
