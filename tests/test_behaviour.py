"""Visits, funnels and as-of matches on small invented rows, very active users and shoppers included."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from comptoir.plans import behaviour, recommendations, web_shop
from tests.test_stored_views import SALES_DDL

EVENTS_DDL = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = dt.datetime(2024, 3, 30, 22)


def random_events(seed, count, users):
    dice = random.Random(seed)
    kinds = ["view", "click", "purchase", "error", None]
    return [(dice.randrange(count), START + dt.timedelta(minutes=10 * dice.randrange(1500)), dice.choice([*range(users), None]),
             dice.choice(kinds)) for _ in range(count)]


def sessions_of(events, pause):
    result = set()
    for user in {event[2] for event in events} - {None}:
        rows = sorted({event for event in events if event[2] == user}, key=lambda event: event[1])
        visits = [[rows[0]]]
        for before, event in zip(rows, rows[1:]):
            if event[1] - before[1] > pause:
                visits.append([])
            visits[-1].append(event)
        result |= {(user, visit[0][1], visit[-1][1], len({event[0] for event in visit}),
                    len({event[0] for event in visit if event[3] == "purchase"})) for visit in visits}
    return result


def test_sessions_of_ordinary_and_very_active_users(spark):
    events = random_events(1, 900, 4)
    frame = spark.createDataFrame(events + events[:50], EVENTS_DDL)
    expected = sessions_of(events, dt.timedelta(minutes=30))
    for hot_user_rows in (1_000_000, 100):
        got = [tuple(row) for row in behaviour.event_sessions(frame, hot_user_rows=hot_user_rows).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_funnel_equals_a_search_through_all_starts(spark):
    events = random_events(2, 500, 25)
    reached = {1: set(), 2: set(), 3: set()}
    for user in {event[2] for event in events} - {None}:
        rows = [event for event in events if event[2] == user]
        at = lambda kind: [event[1] for event in rows if event[3] == kind]
        for first in at("view"):
            reached[1].add(user)
            second = [time for time in at("click") if first < time]
            if any(time <= first + dt.timedelta(hours=24) for time in second):
                reached[2].add(user)
            if any(min(second) < time <= first + dt.timedelta(hours=24) for time in at("purchase") if second):
                reached[3].add(user)
    frame = spark.createDataFrame(events * 2, EVENTS_DDL)
    got = {row.step: row.users for row in behaviour.event_funnel(frame).collect()}
    assert got == {step: len(users) for step, users in reached.items()} and got[3] > 0
    empty = [tuple(row) for row in behaviour.event_funnel(frame.limit(0)).collect()]
    assert empty == [(1, "view", 0, None), (2, "click", 0, None), (3, "purchase", 0, None)]


def test_funnel_limits_are_exact(spark):
    day = dt.timedelta(hours=24)
    late = dt.timedelta(microseconds=1)
    rows = [(1, START, 1, "view"), (2, START + late, 1, "click"), (3, START + day, 1, "purchase"),
            (4, START, 2, "view"), (5, START + late, 2, "click"), (6, START + day + late, 2, "purchase"),
            (7, START, 3, "view"), (8, START, 3, "click"), (9, START + late, 3, "purchase")]
    got = [row.users for row in behaviour.event_funnel(spark.createDataFrame(rows, EVENTS_DDL)).collect()]
    assert got == [3, 2, 1]


def test_an_account_that_bought_everything_gives_the_same_pairs(spark):
    dice = random.Random(3)
    sales = [(f"C{dice.randrange(30)}", f"P{dice.randrange(40)}") for _ in range(300)] + [("all", f"P{i}") for i in range(40)]
    sales += [(None, "P1"), ("C1", None), ("C1", "unknown")]
    purchases = spark.createDataFrame(sales, "shopper_id string, product_id string")
    products = spark.createDataFrame([(f"P{i}",) for i in range(40)], "product_id string")
    buyers = {f"P{i}": {who for who, what in sales if what == f"P{i}" and who} for i in range(40)}
    expected = set()
    for one in buyers:
        near = {other: len(buyers[one] & buyers[other]) / len(buyers[one] | buyers[other]) for other in buyers if other != one}
        expected |= {(one, other, len(buyers[one] & buyers[other]), value, 1 + sum(more > value for more in near.values()))
                     for other, value in near.items() if value and sum(more > value for more in near.values()) < 10}
    for piece in (300, 7):
        got = recommendations.product_recommendations(purchases, products, piece_products=piece).collect()
        assert sorted((row.product_id, row.recommended_id, row.common_buyers, row.similarity, row["rank"]) for row in got) == sorted(expected)


def test_last_shop_purchase_is_of_an_earlier_day(spark):
    day = lambda number: dt.date(2024, 1, number)
    shop = [(sale, day(on), None, who, "P1", region, 1, 5, "livree", dt.datetime(2024, 2, 1)) for sale, on, who, region in
            [("a", 1, "x", "Lome"), ("b", 3, "x", "Kara"), ("c", 3, "x", None), ("d", 5, "x", "Lome"), ("e", 1, None, "Lome")]]
    web = [(1, day(5), "x"), (2, day(1), "x"), (3, day(9), None), (4, day(3), "x"), (5, day(5), "x"), (6, day(9), "y")]
    got = web_shop.web_sale_last_shop_purchase(spark.createDataFrame(web, "web_sale_id long, sold_on date, shopper_id string"),
                                               spark.createDataFrame(shop, SALES_DDL))
    found = {row.web_sale_id: (row.shop_sale_id, row.shop_region, row.days_between) for row in got.collect()}
    none = (None, None, None)
    assert found == {1: ("c", None, 2), 2: none, 3: none, 4: ("a", "Lome", 2), 5: ("c", None, 2), 6: none}


def test_days_without_orders_lie_between_the_first_and_the_last(spark):
    rows = [(dt.date(2024, 1, 1), 2, 5), (dt.date(2024, 1, 2), 1, None), (dt.date(2024, 1, 6), 1, 7), (dt.date(2024, 1, 1), 0, 9),
            (dt.date(2024, 1, 1), None, 9), (dt.date(2024, 1, 1), -3, 9)]
    got = web_shop.web_orders_in_transit(spark.createDataFrame(rows, "sold_on date, delivery_days int, amount bigint"))
    assert [(row.day.day, row.orders, row.amount) for row in got.orderBy("day").collect()] == [
        (1, 1, 5), (2, 2, 5), (3, 0, 0), (4, 0, 0), (5, 0, 0), (6, 1, 7)]


def test_busy_accounts_are_counted_together():
    catalogue = np.arange(6)
    baskets = pd.DataFrame({"low_piece": 0, "high_piece": [0, 1] * 40, "lows": [catalogue] * 80, "highs": [catalogue, catalogue + 6] * 40})
    counted = pd.concat(recommendations._count_pieces(6)(iter([baskets[:50], baskets[50:]])))
    totals = counted.groupby(["low", "high"])["common_buyers"].sum()
    # a row per pair of products, however many accounts bought both
    assert len(totals) == 15 + 36 and set(totals) == {40} and len(counted) <= 3 * len(totals)
