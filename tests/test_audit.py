"""Copies and dangling references on small invented rows, nulls included."""

from comptoir.operators import audit
from comptoir.operators.joins import bounded_broadcast
from comptoir.plans import batch


def test_only_rows_that_share_a_hash_are_compared_in_full(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(audit, "bounded_broadcast", lambda frame, rows: compared.append(frame.count()) or bounded_broadcast(frame, rows))
    rows = [("a", None), ("a", None), (None, "a"), (None, None), (None, None), (None, None), ("b", "c"), ("b", "d")]
    got = audit.repeated_rows(spark.createDataFrame(rows, "one string, other string")).collect()
    assert {tuple(row) for row in got} == {("a", None, 2), (None, None, 3)} and len(got) == 2
    assert compared == [2]


def test_dangling_values_need_no_join(spark):
    uses = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("A",)], "ref string")
    known = spark.createDataFrame([("b",), ("b",), ("c",), (None,)], "id string")
    got = audit.dangling_values(uses, "ref", known, "id", "check")
    assert {tuple(row) for row in got.collect()} == {("check", "a", 2), ("check", "A", 1)}
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_the_history_preview_needs_the_first_shoppers_only(spark):
    written = spark.createDataFrame([(f"C{number:02}", number) for number in range(40)] + [(None, 1)] * 3, "shopper_id string, amount int")
    shown = {row.shopper_id for row in batch._first_histories(written, written).collect()}
    assert shown == {None, *[f"C{number:02}" for number in range(7)]}
