"""Random small groups: the ordered-group operators equal a Python scan,
whether a group takes the plain window or the day-step path."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comptoir.operators.sequence import next_row, running_sum, running_sum_through_step

DDL = "g string, d date, s string, t int, v bigint"
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]),
              st.one_of(st.none(), st.integers(0, 4).map(lambda i: dt.date(2024, 1, 1 + i))),
              st.sampled_from(["s1", "s2", "s3"]),
              st.integers(0, 2),
              st.one_of(st.none(), st.integers(-5, 50))),
    min_size=1, max_size=25)


def _key(r):
    return (r[1] is not None, r[1] or dt.date.min, r[2], r[3], r[4] is not None, r[4] or 0)


def _scan(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    return {g: sorted(rs, key=_key) for g, rs in groups.items()}


def _multiset(items):
    return sorted(items, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, hot_rows=st.sampled_from([1, 10**9]))
def test_running_sum_next_row_and_range(spark, rows, hot_rows):
    df = spark.createDataFrame(rows, DDL)
    expected_run, expected_next, expected_range = [], [], []
    for g, rs in _scan(rows).items():
        total = None
        for i, r in enumerate(rs):
            if r[4] is not None:
                total = (total or 0) + r[4]
            expected_run.append((r, total, i == len(rs) - 1))
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            expected_next.append((r, nxt[2] if nxt else None, nxt[1] if nxt else None))
            peers = [x[4] for x in rs if x[4] is not None
                     and (x[1] is None or (r[1] is not None and x[1] <= r[1]))]
            expected_range.append((r, sum(peers) if peers else None))
    got = running_sum(df, "g", "d", ["s", "t", "v"], "v", "run", last_flag="last",
                      hot_group_rows=hot_rows).collect()
    # rows equal in every ordering column are interchangeable: compare multisets
    assert _multiset((tuple(x[:5]), x.run, x.last) for x in got) == _multiset(expected_run)
    got = next_row(df, "g", "d", ["s", "t", "v"], ["s", "d"], hot_group_rows=hot_rows).collect()
    assert _multiset((tuple(x[:5]), x.next_s, x.next_d) for x in got) == _multiset(expected_next)
    got = running_sum_through_step(df, "g", "d", "v", "run", hot_group_rows=hot_rows).collect()
    assert _multiset((tuple(x[:5]), x.run) for x in got) == _multiset(expected_range)
