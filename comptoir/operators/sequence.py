"""Running totals and next-row lookups inside large ordered groups.

A plain ``Window.partitionBy(shopper)`` sorts and scans each shopper's whole
history in one task. That is the fastest plan while every group is modest,
and the operators use it for all ordinary groups. But a counter account or a
reseller can own a large share of all sales, and a single task would then
hold it. Groups with at least ``hot_group_rows`` rows (found by one counting
aggregation, see :func:`comptoir.operators.joins.hot_keys`) are therefore
split off and handled by *steps* (a coarse, leading order key such as the
sale day), in two levels:

1. aggregate every (group, step) -- partial aggregation runs before the
   shuffle, so the step table has one row per group and step whatever the
   group's size -- and run the cross-step window over that small table;
2. join the step results back to the rows and finish inside each
   (group, step) partition.

Hot rows are only ever clustered by (group, step). Group and step are packed
into one struct key, which never is null and compares nulls as equal, so a
null group or a null step is a value of its own, the join is a plain
equi-join, and the join's hash partitioning is reused by the in-step window.

Step order is ascending with nulls first; the in-step ``tiebreak`` columns are
ascending with nulls first as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.joins import HOT_ROWS, hot_keys

_STEP = "_step"


def _step_key(group: str, step: str) -> Column:
    return F.struct(F.col(group).alias("group"), F.col(step).alias("step")).alias(_STEP)


def _across_steps(group: str, step: str):
    return Window.partitionBy(group).orderBy(F.col(step).asc_nulls_first())


def _within_step(tiebreak: Sequence[str]):
    return Window.partitionBy(_STEP).orderBy(*[F.col(c).asc_nulls_first() for c in tiebreak])


def _null_aware_add(before: Column, local: Column) -> Column:
    """``before + local`` where null means "no value yet" rather than unknown."""
    return F.when(before.isNull() & local.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)))


def _stepped_running_sum(df: DataFrame, group: str, step: str, tiebreak: Sequence[str], value: str,
                         out: str, last_flag: str | None = None) -> DataFrame:
    """Running sum of ``value`` per ``group`` in (step, *tiebreak) order, row frame.

    Nulls in ``value`` are skipped; the sum is null until the first non-null
    value. With ``last_flag``, also mark the group's last row in that order.
    """
    across = _across_steps(group, step)
    steps = (df.groupBy(group, step).agg(F.sum(value).alias("_step_sum"))
             .select(_step_key(group, step),
                     F.sum("_step_sum").over(across.rowsBetween(Window.unboundedPreceding, -1))
                     .alias("_before"),
                     F.lead(F.lit(1)).over(across).isNull().alias("_last_step")))
    within = _within_step(tiebreak)
    rows = (df.withColumn(_STEP, _step_key(group, step)).join(steps, _STEP)
            .withColumn("_local", F.sum(value).over(
                within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn(out, _null_aware_add(F.col("_before"), F.col("_local"))))
    if last_flag:
        rows = rows.withColumn(
            last_flag, F.col("_last_step") & F.lead(F.lit(1)).over(within).isNull())
    return rows.drop(_STEP, "_before", "_local", "_last_step")


def _stepped_running_sum_through_step(df: DataFrame, group: str, step: str, value: str,
                                      out: str) -> DataFrame:
    """Per row, the sum of ``value`` over its group's rows with step <= its step.

    A range frame on the step: rows sharing a step share one total, and null
    steps count as earlier than every step. Null until a non-null value.
    """
    across = _across_steps(group, step)
    steps = (df.groupBy(group, step).agg(F.sum(value).alias("_step_sum"))
             .select(_step_key(group, step),
                     F.sum("_step_sum").over(across.rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)).alias(out)))
    return df.withColumn(_STEP, _step_key(group, step)).join(steps, _STEP).drop(_STEP)


def _stepped_next_row(df: DataFrame, group: str, step: str, tiebreak: Sequence[str],
                      carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach the ``carry`` columns of the following row of the same group.

    The order is (step, *tiebreak); the last row of a group gets nulls. Each
    carried column ``c`` comes out as ``prefix + c``.
    """
    order_fields = [step, *tiebreak]
    wanted = list(dict.fromkeys([*order_fields, *carry]))
    across = _across_steps(group, step)
    steps = (df.groupBy(group, step)
             .agg(F.min(F.struct(*[F.col(c) for c in wanted])).alias("_first"))
             .select(_step_key(group, step), F.lead("_first").over(across).alias("_next_step")))
    within = _within_step(tiebreak)
    in_step = F.lead(F.struct(*[F.col(c) for c in carry])).over(within)
    from_next_step = F.struct(*[F.col(f"_next_step.{c}").alias(c) for c in carry])
    rows = (df.withColumn(_STEP, _step_key(group, step)).join(steps, _STEP)
            .withColumn("_next", F.coalesce(in_step, F.when(F.col("_next_step").isNotNull(),
                                                             from_next_step))))
    for c in carry:
        rows = rows.withColumn(prefix + c, F.col(f"_next.{c}"))
    return rows.drop(_STEP, "_next_step", "_next")


# --- public operators: plain window for ordinary groups, steps for hot ones ---

def _split_hot(df: DataFrame, group: str, hot_group_rows: int):
    """``(ordinary rows, hot rows)``; hot rows is None when no group is hot."""
    hot = hot_keys(df, group, min_rows=hot_group_rows)
    if hot is None:
        return df, None
    is_hot = F.col(group).eqNullSafe(F.col("hot_key"))
    return df.join(F.broadcast(hot), is_hot, "left_anti"), df.join(F.broadcast(hot), is_hot, "left_semi")


def _group_order(group: str, step: str, tiebreak: Sequence[str]):
    return Window.partitionBy(group).orderBy(F.col(step).asc_nulls_first(),
                                             *[F.col(c).asc_nulls_first() for c in tiebreak])


def running_sum(df: DataFrame, group: str, step: str, tiebreak: Sequence[str], value: str,
                out: str, last_flag: str | None = None,
                hot_group_rows: int = HOT_ROWS, by_range: bool = False) -> DataFrame:
    """Running sum of ``value`` per ``group`` in (step, *tiebreak) order, row frame.

    Nulls in ``value`` are skipped; the sum is null until the first non-null
    value. With ``last_flag``, also mark the group's last row in that order.
    ``by_range`` is for results that are then sorted by group, step and
    tiebreak: groups go to tasks in their order, so that the sort needs no
    second shuffle (unless there are hot groups).
    """
    ordinary, hot = _split_hot(df, group, hot_group_rows)
    if by_range and hot is None:
        ordinary = ordinary.repartitionByRange(group)
    order = _group_order(group, step, tiebreak)
    plain = ordinary.withColumn(out, F.sum(value).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if last_flag:
        plain = plain.withColumn(last_flag, F.lead(F.lit(1)).over(order).isNull())
    if hot is None:
        return plain
    return plain.unionByName(_stepped_running_sum(hot, group, step, tiebreak, value, out, last_flag))


def running_sum_through_step(df: DataFrame, group: str, step: str, value: str, out: str,
                             hot_group_rows: int = HOT_ROWS) -> DataFrame:
    """Per row, the sum of ``value`` over its group's rows with step <= its step.

    A range frame on the step: rows sharing a step share one total, and null
    steps count as earlier than every step. Null until a non-null value.
    """
    ordinary, hot = _split_hot(df, group, hot_group_rows)
    by_step = (Window.partitionBy(group).orderBy(F.col(step).asc_nulls_first())
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    plain = ordinary.withColumn(out, F.sum(value).over(by_step))
    if hot is None:
        return plain
    return plain.unionByName(_stepped_running_sum_through_step(hot, group, step, value, out))


def next_row(df: DataFrame, group: str, step: str, tiebreak: Sequence[str],
             carry: Sequence[str], prefix: str = "next_",
             hot_group_rows: int = HOT_ROWS) -> DataFrame:
    """Attach the ``carry`` columns of the following row of the same group.

    The order is (step, *tiebreak); the last row of a group gets nulls. Each
    carried column ``c`` comes out as ``prefix + c``.
    """
    ordinary, hot = _split_hot(df, group, hot_group_rows)
    following = F.lead(F.struct(*[F.col(c) for c in carry])).over(_group_order(group, step, tiebreak))
    plain = ordinary.withColumn("_next", following)
    for c in carry:
        plain = plain.withColumn(prefix + c, F.col(f"_next.{c}"))
    plain = plain.drop("_next")
    if hot is None:
        return plain
    return plain.unionByName(_stepped_next_row(hot, group, step, tiebreak, carry, prefix))
