"""What users do: visits cut from their events, and how far they get in a funnel.

A user can own a large share of all events, so neither job holds a user's
whole history in one task. Sessions order very active users day by day and
stitch the days together (see :mod:`comptoir.operators.sequence`); funnels only
ever compare events that lie within the time limit of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.operators.joins import HOT_ROWS
from comptoir.operators.sequence import next_row, running_sum
from comptoir.tables import read_table


# --- event_sessions ----------------------------------------------------------

def event_sessions(events: DataFrame, pause_minutes: int = 30, hot_user_rows: int = HOT_ROWS) -> DataFrame:
    """One row per visit: events of a user with no more than ``pause_minutes`` between neighbours.

    Counts distinct events, and those of type ``purchase``. Repeated rows and
    their order change nothing; events without user or time are left out.
    """
    known = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
             .select("user_id", "ts", "event_id", (F.col("event_type") == "purchase").alias("bought")).distinct()
             .withColumn("day", F.to_date("ts")))
    order = ["ts", "event_id", "bought"]
    followed = next_row(known, "user_id", "day", order, ["ts"], hot_group_rows=hot_user_rows)
    closes = F.col("next_ts") > F.col("ts") + F.make_dt_interval(mins=F.lit(pause_minutes))
    numbered = running_sum(followed.withColumn("closes", F.coalesce(closes.cast("int"), F.lit(0))), "user_id", "day", order,
                           "closes", "closed", hot_group_rows=hot_user_rows)
    # the event that closes a session still belongs to it
    return (numbered.groupBy("user_id", (F.col("closed") - F.col("closes")).alias("session"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count_distinct("event_id").alias("event_count"),
                 F.count_distinct(F.when(F.col("bought"), F.col("event_id"))).alias("purchase_count"))
            .drop("session"))


def event_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_sessions(read_table(spark, data_dir, "events"))


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens FROM e),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM s GROUP BY user_id, session
"""


# --- event_funnel ------------------------------------------------------------

FUNNEL_STEPS = ("view", "click", "purchase")


def steps_reached(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, limit_hours: int = 24) -> DataFrame:
    """The last step that each user reaches, as ``user_id`` and ``reached`` (from 1).

    Step n is reached by events of the first n types, each strictly later than
    the one before and the last at most ``limit_hours`` after the first. In one
    pass in time order, every event of step n takes over the latest start that
    step n-1 had before it. Events are dealt by user and slices of the limit's
    length; each slice also sees the one before, which holds all that can reach
    into it.
    """
    limit = limit_hours * 3_600_000_000
    # microseconds since 1970 as the clock shows them, whatever the session's time zone
    minutes = (F.unix_date(F.to_date("ts")).cast("bigint") * 24 + F.hour("ts")) * 60 + F.minute("ts")
    at = minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), "ts") * 1_000_000).cast("bigint")
    slices = F.floor(F.col("at") / limit)
    dealt = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
             .select("user_id", at.alias("at"), "event_type").distinct()
             .withColumn("slice", F.explode(F.array(slices, slices + 1))))
    before = (Window.partitionBy("user_id", "slice").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, -1))
    started = dealt.withColumn("start1", F.when(F.col("event_type") == steps[0], F.col("at")))
    for number, step in enumerate(steps[1:], 2):
        started = started.withColumn(f"start{number}", F.when(
            F.col("event_type") == step, F.max(f"start{number - 1}").over(before)))
    in_time = [F.when(F.col("at") - F.col(f"start{number}") <= limit, number) for number in range(1, len(steps) + 1)]
    return (started.withColumn("reached", F.greatest(*in_time, F.lit(0))).groupBy("user_id")
            .agg(F.max("reached").alias("reached")).where("reached > 0"))


def event_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, limit_hours: int = 24) -> DataFrame:
    """Per step of the funnel: the users who reach it, and their share of those who start."""
    counts = steps_reached(events, steps, limit_hours).agg(
        *[F.count_if(F.col("reached") >= number).alias(f"users{number}") for number in range(1, len(steps) + 1)])
    rows = [F.struct(F.lit(number).alias("step"), F.lit(step).alias("event_type"), F.col(f"users{number}").alias("users"),
                     F.when(F.col("users1") > 0, F.col(f"users{number}") / F.col("users1")).alias("share"))
            for number, step in enumerate(steps, 1)]
    return counts.select(F.inline(F.array(*rows)))


def event_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_funnel(read_table(spark, data_dir, "events"))


EVENT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT user_id, 1 AS step FROM e WHERE event_type = 'view'
      UNION SELECT v.user_id, 2 FROM e v JOIN e c ON c.user_id = v.user_id AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
            WHERE v.event_type = 'view' AND c.event_type = 'click'
      UNION SELECT v.user_id, 3 FROM e v JOIN e c ON c.user_id = v.user_id AND c.ts > v.ts
            JOIN e p ON p.user_id = v.user_id AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
            WHERE v.event_type = 'view' AND c.event_type = 'click' AND p.event_type = 'purchase'),
n AS (SELECT step, event_type, (SELECT count(DISTINCT user_id) FROM r WHERE r.step = s.step) AS users
      FROM (VALUES (1, 'view'), (2, 'click'), (3, 'purchase')) s(step, event_type))
SELECT step, event_type, users, users / nullif((SELECT users FROM n WHERE step = 1), 0) AS share FROM n
"""
