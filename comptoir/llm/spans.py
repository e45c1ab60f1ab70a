"""Places of pattern matches in texts, with Spark's own text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs of ``first``, ``end`` and ``value``.

    Places count code points; ``end`` is exclusive. The text is split at the
    matches, so the lengths of what lies between them give the places.
    """
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<first:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        first = done["at"] + step["0"]
        end = first + F.length(step["1"])
        span = F.struct(first.alias("first"), end.alias("end"), step["1"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    steps = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("0"), found.alias("1"))
    located = F.aggregate(steps, start, add)["spans"]
    return F.when(text.rlike(pattern), located).otherwise(nothing)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with spans replaced; each has ``first``, ``end`` and ``instead``.

    Where spans overlap, what a later one adds is dropped with it.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        fresh = span["first"] >= done["at"]
        before = F.substring(text, done["at"] + 1, F.greatest(span["first"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["parts"], F.array(before, span["instead"])))
                        .otherwise(done["parts"]).alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.concat_ws("", done["parts"]), F.substring(text, done["at"] + 1, F.length(text)))

    return F.aggregate(F.array_sort(spans), start, add, finish)
