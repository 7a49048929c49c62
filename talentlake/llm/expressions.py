"""Column helpers for work on whole texts inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space.
SPACES = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def matches_of(text: Column, pattern: str, kind: str, group: int = 0, shortest: int = 1) -> Column:
    """Array of (start, end, kind, value) of each match of ``pattern``, left to right.

    Positions are code points, end exclusive; ``value`` is the given group, and matches whose value
    is shorter than ``shortest`` are left out.  Texts are split at the matches, and the pieces'
    lengths add up to the positions.
    """
    kind_of_list = "array<struct<start:bigint,end:bigint,kind:string,value:string>>"
    none = F.array().cast(kind_of_list)

    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        steps = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), found.alias("match"), values.alias("value"))
        begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

        def step(state: Column, item: Column) -> Column:
            start = state["at"] + F.length(item["before"])
            end = start + F.length(item["match"])
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), item["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        spans = F.aggregate(steps, begin, step, lambda state: state["spans"])
        return F.when(F.size(found) > 0, F.filter(spans, lambda s: F.length(s["value"]) >= shortest)).otherwise(none)

    return F.when(text.isNull(), none).otherwise(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed))
