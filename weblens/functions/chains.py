"""Anchored chains over sorted arrays, evaluated inside the JVM.

Anchored sessions and cooldowns share one rule: walk a sorted list of times,
keep the first, then keep the first time that lies at least (or more than)
``gap`` after the last one kept, and so on.  Each kept time depends on the one
before, so no window frame can express it.

A straightforward ``aggregate`` over every element would carry the growing
list of kept times in its accumulator, which Spark copies on every step.  The
expressions below iterate over *kept* elements instead and find the next one
with a binary search, so the cost is O(K log N + K^2) for N times and K kept
ones, and the array of kept times is built only K times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary search steps; enough for any array Spark can hold (2^31 elements).
_SEARCH_STEPS = 32


def first_index_from(sorted_arr: Column, lo: Column, threshold: Column, strict: bool) -> Column:
    """Smallest 1-based index ``j >= lo`` with ``arr[j] >= threshold`` (``>`` when strict).

    Returns ``size(arr) + 1`` when there is none.
    """
    size = F.size(sorted_arr)
    init = F.struct(lo.alias("lo"), (size + F.lit(1)).alias("hi"))

    def step(acc: Column, _: Column) -> Column:
        mid = F.floor((acc["lo"] + acc["hi"]) / F.lit(2)).cast("int")
        value = F.element_at(sorted_arr, mid)
        right_of_answer = (value > threshold) if strict else (value >= threshold)
        return (
            F.when(acc["lo"] >= acc["hi"], acc)
            .when(right_of_answer, F.struct(acc["lo"].alias("lo"), mid.alias("hi")))
            .otherwise(F.struct((mid + F.lit(1)).alias("lo"), acc["hi"].alias("hi")))
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SEARCH_STEPS)), init, step)["lo"]


def chain_starts(sorted_arr: Column, gap: int, strict: bool = False) -> Column:
    """Kept elements of a sorted, non-empty array of longs.

    The first element is kept; after a kept ``a`` the next kept element is the
    first one ``>= a + gap`` (``> a + gap`` when ``strict``).  Duplicates are
    harmless.  At most ``(max - min) / gap + 1`` elements can be kept, which
    bounds the loop.
    """
    size = F.size(sorted_arr)
    span = F.array_max(sorted_arr) - F.array_min(sorted_arr)
    bound = F.least(size, (F.floor(span / F.lit(gap)) + F.lit(1)).cast("int"))
    init = F.struct(F.lit(1).alias("i"), F.array().cast("array<bigint>").alias("kept"))

    def step(acc: Column, _: Column) -> Column:
        current = F.element_at(sorted_arr, acc["i"])
        nxt = first_index_from(sorted_arr, acc["i"] + F.lit(1), current + F.lit(gap), strict)
        return F.when(acc["i"] > size, acc).otherwise(
            F.struct(nxt.alias("i"), F.array_append(acc["kept"], current).alias("kept"))
        )

    return F.when(
        size > 0, F.aggregate(F.sequence(F.lit(1), F.greatest(bound, F.lit(1))), init, step)["kept"]
    ).otherwise(F.array().cast("array<bigint>"))
