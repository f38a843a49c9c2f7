"""Where a pattern matches in a text, in built-in column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, has: Column, *, group: int = 0) -> Column:
    """All leftmost matches of ``pattern`` that don't overlap: an array of ``start``, ``end`` and ``found``.

    Positions count code points from 0, with the end exclusive; ``found`` is the text of ``group``. The pattern must
    not match an empty string. Texts that fail the test ``has`` have no matches.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    empty = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    parts = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), found.alias("found"))

    def add(done: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(part["gap"])
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.length(part["whole"])).alias("end"),
                                               part["found"].alias("found"))))

    return F.when(has, F.aggregate(parts, empty, add)).otherwise(empty)
