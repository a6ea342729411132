"""Pattern matches with their places in the text, as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches that are placed one after the other before a new block begins.
BLOCK = 128


def _with(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with the value computed once, however often the function names it."""
    return F.element_at(F.transform(F.array(value), lambda x: function(x)), 1)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right: array of (``start``, ``end``, ``found``); an empty array for none.

    Places count characters from 0, ``end`` is exclusive, and ``found`` is the given group of the
    pattern. The pattern may not match an empty string. Null text has no matches.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    parts = F.arrays_zip(between.alias("before"), whole.alias("whole"), found.alias("found"))
    parts = F.slice(parts, 1, F.size(whole))

    def length(part: Column) -> Column:
        return part["before"] + F.char_length(part["whole"])

    def place(done: Column, part: Column) -> Column:
        start, end = done["at"] + part["before"], done["at"] + length(part)
        return F.struct(end.alias("at"), F.concat(done["list"], F.array(F.struct(
            start.alias("start"), end.alias("end"), part["found"].alias("found")))).alias("list"))

    # Appending copies a list, so matches are placed block by block, each block from its own start.
    blocks = _with(parts, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(x) / BLOCK).cast("int")), lambda i: F.slice(x, i * BLOCK + 1, BLOCK)))
    sized = F.transform(blocks, lambda block: F.struct(
        block.alias("parts"), F.aggregate(block, F.lit(0), lambda n, part: n + length(part)).alias("length")))
    placed = _with(sized, lambda x: F.flatten(F.transform(x, lambda block, i: F.aggregate(
        block["parts"], F.struct(F.aggregate(F.slice(x, 1, i), F.lit(0), lambda n, b: n + b["length"]).alias("at"), none.alias("list")),
        place, lambda done: done["list"]))))
    return F.when(text.rlike(pattern), placed).otherwise(none)
