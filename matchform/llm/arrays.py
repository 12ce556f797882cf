"""Array expressions whose time grows little more than the array does.

A fold that builds an array copies it at every step.  Here it runs within blocks of
about the square root of the array's length, and then over the blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used, also within lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """``items``, bound to a lambda's variable, as an array of consecutive blocks."""
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.greatest(size, F.lit(1))))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda start: F.slice(items, start, size))


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    empty = F.array().cast("array<int>")
    return F.aggregate(values, empty, lambda done, x: F.concat(done, F.array(F.coalesce(combine(F.try_element_at(done, F.lit(-1)), x), x))))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers in ``values``, all up to it combined, such as their sum or maximum."""

    def joined(blocks: Column) -> Column:
        before = _scan(F.transform(blocks, lambda b: F.element_at(b, -1)), combine)
        shifted = F.concat(F.array(F.lit(None).cast("int")), before)  # one longer than the blocks
        return F.flatten(
            F.transform(
                F.filter(F.arrays_zip(blocks.alias("block"), shifted.alias("before")), lambda z: z["block"].isNotNull()),
                lambda z: F.transform(z["block"], lambda x: F.coalesce(combine(z["before"], x), x)),
            )
        )

    return with_value(values, lambda v: with_value(F.transform(in_blocks(v), lambda b: _scan(b, combine)), joined))
