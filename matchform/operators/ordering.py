"""Stable orders of the stored tables, and 0-based positions within them.

Stored tables are written sorted; intermediate frames are unordered.  The
position of a row is computed without a single-partition window: the frame is
range-partitioned and sorted, each row takes its partition index and its place
within the partition (checkpointed, so both are fixed), and one small aggregate
gives each partition's starting offset.  The offsets table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.rolling import history_order
from matchform.session import checkpointed

__all__ = ["canonical_order", "history_order", "match_order", "raw_order", "with_positions"]

_ROW_ID = "_row_id"
_PART = "_part"
_LOCAL_BITS = 33


def raw_order() -> list[Column]:
    """Unified raw table: kickoff, then source file by byte order, then row within the file."""
    return [
        F.col("date").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("row_in_file").asc_nulls_last(),
    ]


def canonical_order() -> list[Column]:
    """Canonical table: season, kickoff, home team, away team, then the scores."""
    return [
        F.col(c).asc_nulls_last()
        for c in ("season", "date", "home_team", "away_team", "home_goals", "away_goals")
    ]


def match_order() -> list[Column]:
    """Match feature table: kickoff, then fixture id."""
    return [F.col("date").asc_nulls_last(), F.col("match_id").asc_nulls_last()]


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add each row's 0-based place in ``order`` as a BIGINT column ``name``.

    Rows equal in every key may take their places in any order.
    """
    # The ids encode the partition a row landed in, so they are written once:
    # two evaluations of the sort could partition differently under adaptive
    # execution (a pruned branch shuffles less and coalesces further).
    ordered = checkpointed(df.orderBy(*order).withColumn(_ROW_ID, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ROW_ID), _LOCAL_BITS)
    sizes = ordered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col(_ROW_ID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = ordered.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    return numbered.withColumn(name, (F.col("_offset") + local).cast("long")).drop(
        _ROW_ID, _PART, "_offset"
    )
