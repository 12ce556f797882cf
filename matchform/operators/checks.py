"""Schema and data-quality checks.

Schema checks run when an operator is called, so a wrong input fails at once
with ``ValueError``.  Checks that depend on the data cannot run before an
action; they are written as filters that call ``raise_error``, which Spark
evaluates even under ``count()`` (an unused projected check would be pruned).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """The required column names that ``df`` lacks, in the order given."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str], where: str) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{where}: missing columns {missing}")


def validate_window_size(window_size: int, where: str) -> None:
    """Reject a rolling window of fewer than one match."""
    if not isinstance(window_size, int) or isinstance(window_size, bool) or window_size < 1:
        raise ValueError(f"{where}: window_size must be >= 1, got {window_size!r}")


def id_text(df: DataFrame) -> Column:
    """``match_id`` as messages show it: ids kept as bytes in hex, a missing one as null."""
    raw = isinstance(df.schema["match_id"].dataType, T.BinaryType)
    return F.coalesce(F.lower(F.hex("match_id")) if raw else F.col("match_id").cast("string"), F.lit("null"))


def fail_where(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the action on the first row where ``condition`` holds.

    A later filter must not restate ``condition``'s columns as equalities with
    constants: Spark would substitute them into this filter and fold it away.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.filter(F.when(condition, F.raise_error(msg)).otherwise(F.lit(True)))


def missing_columns_report(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """The same finding as ``require_columns``, as a one-column DataFrame of missing names."""
    spark = df.sparkSession
    missing = missing_columns(df, required)
    return spark.createDataFrame([(c,) for c in missing], "column string")


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("match_id", "home_team", "away_team")) -> DataFrame:
    """Keys held by more than one row, with the number of rows holding each.

    Null key parts group together, as they pair together in the match-level
    widening.  This is one aggregation with map-side partial counts, so a key
    repeated many times costs no more than a key seen once.
    """
    require_columns(df, keys, "duplicate_keys")
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def fail_if_empty(df: DataFrame, message: str) -> DataFrame:
    """The rows of ``df``; the action fails if there are none.

    A filter never sees a row of an empty frame, so the check is a one-row
    global count, unioned in with no rows of its own.  It is evaluated in the
    same action as ``df`` and reads only what counting needs.
    """
    counted = df.agg(F.count(F.lit(1)).alias("_rows"))
    guard = counted.filter(F.when(F.col("_rows") == 0, F.raise_error(F.lit(message))).otherwise(F.lit(False)))
    empty = guard.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(empty)
