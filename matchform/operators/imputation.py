"""Gap filling for teams without enough history.

The fill of a rolling column is its mean over every row of the table, past and
future alike.  That is the documented behaviour of the feature table, and it
means adding later matches changes earlier filled values.  ``fit_fill_values``
is kept separate so a caller can fit the means on a training period instead
(see ``impute_with_training_means``).

The means are one global aggregate with map-side partial sums; the imputation
reads them as a scalar subquery, which Spark evaluates once and inlines as a
constant, so no join and no wide row moves to one task.

Each mean sums the values as DECIMAL(38,18).  Decimal addition is exact, so the
fills do not depend on partitioning or row order the way a floating-point sum
would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions.calendar import MICROS_PER_DAY, utc_micros
from matchform.functions.parsing import coerce_utc
from matchform.operators.checks import require_columns
from matchform.schemas import COLD_START_DEFAULTS, DEFAULT_DAYS_REST


def rolling_columns(df: DataFrame) -> list[str]:
    """Numeric columns named ``rolling_*``, in the frame's order."""
    return [
        f.name
        for f in df.schema.fields
        if f.name.startswith("rolling_") and isinstance(f.dataType, T.NumericType)
    ]


def _value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        # Not-a-number counts as missing, as it does in a pandas mean.
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return c


def _exact_mean(value: Column) -> Column:
    total = F.sum(value.cast("decimal(38,18)"))
    return (total.cast("double") / F.count(value)).cast("double")


def league_means(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the mean of each rolling column's non-null values over the whole table."""
    cols = list(columns) if columns is not None else rolling_columns(history)
    if not cols:
        raise ValueError("league_means: no rolling_* numeric columns")
    require_columns(history, cols, "league_means")
    return history.agg(*[_exact_mean(_value(history, c)).alias(c) for c in cols])


def cold_start_default(column: str) -> float:
    """Fill of a column that has no value at all: 0.5 for win rates, 0.3 for clean sheets, else 0."""
    return COLD_START_DEFAULTS.get(column, 0.0)


def fit_fill_values(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: each rolling column's fill, the league mean or its cold-start default."""
    means = league_means(history, columns)
    return means.select(
        *[F.coalesce(F.col(c), F.lit(cold_start_default(c))).alias(c) for c in means.columns]
    )


def cold_start_defaults(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form of the fills: one row per rolling column with its mean and its fill."""
    means = league_means(history, columns)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(c).alias("mean"),
            F.coalesce(F.col(c), F.lit(cold_start_default(c))).alias("fill"),
        )
        for c in means.columns
    ]
    return means.select(F.inline(F.array(*entries)))


def new_team_imputation(history: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Flag rows with no previous match, default rest to 7 days and fill rolling gaps.

    ``is_new_team`` is 1 when ``days_rest`` is null (the team's first row, or a
    row with a null date).  Null ``days_rest`` becomes 7.  Each null (or NaN)
    rolling value becomes its column's fill; other values stay.  ``fills`` is a
    one-row frame from ``fit_fill_values``; by default it is fitted on
    ``history`` itself.  Applying this twice resets every flag to 0.
    """
    require_columns(history, ["days_rest"], "new_team_imputation")
    cols = rolling_columns(history)
    out = history.withColumn("is_new_team", F.col("days_rest").isNull().cast("long"))
    out = out.withColumn(
        "days_rest", F.coalesce(F.col("days_rest"), F.lit(DEFAULT_DAYS_REST).cast(history.schema["days_rest"].dataType))
    )
    if not cols:
        return out
    fits = fills if fills is not None else fit_fill_values(history, cols)
    return impute_columns(out, fits, cols)


def impute_columns(df: DataFrame, fills: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null or NaN values of ``columns`` with the one-row ``fills``.

    The fills are read as a scalar subquery: Spark runs it once, before the
    main plan, and inlines the values as constants.
    """
    cols = list(columns)
    require_columns(fills, cols, "impute_columns (fills)")
    constants = fills.select(F.struct(*[F.col(c).cast("double").alias(c) for c in cols]).alias("f")).scalar()
    filled = {
        c: F.coalesce(_value(df, c), constants.getField(c).cast(df.schema[c].dataType)) for c in cols
    }
    return df.withColumns(filled)


def impute_with_training_means(history: DataFrame, cutoff: Column | str) -> DataFrame:
    """Impute every row with fills fitted only on rows whose date is before ``cutoff``.

    ``cutoff`` is an instant, or ISO text read as UTC when it has no zone.

    Filled values then never use matches at or after the cutoff.  Rows of every
    date, null dates included, are filled.
    """
    limit = coerce_utc(F.lit(cutoff)) if isinstance(cutoff, str) else cutoff
    training = history.filter(F.col("date") < limit)
    return new_team_imputation(history, fit_fill_values(training, rolling_columns(history)))


SPAN_DAYS = 30


def fills_before_kickoff(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """For each ``date`` of ``history``, every rolling column's fill from rows with an earlier date only.

    The rows are first summed by kickoff.  The running sums are taken within spans
    of 30 days, to which the totals of earlier spans are added, so only the spans
    themselves, a dozen a year, pass through one task.
    """
    cols = list(columns) if columns is not None else rolling_columns(history)
    require_columns(history, ["date", *cols], "fills_before_kickoff")
    sums = {f"sum_{c}": F.sum(_value(history, c).cast("decimal(38,18)")) for c in cols}
    sums |= {f"count_{c}": F.count(_value(history, c)) for c in cols}
    kickoffs = history.filter(F.col("date").isNotNull()).groupBy("date").agg(*[v.alias(k) for k, v in sums.items()])
    kickoffs = kickoffs.withColumn("_span", F.floor(utc_micros(F.col("date")) / (SPAN_DAYS * MICROS_PER_DAY)))
    spans = kickoffs.groupBy("_span").agg(*[F.sum(k).alias(k) for k in sums])

    def running(window) -> list[Column]:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(k) for k in sums]

    before = spans.select("_span", *running(Window.orderBy("_span"))).withColumnsRenamed({k: f"earlier_{k}" for k in sums})
    within = kickoffs.select("date", "_span", *running(Window.partitionBy("_span").orderBy("date")))
    joined = within.join(before, "_span")

    def total(name: str) -> Column:
        return (F.col(name) + F.col(f"earlier_{name}")).cast("double")

    means = {c: F.try_divide(total(f"sum_{c}"), total(f"count_{c}")) for c in cols}
    return joined.select("date", *[F.coalesce(m, F.lit(cold_start_default(c))).alias(c) for c, m in means.items()])
