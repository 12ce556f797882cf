"""Replay past seasons to see how well form over different windows forecasts outcomes.

A fixture's form gap says how much better the home side's recent points and goal
difference were than the away side's.  The forecast for a gap is how often earlier
seasons' fixtures with about the same gap ended in each way.  So one count of all
fixtures by season, window and gap, added up over the seasons, replaces a training
run for every season and window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions.calendar import infer_season
from matchform.operators.history import team_history
from matchform.operators.rolling import add_prior_means
from matchform.operators.widen import pair_sides
from matchform.plans.features import read_matches
from matchform.session import checkpointed
from matchform.sources.sinks import child_path, publish_table, scratch_root

METRICS = ("points", "goal_difference")
OUTCOMES = ("home_win", "draw", "away_win")
CHANCES = [f"p_{o}" for o in OUTCOMES]
#: Form gaps are grouped in steps of a third, and those beyond 4 count as 4.
STEPS, WIDEST = 3, 4
#: The outcome shares of all earlier fixtures weigh as much as so many fixtures with the same gap.
PRIOR_FIXTURES = 40


def fixtures_by_gap(matches: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """``window_size, season, match_id, gap`` and 0/1 ``home_win, draw, away_win`` of every played fixture with a date.

    Form that a team lacks is filled with the mean of all earlier seasons.
    """
    history = team_history(matches.where("date is not null"), unplayed="drop")
    names = {f"{m}_{n}": (m, n) for m in METRICS for n in window_sizes}
    history = checkpointed(add_prior_means(history, names).withColumn("season", infer_season(F.col("date"))))
    totals = history.groupBy("season").agg(*[F.sum(c).alias(f"sum_{c}") for c in names], *[F.count(c).alias(f"n_{c}") for c in names])
    earlier = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)  # one row a season
    means = totals.select("season", *[F.try_divide(F.sum(f"sum_{c}").over(earlier), F.sum(f"n_{c}").over(earlier)).alias(f"mean_{c}") for c in names])
    filled = history.join(means, "season").withColumns({c: F.coalesce(c, f"mean_{c}", F.lit(0.0)) for c in names})
    pairs = pair_sides(filled, [*names, "season", "win", "draw"], "fixtures_by_gap")

    def gap(size: int) -> Column:
        better = sum((F.col(f"home_{m}_{size}") - F.col(f"away_{m}_{size}") for m in METRICS), F.lit(0.0))
        return F.round(F.greatest(F.least(better, F.lit(WIDEST)), F.lit(-WIDEST)) * STEPS).cast("int")

    sizes = F.array(*[F.struct(F.lit(n).cast("long").alias("window_size"), gap(n).alias("gap")) for n in window_sizes])
    outcome = [F.col("home_win").alias("home_win"), F.col("home_draw").alias("draw"), F.col("away_win").alias("away_win")]
    return pairs.select(F.col("home_season").alias("season"), "match_id", *outcome, F.inline(sizes))


def forecast_seasons(fixtures: DataFrame) -> DataFrame:
    """``fixtures`` with a probability for each outcome, and its share of all earlier fixtures, from earlier seasons only."""
    counts = fixtures.groupBy("window_size", "season", "gap").agg(*[F.sum(o).alias(o) for o in OUTCOMES])
    total = counts.groupBy("window_size", "season").agg(*[F.sum(o).alias(f"all_{o}") for o in OUTCOMES])

    def earlier(names: Sequence[str], *key: str) -> dict[str, Column]:
        before = Window.partitionBy(*key).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
        return {n: F.coalesce(F.sum(n).over(before), F.lit(0)) for n in names}

    every = [f"all_{o}" for o in OUTCOMES]
    known = counts.withColumns(earlier(OUTCOMES, "window_size", "gap")).join(total.withColumns(earlier(every, "window_size")), ["window_size", "season"])
    n, all_n = sum(map(F.col, OUTCOMES)), sum(map(F.col, every))
    usual = {o: (F.col(f"all_{o}") + 1) / (all_n + 3) for o in OUTCOMES}  # never 0
    chances = [((F.col(o) + PRIOR_FIXTURES * usual[o]) / (n + PRIOR_FIXTURES)).alias(f"p_{o}") for o in OUTCOMES]
    shares = [(F.col(f"all_{o}") / all_n).alias(f"share_{o}") for o in OUTCOMES]
    known = known.where(all_n > 0).select("window_size", "season", "gap", *chances, *shares)
    return fixtures.join(known, ["window_size", "season", "gap"])


def score_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per window and season: the number of ``fixtures``, the forecasts' mean log loss, and that of the plain outcome shares.

    The latter is null where an outcome had never occurred before.
    """

    def loss(prefix: str) -> Column:
        given = sum(F.col(o) * F.col(f"{prefix}_{o}") for o in OUTCOMES)
        return -F.ln(given)  # null for 0

    base = F.when(F.count(loss("share")) == F.count("*"), F.avg(loss("share")))
    return forecasts.groupBy("window_size", "season").agg(F.count("*").alias("fixtures"), F.avg(loss("p")).alias("log_loss"), base.alias("base_log_loss"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every season of ``results`` from 2010 on with windows of 2, 3 and 5 matches, store all forecasts and score them."""
    fixtures = checkpointed(fixtures_by_gap(read_matches(spark, tables_dir), (2, 3, 5)))
    path = child_path(scratch_root(spark, "backtest"), "forecasts")
    publish_table(forecast_seasons(fixtures).where("season >= 2010"), path)
    return score_forecasts(spark.read.parquet(path))
