"""Play out the rest of a season to see who may finish first or last.

Goals are drawn from Poisson distributions whose means follow from the season so
far: how much a club scores and concedes beside the competition's average.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.calendar import infer_season
from matchform.functions.identity import club_key
from matchform.functions.parsing import parse_date_strict
from matchform.operators.checks import require_columns
from matchform.schemas import MATCH_COLUMNS
from matchform.sources.tables import read_fixture_table

SEASON = 2025
#: Times that each league is played out.  A chance is then off by 0.005 at most in two of three cases.
RUNS = 20_000


def play_out(fixtures: pd.DataFrame) -> pd.DataFrame:
    """The outlook of one competition from its ``home, away, home_goals, away_goals, all_home, all_away``.

    The last two are the mean goals of all competitions, for one without results.
    """
    names, codes = np.unique(fixtures[["home", "away"]].to_numpy(str), return_inverse=True)
    home, away = codes.reshape(-1, 2).T
    goals = fixtures[["home_goals", "away_goals"]].to_numpy(float)
    played = ~np.isnan(goals).any(axis=1)
    usual = goals[played].mean(axis=0) if played.any() else fixtures[["all_home", "all_away"]].iloc[0].to_numpy(float)

    def per_club(at_home: np.ndarray, at_away: np.ndarray) -> np.ndarray:
        return np.bincount(home[played], at_home, len(names)) + np.bincount(away[played], at_away, len(names))

    home_goals, away_goals = goals[played].T
    scored, conceded, matches = per_club(home_goals, away_goals), per_club(away_goals, home_goals), per_club(*np.ones((2, played.sum())))
    points = per_club(3.0 * (home_goals > away_goals) + (home_goals == away_goals), 3.0 * (away_goals > home_goals) + (home_goals == away_goals))
    average = matches * usual.mean()
    attack = np.divide(scored, average, out=np.ones(len(names)), where=average > 0)
    defence = np.divide(conceded, average, out=np.ones(len(names)), where=average > 0)

    rng = np.random.default_rng(zlib.crc32(str(fixtures["competition"].iloc[0]).encode()))
    final, difference, total = (np.repeat(x[:, None], RUNS, axis=1) for x in (points, scored - conceded, scored))
    for h, a in zip(home[~played], away[~played]):
        one = rng.poisson(usual[0] * attack[h] * defence[a], RUNS)
        other = rng.poisson(usual[1] * attack[a] * defence[h], RUNS)
        for club, own, against in ((h, one, other), (a, other, one)):
            final[club] += 3 * (own > against) + (own == against)
            difference[club] += own - against
            total[club] += own
    place = (final * 1e5 + difference) * 1e5 + total  # whole numbers far below 2 ** 53

    def chance(best: np.ndarray) -> np.ndarray:
        there = place == best
        return (there / there.sum(axis=0)).mean(axis=1)

    left = np.bincount(home[~played], minlength=len(names)) + np.bincount(away[~played], minlength=len(names))
    return pd.DataFrame(
        {
            "competition": fixtures["competition"].iloc[0],
            "season": fixtures["season"].iloc[0],
            "club": names,
            "points": points.astype(int),
            "matches_left": left,
            "expected_points": final.mean(axis=1),
            "p_first": chance(place.max(axis=0)),
            "p_last": chance(place.min(axis=0)),
        }
    )


def season_outlook(matches: DataFrame, season: int) -> DataFrame:
    """One row per club and competition: points so far, matches left, expected points and the chances to finish first and last.

    Fixtures without a score are still to come, past ones too.  Clubs that end equal in
    points, goal difference and goals share their chance.  Each league is played out
    in a task of its own, which needs its season's fixtures only.
    """
    require_columns(matches, (*MATCH_COLUMNS, "competition"), "season_outlook")
    date = parse_date_strict(F.col("date"), matches.schema["date"].dataType)
    clubs = club_key(F.col("home_team")).alias("home"), club_key(F.col("away_team")).alias("away")
    rows = matches.select("competition", infer_season(date).alias("season"), *clubs, "home_goals", "away_goals")
    rows = rows.where((F.col("season") == season) & (F.col("home") != "") & (F.col("away") != "") & (F.col("home") != F.col("away")))
    played = rows.where("home_goals is not null and away_goals is not null")
    usual = played.agg(F.struct(*[F.coalesce(F.avg(f"{s}_goals"), F.lit(1.0)).alias(s) for s in ("home", "away")])).scalar()
    rows = rows.withColumns({"all_home": usual.getField("home"), "all_away": usual.getField("away")})
    columns = "competition string, season long, club string, points long, matches_left long, expected_points double, p_first double, p_last double"
    return rows.groupBy("competition").applyInPandas(play_out, columns)


def season_outlook_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlook of every league of ``results`` for season 2025."""
    return season_outlook(read_fixture_table(spark, tables_dir, "results"), SEASON)
