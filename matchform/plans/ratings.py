"""Rate clubs from goal differences, adjusted for the strength of their opponents.

A club's rating of a season explains its goal differences: a match should end with
the difference of the two ratings, beside the usual home advantage.  Ratings of a
club's consecutive seasons are drawn towards each other, which also makes leagues
comparable that exchange clubs.

The ratings are the solution of one least-squares problem.  It falls apart into
groups of leagues that no club links, and each group is solved in a task of its own,
from its fixtures summed up by pair of clubs and season.  The largest such group
there can be is all of football's linked leagues: some hundred thousand ratings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.calendar import infer_season
from matchform.functions.identity import club_key
from matchform.functions.parsing import parse_date_strict
from matchform.operators.checks import require_columns
from matchform.schemas import MATCH_COLUMNS
from matchform.session import checkpointed
from matchform.sources.tables import read_fixture_table


#: The equations are solved until what is left of them has shrunk to this share.
TOLERANCE = 1e-9


def counted_matches(matches: DataFrame) -> DataFrame:
    """``competition, season, home, away, difference`` of the matches that count.

    These have both goals, a date and two different named clubs.  ``difference`` is the
    home side's goal difference less its mean over the competition.
    """
    require_columns(matches, (*MATCH_COLUMNS, "competition"), "counted_matches")
    date = parse_date_strict(F.col("date"), matches.schema["date"].dataType)
    clubs = club_key(F.col("home_team")).alias("home"), club_key(F.col("away_team")).alias("away")
    goals = (F.col("home_goals") - F.col("away_goals")).alias("goals")
    rows = matches.select("competition", infer_season(date).alias("season"), *clubs, goals)
    rows = rows.where("season is not null and goals is not null and home <> '' and away <> '' and home <> away")
    usual = rows.groupBy("competition").agg(F.avg("goals").alias("usual"))
    return rows.join(usual, "competition").select("competition", "season", "home", "away", (F.col("goals") - F.col("usual")).alias("difference"))


def linked_competitions(played: DataFrame) -> DataFrame:
    """``competition, linked``: the first competition that each one is linked to by clubs, directly or over others."""
    members = played.select("competition", F.explode(F.array("home", "away")).alias("club")).distinct()
    members = checkpointed(members)
    labels, seen = members.select("competition", F.col("competition").alias("linked")).distinct(), None
    while True:
        labels = checkpointed(labels)
        now = labels.agg(F.bit_xor(F.xxhash64("competition", "linked"))).first()[0]
        if now == seen:
            return labels
        seen = now
        clubs = members.join(labels, "competition").groupBy("club").agg(F.min("linked").alias("linked"))
        labels = members.join(clubs, "club").groupBy("competition").agg(F.min("linked").alias("linked"))


def solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """``club, season, matches, rating`` from ``season, home, away, n, difference``, summed up by pair of clubs.

    Solves the normal equations by conjugate gradients, scaled by their diagonal.
    """
    sides = pd.concat([pairs[["home", "season"]].set_axis(["club", "season"], axis=1), pairs[["away", "season"]].set_axis(["club", "season"], axis=1)])
    node = sides.groupby(["club", "season"], sort=True).ngroup().to_numpy()  # a club's seasons follow each other
    home, away = node[: len(pairs)], node[len(pairs) :]
    n, total = pairs["n"].to_numpy(float), pairs["difference"].to_numpy(float)
    found = sides.assign(node=node, matches=np.tile(pairs["n"].to_numpy(), 2)).groupby("node").agg(club=("club", "first"), season=("season", "first"), matches=("matches", "sum"))
    size, first = len(found), ~found["club"].duplicated().to_numpy()
    later = np.flatnonzero(~first)
    one, other, weight = np.concatenate([home, later]), np.concatenate([away, later - 1]), np.concatenate([n, np.ones(len(later))])

    def spread(values: np.ndarray) -> np.ndarray:
        """What the differences along all links add up to at either end."""
        return np.bincount(one, values, size) - np.bincount(other, values, size)

    def applied(ratings: np.ndarray) -> np.ndarray:
        return first * ratings + spread(weight * (ratings[one] - ratings[other]))

    diagonal = first + np.bincount(one, weight, size) + np.bincount(other, weight, size)
    rating, rest = np.zeros(size), np.bincount(home, total, size) - np.bincount(away, total, size)
    scaled = rest / diagonal
    step, power = scaled, rest @ scaled
    least = TOLERANCE**2 * power
    while power > least:
        change = applied(step)
        length = power / (step @ change)
        rating, rest = rating + length * step, rest - length * change
        scaled = rest / diagonal
        power, before = rest @ scaled, power
        step = scaled + power / before * step
    return found.assign(rating=rating)


def rate_clubs(matches: DataFrame) -> DataFrame:
    """One row per club and season with a counted match: ``club, season, matches, rating``.

    The ratings make the squared errors of all matches least, plus the squares of each
    club's first rating and of its later changes.  Later seasons bear on earlier
    ratings, so these are no pre-match features.
    """
    played = checkpointed(counted_matches(matches))
    linked = played.join(linked_competitions(played), "competition")
    pairs = linked.groupBy("linked", "season", "home", "away").agg(F.count("*").alias("n"), F.sum("difference").alias("difference"))
    return pairs.groupBy("linked").applyInPandas(solve_ratings, "club string, season long, matches long, rating double")


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate the clubs of ``pyramid_results`` in every season."""
    return rate_clubs(read_fixture_table(spark, tables_dir, "pyramid_results"))
