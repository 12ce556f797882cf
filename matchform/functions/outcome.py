"""Outcome expressions of a played fixture."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.schemas import AWAY_WIN, DRAW, HOME_WIN


def result_label(home_goals: Column, away_goals: Column) -> Column:
    """``HW``, ``D`` or ``AW``; null when either score is missing."""
    h, a = home_goals.cast("long"), away_goals.cast("long")
    return F.when(h > a, F.lit(HOME_WIN)).when(h == a, F.lit(DRAW)).when(h < a, F.lit(AWAY_WIN))


def _flag(condition: Column) -> Column:
    # A comparison with a missing score is false, as it is for a NaN score.
    return F.coalesce(condition, F.lit(False)).cast("long")


def outcome_flags(goals_for: Column, goals_against: Column) -> tuple[Column, Column, Column]:
    """0/1 ``win``, ``draw`` and ``loss`` of one side."""
    return (
        _flag(goals_for > goals_against),
        _flag(goals_for == goals_against),
        _flag(goals_for < goals_against),
    )


def match_points(win: Column, draw: Column) -> Column:
    """3 for a win, 1 for a draw, 0 for a loss."""
    return win * 3 + draw


def goal_difference(goals_for: Column, goals_against: Column) -> Column:
    """Goals scored minus goals conceded; null when either is missing."""
    return goals_for - goals_against


def clean_sheet_flag(goals_against: Column) -> Column:
    """1 when the side conceded nothing, a 0-0 draw included."""
    return _flag(goals_against == 0)
