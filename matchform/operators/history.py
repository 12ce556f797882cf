"""Unpivot of fixtures into one row per team and match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.outcome import clean_sheet_flag, goal_difference, match_points, outcome_flags
from matchform.functions.parsing import parse_date_strict
from matchform.operators.checks import fail_where, require_columns
from matchform.schemas import HISTORY_COLUMNS, MATCH_COLUMNS, OUTCOME_COLUMNS

UNPLAYED_MODES = ("error", "zero", "drop")


def team_history(matches: DataFrame, unplayed: str = "error", keep: Sequence[str] = (), outcomes: bool = True) -> DataFrame:
    """Each fixture as a home row (``is_home`` 1) and a mirrored away row (``is_home`` 0).

    The rows carry goals for and against, 0/1 ``win``, ``draw``, ``loss``,
    ``points``, ``goal_difference`` and ``clean_sheet``.  ``date`` is parsed
    strictly into a UTC timestamp.  ``unplayed`` decides what a fixture with a
    missing score does: ``"error"`` fails the job, ``"zero"`` keeps it with zero
    flags and points and a null goal difference, ``"drop"`` leaves it out.
    ``keep`` names further columns of the fixture that both rows carry.  Without
    ``outcomes`` the rows end with the goals; ``with_outcomes`` adds the rest later.

    The unpivot is a generator over one scan, so M fixtures give 2M rows with
    no join and no shuffle.
    """
    require_columns(matches, MATCH_COLUMNS, "team_history")
    if unplayed not in UNPLAYED_MODES:
        raise ValueError(f"team_history: unplayed must be one of {UNPLAYED_MODES}, got {unplayed!r}")

    dtype = matches.schema["date"].dataType
    hg, ag = F.col("home_goals").cast("long"), F.col("away_goals").cast("long")
    played = hg.isNotNull() & ag.isNotNull()
    src = matches
    if unplayed == "drop":
        src = src.filter(played)
    elif unplayed == "error":
        src = fail_where(
            src,
            ~played,
            F.concat(F.lit("team_history: unplayed fixture "), F.col("match_id").cast("string")),
        )

    # Parse once per fixture, before the unpivot doubles the rows.
    src = src.withColumn("date", parse_date_strict(F.col("date"), dtype))
    home, away = F.col("home_team"), F.col("away_team")
    sides = F.array(
        F.struct(
            F.lit(1).cast("long").alias("is_home"),
            home.alias("team"),
            away.alias("opponent"),
            hg.alias("goals_for"),
            ag.alias("goals_against"),
        ),
        F.struct(
            F.lit(0).cast("long").alias("is_home"),
            away.alias("team"),
            home.alias("opponent"),
            ag.alias("goals_for"),
            hg.alias("goals_against"),
        ),
    )
    rows = src.select(F.col("match_id"), F.col("date"), *keep, F.inline(sides))
    if not outcomes:
        return rows.select(*[c for c in HISTORY_COLUMNS if c not in OUTCOME_COLUMNS], *keep)
    return with_outcomes(rows).select(*HISTORY_COLUMNS, *keep)


def with_outcomes(rows: DataFrame) -> DataFrame:
    """Add what the goals of each row tell: flags, points, goal difference and clean sheet.

    Rows that are shuffled first take less room on the way.
    """
    gf, ga = F.col("goals_for"), F.col("goals_against")
    win, draw, loss = outcome_flags(gf, ga)
    rows = rows.withColumns({"win": win, "draw": draw, "loss": loss})
    return rows.withColumns(
        {
            "points": match_points(F.col("win"), F.col("draw")),
            "goal_difference": goal_difference(gf, ga),
            "clean_sheet": clean_sheet_flag(ga),
        }
    )
