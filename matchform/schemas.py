"""Fixed column lists, types and the feature definitions that drive the feature jobs.

Every stage of the pipeline works on a fixed list of column names.  Keeping the
lists here lets the operators, the checks and the wide match table agree on
names and order without repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw season rows as a pull or an archived season file stores them, in locked order.
RAW_COLUMNS = (
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "pull_timestamp",
    "data_source",
)

# The five match columns the canonical step reads from the unified raw table.
RAW_MATCH_COLUMNS = ("date", "home_team", "away_team", "home_goals", "away_goals")

# The canonical match table, in locked order.
CANONICAL_COLUMNS = (
    "match_id",
    "date",
    "season",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
)

# The match table the feature jobs take as input.
MATCH_COLUMNS = ("match_id", "date", "home_team", "away_team", "home_goals", "away_goals")

# One row per team and match, before any feature is added.
HISTORY_COLUMNS = (
    "match_id",
    "date",
    "team",
    "opponent",
    "is_home",
    "goals_for",
    "goals_against",
    "win",
    "draw",
    "loss",
    "points",
    "goal_difference",
    "clean_sheet",
)

# The history columns that the goals of a row tell.
OUTCOME_COLUMNS = HISTORY_COLUMNS[7:]

# Result labels of a played fixture.
HOME_WIN, DRAW, AWAY_WIN = "HW", "D", "AW"

# Raw season and unified raw types after coercion.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_goals", T.LongType()),
        T.StructField("away_goals", T.LongType()),
        T.StructField("pull_timestamp", T.StringType()),
        T.StructField("data_source", T.StringType()),
    ]
)

# The list of fixtures inside a landed feed document.  Every leaf is read as text,
# so a JSON number such as 2 arrives as the string "2".
PAYLOAD_MATCHES_DDL = (
    "array<struct<utcDate:string,homeTeam:struct<name:string>,awayTeam:struct<name:string>,"
    "score:struct<fullTime:struct<home:string,away:string>>>>"
)
PAYLOAD_BODY_DDL = f"matches {PAYLOAD_MATCHES_DDL}"


@dataclass(frozen=True)
class Feature:
    """One rolling feature of a team's history.

    ``metric`` is the history column averaged.  ``venue`` is None for a mean over
    all of the team's previous matches, or 1 (home) / 0 (away) for a mean over its
    previous matches at that venue only.  ``group`` names the step that computes
    it, so each step may take its own window size.  ``default`` fills the column
    when it has no value anywhere in the table.
    """

    name: str
    metric: str
    venue: int | None
    group: str
    default: float


FEATURES = (
    Feature("rolling_win_rate", "win", None, "form", 0.5),
    Feature("rolling_goals_for_avg", "goals_for", None, "form", 0.0),
    Feature("rolling_goals_against_avg", "goals_against", None, "form", 0.0),
    Feature("rolling_win_rate_home", "win", 1, "venue", 0.5),
    Feature("rolling_win_rate_away", "win", 0, "venue", 0.5),
    Feature("rolling_goals_for_home", "goals_for", 1, "venue", 0.0),
    Feature("rolling_goals_for_away", "goals_for", 0, "venue", 0.0),
    Feature("rolling_goals_against_home", "goals_against", 1, "venue", 0.0),
    Feature("rolling_goals_against_away", "goals_against", 0, "venue", 0.0),
    Feature("rolling_points_per_game", "points", None, "extended", 0.0),
    Feature("rolling_goal_difference_per_game", "goal_difference", None, "extended", 0.0),
    Feature("rolling_clean_sheet_rate", "clean_sheet", None, "extended", 0.3),
)

ROLLING_COLUMNS = tuple(f.name for f in FEATURES)
FEATURE_GROUPS = ("form", "venue", "extended")

# The values carried onto the wide match table for each side, in output order.
SIDE_VALUES = ROLLING_COLUMNS + ("days_rest", "is_new_team")

# The wide match table: the fixture key, then the home side's values, then the away side's.
MATCH_FEATURE_COLUMNS = (
    ("match_id", "date", "home_team", "away_team")
    + tuple(f"home_{c}" for c in SIDE_VALUES)
    + tuple(f"away_{c}" for c in SIDE_VALUES)
)

# Fill value of a rolling column that has no value at all, keyed by column.
COLD_START_DEFAULTS = {f.name: f.default for f in FEATURES}

# Rest, in days, given to a team's first match.
DEFAULT_DAYS_REST = 7
