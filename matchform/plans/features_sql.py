"""DuckDB SQL for the feature jobs, in DuckDB's dialect, over a view named ``results``.

Each constant states independently what the matching job in ``features`` returns,
so tests can compare the Spark plan with it.  The window frames, null handling
and fills are written out directly rather than derived from the Spark code.
"""

from __future__ import annotations

from matchform.schemas import FEATURES, SIDE_VALUES

_ORDER = "ORDER BY date ASC NULLS LAST, match_id ASC NULLS LAST, is_home DESC"
# Full ties (a fixture id repeated with other spellings) are broken by opponent and goals.
_WINDOW_ORDER = _ORDER + ", opponent ASC NULLS LAST, goals_for ASC NULLS LAST, goals_against ASC NULLS LAST"

RESULTS_SOURCE = (
    "(SELECT match_id, CAST(date AS TIMESTAMP) AS date, home_team, away_team, home_goals, away_goals FROM results)"
)

_HISTORY_TEMPLATE = """
played AS (
  SELECT match_id, date, home_team, away_team, home_goals, away_goals
  FROM {source} AS m WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
),
sides AS (
  SELECT match_id, date, home_team AS team, away_team AS opponent, CAST(1 AS BIGINT) AS is_home,
         home_goals AS goals_for, away_goals AS goals_against FROM played
  UNION ALL
  SELECT match_id, date, away_team, home_team, CAST(0 AS BIGINT), away_goals, home_goals FROM played
),
hist AS (
  SELECT match_id, date, team, opponent, is_home, goals_for, goals_against,
         CAST(goals_for > goals_against AS BIGINT) AS win,
         CAST(goals_for = goals_against AS BIGINT) AS draw,
         CAST(goals_for < goals_against AS BIGINT) AS loss,
         3 * CAST(goals_for > goals_against AS BIGINT) + CAST(goals_for = goals_against AS BIGINT) AS points,
         goals_for - goals_against AS goal_difference,
         CAST(goals_against = 0 AS BIGINT) AS clean_sheet
  FROM sides
)"""

_HISTORY = _HISTORY_TEMPLATE.format(source=RESULTS_SOURCE)

HISTORY_COLUMNS_SQL = (
    "match_id, date, team, opponent, is_home, goals_for, goals_against, win, draw, loss, "
    "points, goal_difference, clean_sheet"
)


def _prior(metric: str, size: int, partition: str) -> str:
    return f"avg({metric}) OVER (PARTITION BY {partition} {_WINDOW_ORDER} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"


def _form_ctes(size: int, source: str = RESULTS_SOURCE) -> str:
    """CTEs ``venue`` and ``form``: the history with the twelve rolling columns and rest."""
    venue_cols = ",\n         ".join(
        f"CASE WHEN is_home = {f.venue} THEN {_prior(f.metric, size, 'team, is_home')} END AS v_{f.name}"
        for f in FEATURES
        if f.venue is not None
    )
    running = f"OVER (PARTITION BY team {_WINDOW_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    form_cols = []
    for f in FEATURES:
        if f.venue is None:
            expr = _prior(f.metric, size, "team")
        else:
            expr = f"last_value(v_{f.name} IGNORE NULLS) {running}"
        form_cols.append(f"CASE WHEN team IS NOT NULL THEN {expr} END AS {f.name}")
    form_cols.append(
        "CASE WHEN team IS NOT NULL THEN "
        f"(epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY team {_WINDOW_ORDER}))) // 86400000000 END AS days_rest"
    )
    form_sql = ",\n         ".join(form_cols)
    return f"""{_HISTORY_TEMPLATE.format(source=source)},
venue AS (
  SELECT *,
         {venue_cols}
  FROM hist
),
form AS (
  SELECT {HISTORY_COLUMNS_SQL},
         {form_sql}
  FROM venue
)"""


def _mean(col: str) -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(38,18))) AS DOUBLE) / COUNT({col})"


def _imputed_ctes(size: int, source: str = RESULTS_SOURCE) -> str:
    """CTEs up to ``imputed``: the history filled with whole-table means."""
    means = ",\n         ".join(f"{_mean(f.name)} AS {f.name}" for f in FEATURES)
    filled = ",\n         ".join(
        f"COALESCE(form.{f.name}, COALESCE(means.{f.name}, {f.default})) AS {f.name}" for f in FEATURES
    )
    return f"""{_form_ctes(size, source)},
means AS (
  SELECT {means}
  FROM form
),
imputed AS (
  SELECT {', '.join('form.' + c.strip() for c in HISTORY_COLUMNS_SQL.split(','))},
         {filled},
         COALESCE(form.days_rest, 7) AS days_rest,
         CAST(form.days_rest IS NULL AS BIGINT) AS is_new_team
  FROM form, means
)"""


def _wide_ctes(size: int, source: str = RESULTS_SOURCE) -> str:
    """CTEs up to ``wide``: one row per fixture with both sides' values."""
    home_team = "CASE WHEN is_home = 1 THEN team ELSE opponent END"
    away_team = "CASE WHEN is_home = 1 THEN opponent ELSE team END"
    cols = ["max(date) FILTER (WHERE is_home = 1) AS date"]
    cols += [f"max({c}) FILTER (WHERE is_home = 1) AS home_{c}" for c in SIDE_VALUES]
    cols += [f"max({c}) FILTER (WHERE is_home = 0) AS away_{c}" for c in SIDE_VALUES]
    body = ",\n         ".join(cols)
    return f"""{_imputed_ctes(size, source)},
paired AS (
  SELECT match_id, {home_team} AS home_team, {away_team} AS away_team,
         count(*) FILTER (WHERE is_home = 1) AS home_rows, count(*) FILTER (WHERE is_home = 0) AS away_rows,
         {body}
  FROM imputed
  GROUP BY match_id, {home_team}, {away_team}
),
wide AS (
  SELECT * FROM paired
  WHERE home_rows = 1 AND away_rows = 1
    AND (SELECT CASE WHEN count(*) > 0 THEN error('duplicate fixture key') ELSE true END
         FROM paired WHERE home_rows > 1 OR away_rows > 1)
)"""


_WIDE_COLUMNS = ", ".join(
    ["match_id", "date", "home_team", "away_team"]
    + [f"home_{c}" for c in SIDE_VALUES]
    + [f"away_{c}" for c in SIDE_VALUES]
)

TEAM_HISTORY_SQL = f"WITH {_HISTORY.strip()}\nSELECT {HISTORY_COLUMNS_SQL} FROM hist"

_KEY = "match_id, is_home, team, date"

ROLLING_FORM_SQL = (
    f"WITH {_form_ctes(5).strip()}\nSELECT {_KEY}, rolling_win_rate, rolling_goals_for_avg, "
    "rolling_goals_against_avg FROM form"
)

ROLLING_EXTENDED_SQL = (
    f"WITH {_form_ctes(5).strip()}\nSELECT {_KEY}, rolling_points_per_game, "
    "rolling_goal_difference_per_game, rolling_clean_sheet_rate FROM form"
)

VENUE_SPLITS_SQL = (
    f"WITH {_form_ctes(5).strip()}\nSELECT {_KEY}, rolling_win_rate_home, rolling_win_rate_away, "
    "rolling_goals_for_home, rolling_goals_for_away, rolling_goals_against_home, "
    "rolling_goals_against_away FROM form"
)

DAYS_REST_SQL = f"WITH {_form_ctes(5).strip()}\nSELECT {_KEY}, days_rest FROM form"

TEAM_FORM_HISTORY_SQL = f"WITH {_form_ctes(5).strip()}\nSELECT * FROM form"

LEAGUE_MEANS_SQL = f"WITH {_imputed_ctes(5).strip()}\nSELECT * FROM means"

COLD_START_DEFAULTS_SQL = f"""WITH {_imputed_ctes(5).strip()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column, {f.name} AS mean, COALESCE({f.name}, {f.default}) AS fill FROM means"
    for f in FEATURES
)

NEW_TEAM_IMPUTATION_SQL = f"WITH {_imputed_ctes(5).strip()}\nSELECT * FROM imputed"

MATCH_FEATURES_SQL = f"WITH {_wide_ctes(5).strip()}\nSELECT {_WIDE_COLUMNS} FROM wide"

SEASON_MATCH_FEATURES_SQL = (
    f"WITH {_wide_ctes(5).strip()}\nSELECT {_WIDE_COLUMNS} FROM wide "
    "WHERE date >= TIMESTAMP '2024-08-01 00:00:00' AND date < TIMESTAMP '2025-08-01 00:00:00'"
)

TRAIN_PERIOD_IMPUTATION_SQL = (
    f"WITH {_form_ctes(5).strip()},\nmeans AS (\n  SELECT "
    + ",\n         ".join(f"{_mean(f.name)} AS {f.name}" for f in FEATURES)
    + "\n  FROM form WHERE date < TIMESTAMP '2024-08-01 00:00:00'\n)\nSELECT "
    + ", ".join("form." + c.strip() for c in HISTORY_COLUMNS_SQL.split(","))
    + ", "
    + ", ".join(f"COALESCE(form.{f.name}, COALESCE(means.{f.name}, {f.default})) AS {f.name}" for f in FEATURES)
    + ", COALESCE(form.days_rest, 7) AS days_rest, CAST(form.days_rest IS NULL AS BIGINT) AS is_new_team"
    + "\nFROM form, means"
)

WINDOW_SWEEP_SQL = "\nUNION ALL\n".join(
    f"(WITH {_wide_ctes(n).strip()}\nSELECT CAST({n} AS BIGINT) AS window_size, match_id, home_team, away_team, "
    "home_rolling_win_rate, away_rolling_win_rate FROM wide)"
    for n in (2, 3, 5)
)

VENUE_CONTRAST_SQL = (
    f"WITH {_wide_ctes(2).strip()}\nSELECT match_id, home_team, away_team, home_rolling_win_rate_home, "
    "home_rolling_win_rate_away, away_rolling_win_rate_home, away_rolling_win_rate_away, "
    "home_rolling_win_rate_home IS DISTINCT FROM home_rolling_win_rate_away AS home_split_differs "
    "FROM wide WHERE match_id IN (SELECT match_id FROM results)"
)

HISTORY_ORDER_SQL = (
    f"WITH {_HISTORY.strip()}\nSELECT CAST(row_number() OVER ({_ORDER}) - 1 AS BIGINT) AS position, "
    "match_id, is_home, team, date FROM hist"
)

MATCH_ORDER_SQL = (
    f"WITH {_wide_ctes(5).strip()}\nSELECT CAST(row_number() OVER (ORDER BY date ASC NULLS LAST, "
    "match_id ASC NULLS LAST) - 1 AS BIGINT) AS position, match_id, date FROM wide"
)

RESULT_LABEL_SQL = """SELECT match_id,
       CASE WHEN home_goals > away_goals THEN 'HW'
            WHEN home_goals = away_goals THEN 'D'
            WHEN home_goals < away_goals THEN 'AW' END AS result
FROM results"""


def match_features_over(source: str, size: int = 5, prefix: str = "") -> str:
    """The match feature query over ``source``, a relation with the six match columns.

    ``prefix`` is prepended inside the WITH list, to define the relation.
    """
    return f"WITH {prefix}{_wide_ctes(size, source).strip()}\nSELECT {_WIDE_COLUMNS} FROM wide"


_FLAG_KEY = "match_id, is_home, team"

OUTCOME_FLAGS_SQL = f"WITH {_HISTORY.strip()}\nSELECT {_FLAG_KEY}, goals_for, goals_against, win, draw, loss FROM hist"

CLEAN_SHEET_FLAG_SQL = f"WITH {_HISTORY.strip()}\nSELECT {_FLAG_KEY}, goals_against, clean_sheet FROM hist"

MATCH_POINTS_SQL = f"WITH {_HISTORY.strip()}\nSELECT {_FLAG_KEY}, win, draw, points FROM hist"

GOAL_DIFFERENCE_SQL = f"WITH {_HISTORY.strip()}\nSELECT {_FLAG_KEY}, goals_for, goals_against, goal_difference FROM hist"

PARSE_DATE_STRICT_SQL = "SELECT match_id, date AS date_text, CAST(date AS TIMESTAMP) AS date FROM results"

NEW_TEAM_FLAG_SQL = (
    f"WITH {_form_ctes(5).strip()}\nSELECT {_KEY}, days_rest, CAST(days_rest IS NULL AS BIGINT) AS is_new_team FROM form"
)

REST_DEFAULT_SQL = f"WITH {_form_ctes(5).strip()}\nSELECT {_KEY}, COALESCE(days_rest, 7) AS days_rest FROM form"

VENUE_CARRY_FORWARD_SQL = f"""WITH {_form_ctes(5).strip()}
SELECT {_KEY},
       CASE WHEN is_home = 1 THEN rolling_win_rate_away ELSE rolling_win_rate_home END AS carried_win_rate,
       CASE WHEN is_home = 1 THEN rolling_goals_for_away ELSE rolling_goals_for_home END AS carried_goals_for,
       CASE WHEN is_home = 1 THEN rolling_goals_against_away ELSE rolling_goals_against_home END
         AS carried_goals_against
FROM form"""

SIDE_VIEW_SQL = (
    f"WITH {_imputed_ctes(5).strip()}\nSELECT match_id, team AS home_team, opponent AS away_team, date, "
    + ", ".join(f"{c} AS home_{c}" for c in SIDE_VALUES)
    + " FROM imputed WHERE is_home = 1"
)


def _unfilled_wide() -> str:
    home_team = "CASE WHEN is_home = 1 THEN team ELSE opponent END"
    away_team = "CASE WHEN is_home = 1 THEN opponent ELSE team END"
    cols = ["max(date) FILTER (WHERE is_home = 1) AS date"]
    cols += [f"max({c}) FILTER (WHERE is_home = 1) AS home_{c}" for c in SIDE_VALUES]
    cols += [f"max({c}) FILTER (WHERE is_home = 0) AS away_{c}" for c in SIDE_VALUES]
    return f"""WITH {_form_ctes(5).strip()},
flagged AS (SELECT *, CAST(days_rest IS NULL AS BIGINT) AS is_new_team FROM form)
SELECT {_WIDE_COLUMNS} FROM (
  SELECT match_id, {home_team} AS home_team, {away_team} AS away_team, {", ".join(cols)}
  FROM flagged GROUP BY match_id, {home_team}, {away_team}
  HAVING count(*) FILTER (WHERE is_home = 1) = 1 AND count(*) FILTER (WHERE is_home = 0) = 1
)"""


MATCH_LEVEL_JOIN_SQL = _unfilled_wide()

_PYRAMID_SOURCE = RESULTS_SOURCE.replace("FROM results", "FROM pyramid_results")

COMPETITION_FORM_SQL = f"""WITH {_HISTORY_TEMPLATE.format(source=_PYRAMID_SOURCE).strip()},
stays AS (
  SELECT *, CAST(competition IS DISTINCT FROM lag(competition) OVER (PARTITION BY team {_WINDOW_ORDER}) AS BIGINT) AS moved
  FROM hist JOIN (SELECT match_id, competition FROM pyramid_results) USING (match_id)
),
stints AS (
  SELECT *, sum(moved) OVER (PARTITION BY team {_WINDOW_ORDER} ROWS UNBOUNDED PRECEDING) AS stint FROM stays
)
SELECT match_id, is_home, team, competition, date,
       CASE WHEN team IS NOT NULL THEN {_prior("win", 5, "team, stint")} END AS rolling_win_rate,
       CASE WHEN team IS NOT NULL THEN {_prior("goals_for", 5, "team, stint")} END AS rolling_goals_for_avg,
       CASE WHEN team IS NOT NULL THEN {_prior("goals_against", 5, "team, stint")} END AS rolling_goals_against_avg
FROM stints"""


def _point_in_time() -> str:
    sums = ", ".join(f"sum(CAST({f.name} AS DECIMAL(38,18))) AS s_{f.name}, count({f.name}) AS n_{f.name}" for f in FEATURES)
    means = ", ".join(f"CAST(sum(s_{f.name}) OVER earlier AS DOUBLE) / NULLIF(sum(n_{f.name}) OVER earlier, 0) AS {f.name}" for f in FEATURES)
    values = []
    for side in ("home", "away"):
        values += [f"COALESCE(u.{side}_{f.name}, fills.{f.name}, {f.default}) AS {side}_{f.name}" for f in FEATURES]
        values += [f"COALESCE(u.{side}_days_rest, 7) AS {side}_days_rest", f"u.{side}_is_new_team"]
    return f"""WITH {_form_ctes(5).strip()},
kickoffs AS (SELECT date, {sums} FROM form WHERE date IS NOT NULL GROUP BY date),
fills AS (
  SELECT date, {means} FROM kickoffs
  WINDOW earlier AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT u.match_id, u.date, u.home_team, u.away_team, {", ".join(values)}
FROM ({MATCH_LEVEL_JOIN_SQL}) AS u LEFT JOIN fills ON u.date = fills.date"""


POINT_IN_TIME_FEATURES_SQL = _point_in_time()

DECAYED_FORM_SQL = f"""WITH history AS ({TEAM_HISTORY_SQL}),
weighted AS (
  SELECT h.match_id, h.is_home, h.team, h.date, pow(2, -epoch(h.date - p.date) / (90 * 86400)) AS weight, p.*
  FROM history h LEFT JOIN history p ON p.team = h.team AND p.date < h.date
)
SELECT match_id, is_home, team, date,
       {", ".join(f"sum(weight * {m}) / sum(weight) AS decayed_{m}" for m in ("win", "goals_for", "goals_against", "points", "goal_difference", "clean_sheet"))}
FROM weighted GROUP BY match_id, is_home, team, date"""
