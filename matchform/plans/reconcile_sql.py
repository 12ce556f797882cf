"""DuckDB SQL that states what the jobs of ``reconcile`` return."""

from matchform.plans.canonical_sql import MATCH_ID, SEASON, UNION
from matchform.plans.schedule_sql import club_sql

RECONCILED_MATCHES_SQL = f"""WITH {UNION.strip()},
keyed AS (
  SELECT *, coalesce({club_sql("home_team")}, '') AS home_club, coalesce({club_sql("away_team")}, '') AS away_club FROM union_rows
),
spellings AS (
  SELECT club, spelling, row_number() OVER (PARTITION BY club ORDER BY count(*) DESC, encode(spelling)) AS place
  FROM (SELECT home_club AS club, home_team AS spelling FROM keyed UNION ALL SELECT away_club, away_team FROM keyed)
  WHERE club <> '' GROUP BY club, spelling
),
best AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, home_club, away_club
    ORDER BY home_goals IS NULL OR away_goals IS NULL, pull_timestamp DESC, source_file DESC, row_in_file DESC) AS place
  FROM keyed WHERE date IS NOT NULL AND home_club <> '' AND away_club <> ''
),
fixtures AS (
  SELECT date, h.spelling AS home_team, a.spelling AS away_team, home_goals, away_goals
  FROM best b
  JOIN spellings h ON h.club = home_club AND h.place = 1
  JOIN spellings a ON a.club = away_club AND a.place = 1
  WHERE b.place = 1
)
SELECT {MATCH_ID} AS match_id, date, {SEASON} AS season, home_team, away_team, home_goals, away_goals,
       CASE WHEN home_goals > away_goals THEN 'HW' WHEN home_goals = away_goals THEN 'D' WHEN home_goals < away_goals THEN 'AW' END AS result
FROM fixtures"""
