"""DuckDB SQL that states what the jobs of ``schedule`` return."""

SCHEDULE_LOAD_SQL = """
WITH fixtures AS (
    SELECT match_id, CAST(date AS TIMESTAMP) AS date, home_team, away_team,
           home_goals IS NOT NULL AND away_goals IS NOT NULL AS played
    FROM results
),
loads AS (
    SELECT f.match_id, side, team,
           count(p.match_id) FILTER (p.date >= f.date - INTERVAL 14 DAY) AS d14,
           count(p.match_id) AS d28
    FROM (SELECT match_id, date, 'home' AS side, home_team AS team FROM fixtures
          UNION ALL SELECT match_id, date, 'away', away_team FROM fixtures) f
    LEFT JOIN fixtures p ON p.played AND team IN (p.home_team, p.away_team)
        AND p.date < f.date AND p.date >= f.date - INTERVAL 28 DAY
    GROUP BY ALL
)
SELECT f.match_id, f.date,
       CASE WHEN f.date IS NOT NULL AND h.team IS NOT NULL THEN h.d14 END AS home_matches_14d,
       CASE WHEN f.date IS NOT NULL AND h.team IS NOT NULL THEN h.d28 END AS home_matches_28d,
       CASE WHEN f.date IS NOT NULL AND a.team IS NOT NULL THEN a.d14 END AS away_matches_14d,
       CASE WHEN f.date IS NOT NULL AND a.team IS NOT NULL THEN a.d28 END AS away_matches_28d
FROM fixtures f
JOIN loads h ON h.match_id = f.match_id AND h.side = 'home'
JOIN loads a ON a.match_id = f.match_id AND a.side = 'away'
"""

# The characters that count as white space in a club's name.
SPACE = r"[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def club_sql(name: str) -> str:
    """A club's name as clubs are told apart by it."""
    return f"lower(trim(regexp_replace({name}, '{SPACE}', ' ', 'g')))"


TABLE_POSITION_SQL = f"""
WITH named AS (
    SELECT match_id, competition, CAST(date AS TIMESTAMP) AS date, home_goals AS hg, away_goals AS ag,
           {club_sql("home_team")} AS home, {club_sql("away_team")} AS away
    FROM results
),
fixtures AS (
    SELECT *, CAST(year(date) - CAST(month(date) < 8 AS INT) AS BIGINT) AS season
    FROM named WHERE date IS NOT NULL AND home <> '' AND away <> '' AND home <> away
),
clubs AS (
    SELECT competition, season, home AS club FROM fixtures UNION SELECT competition, season, away FROM fixtures
),
sides AS (
    SELECT competition, season, date, home AS club, hg AS gf, ag AS ga FROM fixtures WHERE hg IS NOT NULL AND ag IS NOT NULL
    UNION ALL
    SELECT competition, season, date, away, ag, hg FROM fixtures WHERE hg IS NOT NULL AND ag IS NOT NULL
),
standings AS (
    SELECT k.competition, k.season, k.date, c.club,
           coalesce(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END), 0) AS points,
           coalesce(sum(gf - ga), 0) AS difference, coalesce(sum(gf), 0) AS goals
    FROM (SELECT DISTINCT competition, season, date FROM fixtures) k
    JOIN clubs c ON c.competition = k.competition AND c.season = k.season
    LEFT JOIN sides s ON s.competition = k.competition AND s.season = k.season AND s.club = c.club AND s.date < k.date
    GROUP BY ALL
),
placed AS (
    SELECT *, rank() OVER (PARTITION BY competition, season, date ORDER BY points DESC, difference DESC, goals DESC) AS position
    FROM standings
)
SELECT f.match_id, f.competition, f.season, f.date, h.position AS home_position, a.position AS away_position,
       CAST(h.points AS BIGINT) AS home_points, CAST(a.points AS BIGINT) AS away_points
FROM fixtures f
JOIN placed h ON h.competition = f.competition AND h.season = f.season AND h.date = f.date AND h.club = f.home
JOIN placed a ON a.competition = f.competition AND a.season = f.season AND a.date = f.date AND a.club = f.away
"""
