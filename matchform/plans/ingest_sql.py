"""DuckDB SQL for the feed jobs in ``ingest``, in DuckDB's dialect.

Views ``payloads`` and ``payload_texts`` must exist; the session time zone is UTC.
"""

from __future__ import annotations

_GOALS = """CASE WHEN try_cast({c} AS DECIMAL(38,18)) IS NULL THEN NULL
     WHEN try_cast({c} AS DECIMAL(38,18)) <> floor(try_cast({c} AS DECIMAL(38,18))) THEN error('fraction')
     ELSE CAST(try_cast({c} AS DECIMAL(38,18)) AS BIGINT) END"""

_UTC = "CAST(timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) AS TIMESTAMP)"


def _iso(ts: str) -> str:
    return (
        f"strftime({ts}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond({ts}) % 1000000 <> 0 "
        f"THEN strftime({ts}, '.%f') ELSE '' END || '+00:00'"
    )


_FLAT = """
flat AS (
  SELECT doc_id, CAST(i - 1 AS BIGINT) AS position,
         matches[i].utcDate AS utc_date, matches[i].homeTeam.name AS home_team,
         matches[i].awayTeam.name AS away_team, matches[i].score.fullTime.home AS home_score,
         matches[i].score.fullTime.away AS away_score
  FROM (SELECT doc_id, matches, generate_subscripts(matches, 1) AS i FROM payloads)
)"""

FLATTEN_MATCHES_SQL = f"WITH {_FLAT.strip()}\nSELECT * FROM flat"

_PULLED_UTC = "CAST(timezone('UTC', pulled_at) AS TIMESTAMP)"

PROVENANCE_STAMP_SQL = (
    f"SELECT doc_id, {_iso(_PULLED_UTC)} AS pull_timestamp, "
    "'matchfeed' AS data_source FROM payloads"
)

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY competition, season ORDER BY pulled_at DESC, doc_id DESC) AS rn
    FROM docs) WHERE rn = 1
)"""

_INGEST = f"""
docs AS (SELECT doc_id, competition, season, pulled_at, matches FROM payloads),
{_LATEST.strip()},
rows AS (
  SELECT competition, season, matches[i] AS m, pulled_at
  FROM (SELECT competition, season, pulled_at, matches, generate_subscripts(matches, 1) AS i FROM latest)
)"""

INGEST_SEASON_SQL = f"""WITH {_INGEST.strip()}
SELECT competition, season, {_UTC.format(c='m.utcDate')} AS date, m.homeTeam.name AS home_team,
       m.awayTeam.name AS away_team, {_GOALS.format(c='m.score.fullTime.home')} AS home_goals,
       {_GOALS.format(c='m.score.fullTime.away')} AS away_goals,
       {_iso(_PULLED_UTC)} AS pull_timestamp, 'matchfeed' AS data_source
FROM rows"""

PULL_CORRECTIONS_SQL = f"""WITH pulls AS (
  SELECT competition, season, pulled_at, max(doc_id) AS doc_id FROM payloads GROUP BY competition, season, pulled_at
),
pairs AS (
  SELECT * FROM (
    SELECT competition, season, pulled_at AS earlier_pulled_at, doc_id AS earlier_doc,
           lead(pulled_at) OVER (PARTITION BY competition, season ORDER BY pulled_at) AS later_pulled_at,
           lead(doc_id) OVER (PARTITION BY competition, season ORDER BY pulled_at) AS later_doc
    FROM pulls) WHERE later_doc IS NOT NULL
),
{_FLAT.strip()},
fixtures AS (
  SELECT doc_id, utc_date, home_team, away_team,
         min({_GOALS.format(c='home_score')}) AS home_goals, min({_GOALS.format(c='away_score')}) AS away_goals
  FROM flat
  WHERE utc_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  GROUP BY doc_id, utc_date, home_team, away_team HAVING count(*) = 1
)
SELECT p.competition, p.season, e.utc_date, e.home_team, e.away_team, p.earlier_pulled_at, p.later_pulled_at,
       e.home_goals AS earlier_home_goals, e.away_goals AS earlier_away_goals,
       l.home_goals AS later_home_goals, l.away_goals AS later_away_goals
FROM pairs p JOIN fixtures e ON e.doc_id = p.earlier_doc
JOIN fixtures l ON l.doc_id = p.later_doc AND l.utc_date = e.utc_date AND l.home_team = e.home_team
                 AND l.away_team = e.away_team
WHERE e.home_goals IS DISTINCT FROM l.home_goals OR e.away_goals IS DISTINCT FROM l.away_goals"""

_LANDED = """
landed AS (
  SELECT doc_id,
         regexp_extract(path, '(^|/)competition=([^/]+)', 2) AS competition,
         CAST(regexp_extract(path, '(^|/)season=([^/]+)', 2) AS BIGINT) AS season,
         CAST(strptime(regexp_extract(path, 'pulled_at=([0-9]{8}T[0-9]{6})Z', 1), '%Y%m%dT%H%M%S') AS TIMESTAMP)
           AS pulled_at,
         json_transform(body, '{"matches": [{"utcDate": "VARCHAR", "homeTeam": {"name": "VARCHAR"},
           "awayTeam": {"name": "VARCHAR"}, "score": {"fullTime": {"home": "VARCHAR", "away": "VARCHAR"}}}]}')
           .matches AS matches
  FROM payload_texts
)"""

PAYLOAD_SCAN_SQL = f"WITH {_LANDED.strip()}\nSELECT doc_id, competition, season, pulled_at, matches FROM landed"

INGEST_LANDED_JSON_SQL = f"""WITH {_LANDED.strip()},
docs AS (SELECT * FROM landed),
{_LATEST.strip()},
rows AS (
  SELECT competition, season, matches[i] AS m, pulled_at
  FROM (SELECT competition, season, pulled_at, matches, generate_subscripts(matches, 1) AS i FROM latest)
)
SELECT competition, season, {_UTC.format(c='m.utcDate')} AS date, m.homeTeam.name AS home_team,
       m.awayTeam.name AS away_team, {_GOALS.format(c='m.score.fullTime.home')} AS home_goals,
       {_GOALS.format(c='m.score.fullTime.away')} AS away_goals,
       {_iso('pulled_at')} AS pull_timestamp, 'matchfeed' AS data_source
FROM rows"""
