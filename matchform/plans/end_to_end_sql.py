"""DuckDB SQL for ``end_to_end_features``, in DuckDB's dialect.

It rebuilds the canonical rows from the archive and the latest feed pulls with
the archive and feed SQL, then applies the match feature SQL to them.
Views ``payloads`` and ``season_rows`` must exist.
"""

from __future__ import annotations

from matchform.plans.canonical_sql import MATCH_ID, SEASON
from matchform.plans.canonical_sql import UNIFY_SEASONS_SQL
from matchform.plans.features_sql import match_features_over
from matchform.plans.ingest_sql import INGEST_SEASON_SQL

_CANONICAL_ALL = f"""raw_all AS (
  SELECT date, home_team, away_team, home_goals, away_goals FROM ({UNIFY_SEASONS_SQL}) AS a
  UNION ALL
  SELECT date, home_team, away_team, home_goals, away_goals FROM ({INGEST_SEASON_SQL}) AS b
),
canonical_all AS (
  SELECT {MATCH_ID} AS match_id, date, {SEASON} AS season,
         COALESCE(home_team, '') AS home_team, COALESCE(away_team, '') AS away_team, home_goals, away_goals
  FROM raw_all
),
"""

END_TO_END_FEATURES_SQL = match_features_over(
    "(SELECT match_id, date, home_team, away_team, home_goals, away_goals FROM canonical_all)",
    5,
    prefix=_CANONICAL_ALL,
)
