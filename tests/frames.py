"""Small match tables built in tests."""

from __future__ import annotations

from datetime import datetime, timedelta

MATCH_DDL = "match_id bigint, date string, home_team string, away_team string, home_goals bigint, away_goals bigint"


def weekly(spark, fixtures, start=datetime(2024, 1, 1), ids_from=1):
    """Fixtures ``(home, home_goals, away_goals, away)`` one week apart, ids counting from 1."""
    rows = []
    for i, (home, hg, ag, away) in enumerate(fixtures):
        when = (start + timedelta(weeks=i)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((ids_from + i, when, home, away, hg, ag))
    return spark.createDataFrame(rows, MATCH_DDL)
