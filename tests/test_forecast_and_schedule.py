"""Forecasts, league positions, schedule load and reconciled fixtures on small tables with known results."""

from __future__ import annotations

import random

from compare import rows

from matchform.functions.parsing import coerce_utc
from matchform.plans.schedule import schedule_load, table_positions

LEAGUE_DDL = "match_id bigint, competition string, date string, home_team string, away_team string, home_goals bigint, away_goals bigint"


def test_positions_read_each_kickoff_once(spark):
    matches = spark.createDataFrame([(1, "L", "2024-08-01 12:00:00", "Ajax", "Bor", 2, 0)], LEAGUE_DDL)
    filters = [x for x in table_positions(matches)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in x]
    assert filters and not any("RLIKE" in x for x in filters)


def test_positions_and_load_before_each_kickoff(spark):
    rows = [
        (1, "L", "2024-08-01 12:00:00", "Ajax", "Bor", 2, 0),
        (2, "L", "2024-08-01 12:00:00", "Cela", "Dyn", 1, 1),
        (3, "L", "2024-08-15 12:00:00", " ajax ", "Cela", 0, 1),
        (4, "L", "2024-08-29 12:00:01", "Bor", "AJAX", None, None),
        (5, "L", None, "Bor", "Ajax", None, None),
        (6, "L", "2025-08-02 12:00:00", "Bor", "Ajax", 1, 1),
    ]
    matches = spark.createDataFrame(rows, LEAGUE_DDL)
    found = {r.match_id: tuple(r)[4:] for r in table_positions(matches).collect()}
    assert found == {1: (1, 1, 0, 0), 2: (1, 1, 0, 0), 3: (1, 2, 3, 1), 4: (4, 2, 0, 3), 6: (1, 1, 0, 0)}
    load = {r.match_id: tuple(r)[2:] for r in schedule_load(matches).collect()}
    # Names are compared as spelled, so the third fixture's home side has no earlier match.
    assert load == {1: (0,) * 4, 2: (0,) * 4, 3: (0, 0, 1, 1), 4: (0, 0, 0, 0), 5: (None,) * 4, 6: (0,) * 4}
