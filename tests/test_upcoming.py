"""Features of fixtures still to be played, against the feature table in which each alone was played."""

from __future__ import annotations

import random

from compare import rows
from frames import MATCH_DDL

from matchform.operators.imputation import fit_fill_values
from matchform.plans.features import build_match_features, build_team_form_history, build_upcoming_features
from matchform.schemas import ROLLING_COLUMNS


def test_each_upcoming_fixture_is_as_if_played_alone(spark):
    rng = random.Random(1)
    fixtures = []
    for i in range(60):
        home, away = rng.sample(["a", "b", "c", "d", "e", None], 2)
        date = None if i % 13 == 12 else f"2024-{1 + i // 20:02d}-{1 + i % 20:02d} 1{i % 3}:00:00"
        unplayed = i % 7 == 3 or i > 54
        fixtures.append((rng.randint(0, 5) * 100 + i, date, home, away, None if unplayed else rng.randint(0, 3), 2 if i % 2 or not unplayed else None))
    fixtures = [(*f[:4], f[4], None) if f[4] is None and rng.random() < 0.5 else f for f in fixtures]
    played = [f for f in fixtures if None not in f[4:]]
    fills = fit_fill_values(build_team_form_history(spark.createDataFrame(played, MATCH_DDL)), ROLLING_COLUMNS)
    found = {r.match_id: r for r in build_upcoming_features(spark.createDataFrame(fixtures, MATCH_DDL), fills).collect()}
    upcoming = [f for f in fixtures if None in f[4:]]
    assert set(found) == {f[0] for f in upcoming}
    assert all(v is not None for r in found.values() for k, v in r.asDict().items() if k not in ("date", "home_team", "away_team"))
    for fixture in upcoming:
        alone = build_match_features(spark.createDataFrame([*played, (*fixture[:4], 1, 1)], MATCH_DDL), fills=fills)
        assert rows([found[fixture[0]]]) == rows(alone.where(f"match_id = {fixture[0]}").collect())
