"""The backtest on a small league, with its plain outcome shares worked out by hand."""

from __future__ import annotations

import math
import random

from frames import MATCH_DDL

from matchform.plans.backtest import fixtures_by_gap, forecast_seasons, score_forecasts


def test_seasons_are_forecast_from_earlier_ones_only(spark):
    rng, rows = random.Random(3), []
    for season in range(2000, 2005):
        for day in range(1, 29):
            home, away = rng.sample(range(6), 2)
            goals = (None, None) if day == 28 else (rng.randint(0, 2) + home // 2, rng.randint(0, 2) + away // 2)
            rows.append((len(rows), f"{season}-09-{day:02d} 12:00:00", f"t{home}", f"t{away}", *goals))
    rows.append((999, None, "t1", "t2", 1, 0))

    def forecasts(rows):
        return forecast_seasons(fixtures_by_gap(spark.createDataFrame(rows, MATCH_DDL), (2, 5)))

    found = forecasts(rows)
    chances = {(r.window_size, r.match_id): (r.p_home_win, r.p_draw, r.p_away_win) for r in found.collect()}
    assert len(chances) == 2 * 4 * 27
    assert all(abs(sum(p) - 1) < 1e-9 and min(p) > 0 for p in chances.values())
    outcome = {r[0]: (r[4] > r[5]) - (r[4] < r[5]) for r in rows if r[1] and r[4] is not None}
    for r in score_forecasts(found).collect():
        earlier = [outcome[f[0]] for f in rows if f[0] in outcome and int(f[1][:4]) < r.season]
        own = [outcome[f[0]] for f in rows if f[0] in outcome and int(f[1][:4]) == r.season]
        assert r.fixtures == len(own) == 27
        base = sum(-math.log(earlier.count(o) / len(earlier)) for o in own) / len(own)
        assert math.isclose(r.base_log_loss, base)
    # A changed score changes no forecast of its own season, but for later matches' form.
    changed = {(r.window_size, r.match_id): r.p_draw for r in forecasts([(*f[:4], 7, 0) if f[0] == 100 else f for f in rows]).collect()}
    assert all(abs(changed[k] - p[1]) < 1e-12 for k, p in chances.items() if k[1] <= 100)
