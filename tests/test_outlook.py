"""The season outlook of leagues whose chances can be worked out."""

from __future__ import annotations

import math

from matchform.plans.outlook import season_outlook

DDL = "match_id bigint, competition string, date string, home_team string, away_team string, home_goals bigint, away_goals bigint"


def test_chances_of_one_match_left(spark):
    day = "2025-09-01 12:00:00"
    rows = [
        (1, "L", day, "A", "B", 1, 1), (2, "L", day, " b", "a", None, None), (3, "L", "2024-09-01 12:00:00", "A", "B", 5, 0),
        (4, "M", day, "c", "d", 2, 0), (5, "M", day, "d", "e", 0, 1), (6, "M", day, "e", "c", 0, 0), (7, "M", None, "e", "x", None, None),
        (8, "N", day, "f", "g", None, None), (9, "N", day, "f", " F", 1, 0), (10, "N", day, None, "f", 1, 0),
    ]
    found = {(r.competition, r.club): r for r in season_outlook(spark.createDataFrame(rows, DDL), 2025).collect()}
    assert set(found) == {("L", "a"), ("L", "b"), ("M", "c"), ("M", "d"), ("M", "e"), ("N", "f"), ("N", "g")}
    # Both score one goal a match on average, as everyone does.
    chance = [math.exp(-1) / math.factorial(k) for k in range(20)]
    draw = sum(p * p for p in chance)
    for club in "ab":
        r = found["L", club]
        assert (r.points, r.matches_left) == (1, 1)
        assert abs(r.p_first - 0.5) < 0.02 and abs(r.p_last - 0.5) < 0.02
        assert abs(r.expected_points - (1 + draw + 3 * (1 - draw) / 2)) < 0.05
    assert [(found["M", c].points, found["M", c].p_first, found["M", c].p_last) for c in "cde"] == [(4, 1.0, 0.0), (0, 0.0, 1.0), (4, 0.0, 0.0)]
    for code in "LMN":
        assert abs(sum(r.p_first for (c, _), r in found.items() if c == code) - 1) < 1e-9
