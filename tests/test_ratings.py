"""Club ratings against a dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np

from matchform.plans.ratings import rate_clubs

DDL = "match_id bigint, competition string, date string, home_team string, away_team string, home_goals bigint, away_goals bigint"


def test_ratings_equal_the_dense_solution(spark):
    rng, rows = random.Random(8), []
    for season in (2001, 2002, 2004):
        # One club moves between the first two leagues, and the third one is on its own.
        for code, clubs in (("A", "abcd" + "x" * (season != 2002)), ("B", "efg" + "x" * (season == 2002)), ("C", "pqr")):
            for _ in range(25):
                home, away = rng.sample(clubs, 2)
                rows.append((len(rows), code, f"{season}-10-0{rng.randint(1, 9)} 15:00:00", f" {home.upper()}  fc", f"{away} FC", rng.randint(0, 5), rng.randint(0, 3)))
    left_out = [(900, "A", None, "a fc", "b fc", 1, 0), (901, "A", "2001-10-01 15:00:00", "a fc", "b fc", None, 0), (902, "A", "2001-10-01 15:00:00", "a fc", " A FC", 1, 0), (903, "A", "2001-10-01 15:00:00", None, "a fc", 1, 0)]
    found = {(r.club, r.season): r for r in rate_clubs(spark.createDataFrame(rows + left_out, DDL)).collect()}

    usual = {c: np.mean([r[5] - r[6] for r in rows if r[1] == c]) for c in "ABC"}
    played = [((r[3].lower().split()[0] + " fc", int(r[2][:4])), (r[4].lower(), int(r[2][:4])), r[5] - r[6] - usual[r[1]]) for r in rows]
    nodes = sorted({n for home, away, _ in played for n in (home, away)})
    assert set(found) == set(nodes)
    equations, values = [], []
    for home, away, difference in played:
        equations.append([(n == home) - (n == away) for n in nodes])
        values.append(difference)
    for i, (club, _) in enumerate(nodes):
        follows = i > 0 and nodes[i - 1][0] == club
        equations.append([(k == i) - (follows and k == i - 1) for k in range(len(nodes))])
        values.append(0)
    expected = np.linalg.lstsq(np.array(equations, float), np.array(values, float), rcond=None)[0]
    for node, rating in zip(nodes, expected):
        assert abs(found[node].rating - rating) < 1e-6
        assert found[node].matches == sum(node in game[:2] for game in played)
